"""Times left after a conflict, and the audit of slot answers, against plain loops over every template time."""

from __future__ import annotations

import collections
import datetime as dt

import plain_rules as plain
import pytest

from conftest import data_folders
from slotwise.plans import booking_jobs, session_jobs


@pytest.fixture(scope="module", params=data_folders())
def root(request):
    return request.param


@pytest.fixture(scope="module")
def world(root):
    businesses = {b["business_id"]: b for b in plain.load(root, "businesses")}
    needs = {(c["business_id"], c["service_id"]): max(plain.label_minutes(c["duration"]), 0) or 1.0 for c in plain.catalog(root)}
    return businesses, needs, plain.holds(root)


def ahead(day, zone, at):
    """Template times of a day that are not past at an instant."""
    now = plain.local(at, zone)
    return [t for t in plain.TEMPLATE if day != now.date() or plain.minute_of(t) > now.hour * 60 + now.minute]


def clashes(time, need, intervals):
    start = plain.minute_of(time)
    return any(a < start + need and start < e for a, e in intervals)


def test_conflict_alternatives(spark, root, world):
    businesses, needs, hold = world
    status = plain.outcomes(root)
    requests = {r["request_id"]: r for r in plain.load(root, "booking_requests")}
    stored, admitted = collections.defaultdict(list), collections.defaultdict(list)
    for b in plain.current_bookings(root):
        stored[b["business_id"], b["booking_date"]].append(b)
    for i, r in requests.items():
        if status[i] == "admitted":
            start = plain.minute_of(r["slot_time"])
            interval = (start, start + needs[r["business_id"], r["service_id"]])
            admitted[r["business_id"], r["booking_date"]].append(((r["submitted_at"], i), interval))
    expected = {}
    for i, r in requests.items():
        if status[i] != "conflict":
            continue
        day, at = (r["business_id"], r["booking_date"]), r["submitted_at"]
        taken = [t for turn, t in admitted[day] if turn < (at, i)]
        taken += [
            plain.interval(b) for b in stored[day]
            if plain.interval(b) and b["created_at"] <= at and plain.blocks_at(b, at, hold.get(day[0], 15))
        ]
        need = needs[r["business_id"], r["service_id"]]
        free = [t for t in ahead(day[1], businesses[day[0]]["timezone"], at) if not clashes(t, need, taken)]
        expected[i] = (*day, r["service_id"], r["slot_time"], free, not free)
    rows = booking_jobs.conflict_alternatives(spark, root).collect()
    ours = {r.request_id: (r.business_id, r.booking_date, r.service_id, r.slot_time, r.alternatives, r.day_full) for r in rows}
    assert len(rows) == len(ours) and ours == expected and expected
    assert all(r.slot_time not in r.alternatives for r in rows)


def test_audit_slot_answers(spark, root, world):
    businesses, needs, hold = world
    versions = collections.defaultdict(dict)
    for b in plain.load(root, "bookings"):
        versions[b["booking_id"]][b["updated_at"]] = b
    by_business = collections.defaultdict(list)
    for history in versions.values():
        by_business[next(iter(history.values()))["business_id"]].append(history)
    expected = {}
    for a in plain.load(root, "availability_requests"):
        key, at = (a["business_id"], a["service_id"]), a["responded_at"]
        if a["kind"] != "slots" or None in (at, a["booking_date"], a["slots"]) or a["failed"] or key not in needs:
            continue
        taken = []
        for history in by_business[a["business_id"]]:
            known = [moment for moment in history if moment <= at]
            booking = history[max(known)] if known else None
            if booking and booking["booking_date"] == a["booking_date"] and plain.interval(booking):
                if plain.blocks_at(booking, at, hold.get(a["business_id"], 15)):
                    taken.append(plain.interval(booking))
        free = {t for t in ahead(a["booking_date"], businesses[key[0]]["timezone"], at) if not clashes(t, needs[key], taken)}
        offered = {t for t in a["slots"] if t}
        wrong = sorted(offered - free), sorted(free - offered)
        expected[a["session_id"], a["request_seq"]] = (*key, a["booking_date"], *wrong, wrong == ([], []))
    rows = session_jobs.audit_slot_answers(spark, root).collect()
    ours = {(r.session_id, r.request_seq): tuple(r)[2:] for r in rows}
    assert len(rows) == len(ours) and ours == expected and expected


def test_audit_sees_bookings_as_they_were(spark):
    """Made-up bookings: a hold that ends, a cancelled one, and changes at the very moment of an answer."""
    from slotwise.operators.audits import audit_slot_answers
    from slotwise.schemas import AVAILABILITY_REQUESTS, BOOKINGS

    day, noon = dt.date(2024, 3, 20), dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    minute = lambda m: noon + dt.timedelta(minutes=m)

    def booking(i, slot, status, created, updated):
        return (i, 1, 7, day, slot, 60, status, "Ana", "", "", minute(created), minute(updated))

    stored = [
        booking(1, "09:00", "pending", 0, 0), booking(2, "10:00", "confirmed", 0, 5),
        booking(2, "10:00", "cancelled", 0, 20), booking(3, "15:00", "confirmed", 0, 30),
    ]
    names = [f.name for f in AVAILABILITY_REQUESTS.fields]

    def answer(seq, at):
        row = dict(session_id=5, request_seq=seq, business_id=1, service_id=7, kind="slots", booking_date=day,
                   issued_at=minute(at), responded_at=minute(at), failed=False, slots=[], ingested_at=minute(at))
        return tuple(row[n] for n in names)

    lookups = spark.createDataFrame([answer(s, at) for s, at in enumerate([-1, 0, 5, 15, 20, 30], 1)], AVAILABILITY_REQUESTS)
    businesses = spark.createDataFrame([(1, None, 15)], "business_id bigint, timezone string, pending_hold_minutes int")
    catalog = spark.createDataFrame([(1, 7, "60 min")], "business_id bigint, service_id bigint, duration string")
    rows = audit_slot_answers(lookups, spark.createDataFrame(stored, BOOKINGS), businesses, catalog).collect()
    taken = {r.request_seq: set(plain.TEMPLATE) - set(r.free_withheld) for r in rows}
    assert taken == {1: set(), 2: {"09:00"}, 3: {"09:00", "10:00"}, 4: {"10:00"}, 5: set(), 6: {"15:00"}}
