"""Request-level outputs (payloads, lookups, appointments, stored bookings) against plain computations."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_folders
import plain_rules as plain
from slotwise.operators import bookings, exports, lookups
from slotwise.plans.context import BookingData

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=data_folders())
def data(request, spark):
    return BookingData(spark, request.param)


@pytest.fixture(scope="module")
def world(data):
    status = plain.outcomes(data.root)
    requests = {r["request_id"]: r for r in plain.load(data.root, "booking_requests")}
    businesses = {b["business_id"]: b for b in plain.load(data.root, "businesses")}
    entries = {(c["business_id"], c["service_id"]): c for c in plain.catalog(data.root)}
    return status, requests, businesses, entries


def test_payloads_of_accepted_requests(data, world):
    status, requests, _, _ = world
    accepted = {rid for rid, s in status.items() if s in ("unavailable", "admitted", "conflict")}
    ours = {r.request_id: tuple(r)[1:] for r in data.payloads.collect()}
    assert set(ours) == accepted
    for rid in accepted:
        r = requests[rid]
        assert ours[rid] == (r["service_id"], r["booking_date"].isoformat(), r["slot_time"],
                             plain.collapse(r["customer_name"]), plain.collapse(plain.mask(r["customer_phone"])),
                             plain.collapse(r["customer_notes"]))


def test_resolved_day_index_and_minutes(data, world):
    status, requests, businesses, entries = world
    ours = {r.request_id: r for r in data.resolved.collect()}
    assert set(ours) == {rid for rid, s in status.items() if s in ("admitted", "conflict")}
    for rid, row in ours.items():
        r = requests[rid]
        today = plain.local(r["submitted_at"], businesses[r["business_id"]]["timezone"]).date()
        entry = entries[(r["business_id"], r["service_id"])]
        assert row.day_index == plain.open_days(today).index(r["booking_date"])
        assert (row.title, row.duration, row.minutes) == (entry["title"], entry["duration"],
                                                         plain.label_minutes(entry["duration"]))


def test_appointments_and_stored_bookings(spark, data, world):
    status, requests, businesses, entries = world
    appointments = {r.request_id: r for r in exports.appointment_intervals(
        data.admitted, data.requests, data.resolved, data.validated, data.t.businesses).collect()}
    admitted = {rid for rid, s in status.items() if s == "admitted"}
    assert set(appointments) == admitted
    stored = {r.booking_id: r for r in bookings.stored_bookings(
        data.outcomes, data.requests, data.payloads, data.resolved).collect()}
    assert set(stored) == admitted
    for rid in admitted:
        r = requests[rid]
        b = businesses[r["business_id"]]
        entry = entries[(r["business_id"], r["service_id"])]
        minutes = int(plain.label_minutes(entry["duration"]))
        start = dt.datetime.combine(r["booking_date"], dt.time()) + dt.timedelta(minutes=plain.minute_of(r["slot_time"]))
        end = start + dt.timedelta(minutes=minutes)
        zone = plain.ZoneInfo(b["timezone"] or plain.DEFAULT_ZONE)

        def stamp(wall):
            return wall.replace(tzinfo=zone).astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")

        a = appointments[rid]
        name, notes = plain.clean(r["customer_name"]), plain.clean(r["customer_notes"])
        lines = ([f"Cliente: {name}"] if name else []) + ([f"Observações: {notes}"] if notes else [])
        title = b["business_name"] if entry["title"] is None else f"{entry['title']} - {b['business_name']}"
        assert (a.start_local, a.end_local, a.start_utc, a.end_utc, a.title, a.description) == (
            start, end, stamp(start), stamp(end), title, "\n".join(lines))
        s = stored[rid]
        assert (s.duration_minutes, s.customer_phone, s.created_at) == (
            minutes, plain.collapse(plain.mask(r["customer_phone"])), r["submitted_at"].astimezone(UTC).replace(tzinfo=None)
            if s.created_at.tzinfo is None else r["submitted_at"])


def test_unoffered_time_selections(data):
    shown = {}
    for r in lookups.displayed_slots(data.lookups, data.t.businesses).collect():
        shown[(r.session_id, r.request_seq)] = list(r.shown)
    answers = {}
    for r in plain.load(data.root, "availability_requests"):
        key = (r["session_id"], r["request_seq"])
        if key in shown:
            answers[key] = r["responded_at"]
    by_session = {}
    for (sid, seq), at in answers.items():
        by_session.setdefault(sid, []).append((at, seq))
    issued = {}
    for r in plain.load(data.root, "availability_requests"):
        if r["issued_at"] is not None:
            issued.setdefault(r["session_id"], []).append(r["issued_at"])
    expected = {}
    for e in {e["event_id"]: e for e in plain.load(data.root, "session_events")}.values():
        if e["action"] != "select_time" or plain.blank(e["arg"]):
            continue
        seen = [(at, seq) for at, seq in by_session.get(e["session_id"], []) if at <= e["ts"]]
        # A request issued after the answer arrived, and no later than the selection, has cleared the page.
        if not seen or any(max(seen)[0] < at <= e["ts"] for at in issued.get(e["session_id"], [])):
            expected[e["event_id"]] = "nothing_shown"
        else:
            page = shown[(e["session_id"], max(seen)[1])]
            if e["arg"] not in page:
                expected[e["event_id"]] = "not_offered"
    ours = {r.event_id: r.reason for r in lookups.unoffered_time_selections(data.events, data.displayed, data.lookups).collect()}
    assert ours == expected
