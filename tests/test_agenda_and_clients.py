"""Agenda, revenue, related services and returning clients against plain loops."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import plain_rules as plain
import pytest

from conftest import data_folders
from slotwise.plans import availability_jobs, booking_jobs, session_jobs
from slotwise.plans.context import DEFAULT_AS_OF


@pytest.fixture(scope="module", params=data_folders())
def root(request):
    return request.param


def test_agenda(spark, root):
    zones = {b["business_id"]: b["timezone"] for b in plain.load(root, "businesses")}
    titles = {(s["business_id"], s["service_id"]): s["title"] for s in plain.load(root, "services")}
    titles |= {(c["business_id"], c["service_id"]): c["title"] for c in plain.catalog(root)}
    hold, days = plain.holds(root), collections.defaultdict(list)
    for b in plain.current_bookings(root):
        today = plain.local(DEFAULT_AS_OF, zones.get(b["business_id"])).date()
        soon = today <= b["booking_date"] < today + dt.timedelta(days=20)
        if soon and plain.blocks_at(b, DEFAULT_AS_OF, hold.get(b["business_id"], 15)):
            days[b["business_id"], b["booking_date"]].append((*plain.interval(b), b["booking_id"], b))
    expected = {}
    for day, rows in days.items():
        busy = None
        for seq, (start, end, booking, b) in enumerate(sorted(rows, key=lambda r: (r[0], r[2])), 1):
            title = titles.get((b["business_id"], b["service_id"]))
            client = b["customer_name"], b["customer_phone"], b["customer_notes"]
            expected[booking] = (*day, seq, start, end, b["status"], title, *client, None if busy is None else start - busy)
            busy = end if busy is None else max(busy, end)
    rows = availability_jobs.publish_agenda(spark, root).collect()
    assert {r.booking_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected) > 0
    assert min(r[-1] for r in expected.values() if r[-1] is not None) < 0


def test_revenue(spark, root):
    entries = {(c["business_id"], c["service_id"]): c for c in plain.catalog(root)}
    expected = collections.defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), 0])
    for b in plain.current_bookings(root):
        if b["status"] in ("confirmed", "cancelled"):
            entry, lost = entries.get((b["business_id"], b["service_id"]), {}), b["status"] == "cancelled"
            row = expected[b["business_id"], b["booking_date"].replace(day=1), entry.get("category")]
            row[lost] += 1
            row[2 + lost] += entry.get("price") or 0
            row[4] += entry.get("price") is None
    rows = availability_jobs.booked_revenue(spark, root).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected and len(rows) == len(expected) > 0


def test_related_services(spark, root):
    known = {(c["business_id"], str(c["service_id"])): c["service_id"] for c in plain.catalog(root)}
    viewed = collections.defaultdict(set)
    for e in plain.load(root, "session_events"):
        if e["action"] == "select_service" and (e["business_id"], e["arg"]) in known:
            viewed[e["business_id"], e["session_id"]].add(known[e["business_id"], e["arg"]])
    together, viewers = collections.defaultdict(collections.Counter), collections.Counter()
    for (business, _), services in viewed.items():
        for a in services:
            viewers[business, a] += 1
            together[business, a].update(services - {a})
    expected = {
        (*key, b): (n, n / viewers[key], 1 + sum(m > n for m in counts.values()))
        for key, counts in together.items() for b, n in counts.items()
    }
    rows = session_jobs.related_services(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected) > 0


def test_retention(spark, root):
    status = plain.outcomes(root)
    months = collections.defaultdict(set)
    for r in plain.load(root, "booking_requests"):
        if status[r["request_id"]] == "admitted":
            months[r["business_id"], r["client_id"]].add(12 * r["booking_date"].year + r["booking_date"].month - 1)
    counts, sizes = collections.Counter(), collections.Counter()
    for (business, _), active in months.items():
        first = min(active)
        cohort = (business, dt.date(first // 12, first % 12 + 1, 1))
        sizes[cohort] += 1
        counts.update((*cohort, month - first) for month in active)
    expected = {key: (n, sizes[key[:2]], n / sizes[key[:2]]) for key, n in counts.items()}
    rows = booking_jobs.client_retention(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected) > 0
