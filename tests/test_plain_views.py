"""Derived views against plain Python computations over the plain rules' results."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from conftest import data_folders
from helpers import multiset_diff, normalize
import plain_rules as plain
from slotwise.operators import availability, catalog, lookups, reviews, sessions
from slotwise.plans.context import DEFAULT_AS_OF, BookingData

FEED = ["business_id", "pos", "review_id", "name", "meta", "time", "rating", "text", "owner_reply", "from_seed"]


@pytest.fixture(scope="module", params=data_folders())
def data(request, spark):
    return BookingData(spark, request.param)


@pytest.fixture(scope="module")
def plain_catalog(data):
    return plain.catalog(data.root)


@pytest.fixture(scope="module")
def plain_outcomes(data):
    return plain.outcomes(data.root)


@pytest.fixture(scope="module")
def requests(data):
    return {r["request_id"]: r for r in plain.load(data.root, "booking_requests")}


def test_review_feed(data):
    ours = [tuple(normalize(r[c]) for c in FEED) for r in data.review_feed.collect()]
    theirs = [tuple(normalize(r[c]) for c in FEED) for r in plain.review_feed(data.root, DEFAULT_AS_OF)]
    assert multiset_diff(ours, theirs) == ([], [])


def test_review_views(data):
    feed = plain.review_feed(data.root, DEFAULT_AS_OF)
    sizes = collections.Counter(r["business_id"] for r in feed)
    overflow = {r.business_id: (r.feed_size, r.has_more) for r in reviews.review_overflow(data.review_feed).collect()}
    assert overflow == {b: (n, n > 6) for b, n in sizes.items()}
    preview = {(r.business_id, r.pos) for r in reviews.review_preview(data.review_feed).collect()}
    assert preview == {(r["business_id"], r["pos"]) for r in feed if r["pos"] <= 6}
    cards = {(r.business_id, r.pos): (r.stars, r.has_reply) for r in reviews.review_cards(data.review_feed).collect()}
    assert cards == {(r["business_id"], r["pos"]): (r["rating"] if (r["rating"] or 0) > 0 else 0,
                                                    r["owner_reply"] not in (None, "")) for r in feed}


def test_category_views(data, plain_catalog):
    by_business = collections.defaultdict(list)
    for row in plain_catalog:
        by_business[row["business_id"]].append(row)
    expected_sections, expected_options = {}, set()
    for business, rows in by_business.items():
        firsts = {}
        for row in sorted(rows, key=lambda r: r["pos"]):
            firsts.setdefault(row["category"], row["pos"])
        ordered = sorted(firsts, key=lambda c: (firsts[c], c))
        expected_options.add((business, 0, "Todos"))
        for i, category in enumerate(ordered, start=1):
            ids = [r["service_id"] for r in sorted(rows, key=lambda r: r["pos"]) if r["category"] == category]
            expected_sections[(business, category)] = (i, ids, len(ids))
            expected_options.add((business, i, category))
    sections = {(r.business_id, r.category): (r.section, list(r.service_ids), r.n_services)
                for r in catalog.services_by_category(data.catalog).collect()}
    assert sections == expected_sections
    options = {(r.business_id, r.position, r.option) for r in catalog.category_options(data.catalog).collect()}
    assert options == expected_options
    chosen = {(r.business_id, r.service_id) for r in catalog.filter_category(data.catalog, "Cabelo").collect()}
    assert chosen == {(r["business_id"], r["service_id"]) for r in plain_catalog if r["category"] == "Cabelo"}
    assert catalog.filter_category(data.catalog, "Todos").count() == len(plain_catalog)


def brl(value):
    if value is None:
        return None
    cents = round(abs(value) * 100)
    whole, frac = divmod(int(cents), 100)
    text = f"{whole:,}".replace(",", ".") + f",{frac:02d}"
    return ("-" if value < 0 else "") + "R$ " + text


def test_price_list_and_durations(data, plain_catalog):
    ours = {(r.business_id, r.service_id): (r.price_label, r.badge, r.media_mode)
            for r in catalog.price_list(data.catalog).collect()}
    expected = {}
    for r in plain_catalog:
        media = r["media"]
        mode = "pair" if media is not None and len(media) == 2 else "single" if media is not None and len(media) == 1 \
            else "placeholder"
        expected[(r["business_id"], r["service_id"])] = (
            brl(r["price"]), "Mais procurado" if r["popular"] is True else "Atendimento premium", mode)
    assert ours == expected
    minutes = {(r.business_id, r.service_id): r.minutes for r in catalog.parse_durations(data.catalog).collect()}
    assert minutes == {(r["business_id"], r["service_id"]): plain.label_minutes(r["duration"]) for r in plain_catalog}


def test_day_status_and_next_free_slot(data, plain_catalog):
    free = plain.free_slots(data.root, DEFAULT_AS_OF)
    zones = {b["business_id"]: b["timezone"] for b in plain.load(data.root, "businesses")}
    counts = collections.Counter((b, s, d) for b, s, d, _ in free)
    expected = {}
    for r in plain_catalog:
        today = plain.local(DEFAULT_AS_OF, zones[r["business_id"]]).date()
        for day in plain.open_days(today):
            n = counts.get((r["business_id"], r["service_id"], day), 0)
            expected[(r["business_id"], r["service_id"], day)] = (n, n == 0)
    ours = {(r.business_id, r.service_id, r.booking_date): (r.free_slots, r.is_full)
            for r in availability.day_status(data.catalog, data.calendar, data.free_slots).collect()}
    assert ours == expected
    firsts = {}
    for b, s, d, t in free:
        key = (b, s)
        if key not in firsts or (d, plain.minute_of(t)) < (firsts[key][0], plain.minute_of(firsts[key][1])):
            firsts[key] = (d, t)
    days = collections.defaultdict(set)
    for b, s, d, _ in free:
        days[(b, s)].add(d)
    nxt = {(r.business_id, r.service_id): (r.booking_date, r.slot_time, r.n_free_days)
           for r in availability.next_free_slot(data.catalog, data.free_slots).collect()}
    assert nxt == {(r["business_id"], r["service_id"]): (*firsts.get((r["business_id"], r["service_id"]), (None, None)),
                                                         len(days[(r["business_id"], r["service_id"])]))
                   for r in plain_catalog}


def test_funnel_and_abandoned(data):
    flags = plain.session_flags(data.root)
    states = plain.session_states(data.root)
    funnel = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for f in flags.values():
        row = funnel[f["business_id"]]
        row[0] += 1
        row[1] += f["s"]
        row[2] += f["d"]
        row[3] += f["t"]
        row[4] += f["ok"]
    ours = {r.business_id: [r.n_sessions, r.n_service, r.n_date, r.n_time, r.n_succeeded]
            for r in sessions.booking_funnel(data.annotated_events).collect()}
    assert ours == dict(funnel)
    abandoned = {r.session_id for r in sessions.abandoned_selections(data.session_states).collect()}
    assert abandoned == {sid for sid, s in states.items()
                         if s["booking_date"] is not None and s["slot_time"] is not None
                         and s["service_id"] is not None and s["step"] != "3"}


def test_estimates_within_five_percent(data):
    events = {e["event_id"]: e for e in plain.load(data.root, "session_events")}.values()
    clients = collections.defaultdict(set)
    counts = collections.Counter()
    for e in events:
        day = e["ts"].astimezone(dt.timezone.utc).date()
        week = day - dt.timedelta(days=day.weekday())
        clients[(e["business_id"], week)].add(e["client_id"])
        counts[(e["business_id"], week)] += 1
    ours = {(r.business_id, r.week_start): (r.approx_clients, r.n_events)
            for r in sessions.approx_distinct_clients(data.events).collect()}
    assert ours.keys() == clients.keys()
    for key, ids in clients.items():
        assert abs(ours[key][0] - len(ids)) <= 0.05 * len(ids) and ours[key][1] == counts[key]

    delays = collections.defaultdict(list)
    for r in {(r["session_id"], r["request_seq"]): r for r in plain.load(data.root, "availability_requests")}.values():
        if r["kind"] == "slots" and r["responded_at"] is not None:
            delays[r["business_id"]].append((r["responded_at"] - r["issued_at"]).total_seconds())
    ours = {r.business_id: r for r in lookups.response_delay_quantiles(data.lookups).collect()}
    for business, values in delays.items():
        ordered = sorted(values)
        row = ours[business]
        assert row.n_answers == len(values)
        for q, got in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            exact = next(v for i, v in enumerate(ordered, start=1) if i >= q * len(ordered))
            assert abs(got - exact) <= 0.05 * abs(exact) + 1e-6
