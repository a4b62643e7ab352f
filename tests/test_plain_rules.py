"""Jobs against the plain one-row-at-a-time statement of the same rules."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from conftest import data_folders
from helpers import multiset_diff, normalize
import plain_rules as plain
from slotwise.plans.context import DEFAULT_AS_OF, BookingData

CATALOG = ["business_id", "service_id", "pos", "title", "price", "duration", "description",
           "category", "icon", "popular", "media", "from_seed"]


@pytest.fixture(scope="module", params=data_folders())
def data(request, spark):
    return BookingData(spark, request.param)


def test_catalog(data):
    ours = [tuple(normalize(r[c]) for c in CATALOG) for r in data.catalog.collect()]
    theirs = [tuple(normalize(r[c]) for c in CATALOG) for r in plain.catalog(data.root)]
    assert multiset_diff(ours, theirs) == ([], [])


def test_catalog_is_live_or_seed_per_business(data):
    mixed = data.catalog.groupBy("business_id").agg(F.countDistinct("from_seed").alias("kinds")).where("kinds > 1")
    assert mixed.count() == 0


def test_free_slots(data):
    ours = {(r.business_id, r.service_id, r.booking_date, r.slot_time) for r in data.free_slots.collect()}
    assert ours == plain.free_slots(data.root, DEFAULT_AS_OF)


def test_request_outcomes(data):
    ours = {r.request_id: r.status for r in data.outcomes.collect()}
    theirs = plain.outcomes(data.root)
    assert ours == theirs
    assert collections.Counter(ours.values())["admitted"] > 0


def test_admitted_intervals_never_overlap(data):
    rows = (
        data.outcomes.where("status = 'admitted'")
        .join(data.resolved.select("request_id", "booking_date", "minutes"), "request_id")
        .join(data.requests.select("request_id", "slot_time"), "request_id")
        .collect()
    )
    by_day = collections.defaultdict(list)
    for r in rows:
        s = int(r.slot_time[:2]) * 60 + int(r.slot_time[3:])
        by_day[(r.business_id, r.booking_date)].append((s, s + max(r.minutes, 1) if r.minutes > 0 else s + 1))
    for intervals in by_day.values():
        intervals.sort()
        for (a1, e1), (a2, _) in zip(intervals, intervals[1:]):
            assert e1 <= a2


def test_every_request_gets_one_outcome(data):
    outcomes = data.outcomes
    assert outcomes.count() == outcomes.select("request_id").distinct().count() == data.requests.count()


def test_session_states(data):
    theirs = plain.session_states(data.root)
    ours = {r.session_id: r for r in data.session_states.collect()}
    assert set(ours) == set(theirs)
    for sid, s in ours.items():
        p = theirs[sid]
        assert (s.step, s.category, s.service_id, s.booking_date, s.slot_time, s.n_events) == (
            p["step"], p["category"], p["service_id"], p["booking_date"], p["slot_time"], p["n_events"]
        ), sid


def test_results_do_not_depend_on_partitioning(spark, data):
    base = {r.request_id: r.status for r in data.outcomes.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = BookingData(spark, data.root)
        assert {r.request_id: r.status for r in again.outcomes.collect()} == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
