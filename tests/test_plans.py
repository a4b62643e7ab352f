"""Physical plans of the batch jobs stay inside the JVM and never pair whole tables."""

from __future__ import annotations

import re

import pytest

from slotwise.plans import availability_jobs, booking_jobs, catalog_jobs, review_jobs, session_jobs
from slotwise.operators import reviews
from slotwise.plans.context import BookingData

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas")

JOBS = [
    catalog_jobs.order_catalog, catalog_jobs.match_seed, catalog_jobs.normalize_services,
    catalog_jobs.services_by_category, catalog_jobs.category_options, catalog_jobs.price_list,
    catalog_jobs.catalog_anomalies, review_jobs.top_reviews, review_jobs.normalize_reviews,
    review_jobs.review_cards, availability_jobs.day_status, availability_jobs.next_free_slot,
    availability_jobs.slot_occupancy, availability_jobs.drop_past_slots, booking_jobs.admit_bookings,
    booking_jobs.dedupe_submissions, booking_jobs.service_demand, session_jobs.session_states,
    session_jobs.booking_funnel, session_jobs.rebooked_after_conflict, session_jobs.stale_response_share,
    session_jobs.unoffered_time_selections,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_or_nested_loop_operators(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    assert not FORBIDDEN.findall(plan)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical_plan(review_jobs.scan_reviews(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,approved)]" in plan
    plan = physical_plan(review_jobs.review_age(spark, sf0001))
    assert re.search(r"ReadSchema: struct<review_id:bigint,created_at:timestamp>", plan)


def test_top_reviews_limit_is_applied_before_the_shuffle(spark, sf0001):
    text = physical_plan(reviews.top_reviews(BookingData(spark, sf0001).approved))
    assert "WindowGroupLimit" in text
