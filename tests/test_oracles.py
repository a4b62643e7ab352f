"""Jobs against their independent DuckDB statements, on whole tables."""

from __future__ import annotations

import pytest

from conftest import data_folders
from helpers import duckdb_rows, multiset_diff, spark_rows
from slotwise.plans import availability_jobs, catalog_jobs, review_jobs, session_jobs, booking_jobs
from slotwise.plans.oracles import ORACLE_SQL

JOBS = {
    "scan_services": catalog_jobs.scan_services,
    "order_catalog": catalog_jobs.order_catalog,
    "match_seed": catalog_jobs.match_seed,
    "catalog_anomalies": catalog_jobs.catalog_anomalies,
    "scan_reviews": review_jobs.scan_reviews,
    "reviews_with_service": review_jobs.reviews_with_service,
    "top_reviews": review_jobs.top_reviews,
    "review_age": review_jobs.review_age,
    "review_rating_summary": review_jobs.review_rating_summary,
    "review_reply_rate": review_jobs.review_reply_rate,
    "booking_calendar": availability_jobs.booking_calendar,
    "candidate_slots": availability_jobs.candidate_slots,
    "current_bookings": availability_jobs.current_bookings,
    "blocking_bookings": availability_jobs.blocking_bookings,
    "late_arrivals": session_jobs.late_arrivals,
    "fresh_responses": session_jobs.fresh_responses,
    "stale_response_share": session_jobs.stale_response_share,
    "rebooked_after_conflict": session_jobs.rebooked_after_conflict,
    "normalize_phones": booking_jobs.normalize_phones,
    "normalize_reviews": review_jobs.normalize_reviews,
    "slots_with_fallback": session_jobs.slots_with_fallback,
    "drop_past_slots": availability_jobs.drop_past_slots,
    "slot_occupancy": availability_jobs.slot_occupancy,
    "seed_fallback_coverage": booking_jobs.seed_fallback_coverage,
}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, folder, name):
    df = JOBS[name](spark, folder)
    columns = df.columns
    ours = spark_rows(df, columns)
    theirs = duckdb_rows(ORACLE_SQL[name], folder, columns)
    only_ours, only_theirs = multiset_diff(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours[:3], only_theirs[:3])
    assert len(ours) > 0
