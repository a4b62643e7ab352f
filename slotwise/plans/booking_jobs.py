"""Booking jobs: request checks, admission, stored bookings and outcome metrics."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.operators import bookings as ops
from slotwise.operators import clients, metrics
from slotwise.plans.context import BookingData
from slotwise.session import run_dir
from slotwise.sources import read_partitioned, write_partitioned

STORED_BOOKING_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("slot_time", T.StringType()),
    T.StructField("duration_minutes", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("customer_notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Brazilian display mask of every request's phone, and whether it is usable."""
    return ops.normalize_phones(ops.distinct_requests(BookingData(spark, root).t.booking_requests))


def validate_requests(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Check every request; invalid ones are also written, with their flags, to a reject table."""
    validated = ops.validate_requests(ops.distinct_requests(BookingData(spark, root).t.booking_requests))
    path = rejects or f"{run_dir(spark, 'rejects')}/rejected_requests"
    validated.where("NOT is_valid").write.mode("errorifexists").parquet(path)
    return validated


def dedupe_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Which submits the double-submit guard keeps, and why the others were dropped."""
    return BookingData(spark, root).deduped


def booking_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Canonical six-field record of each accepted, valid request."""
    return BookingData(spark, root).payloads


def resolve_selection(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests whose service and date were on offer when they were submitted."""
    return BookingData(spark, root).resolved


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    """First-come-first-served decision for every resolved request."""
    return BookingData(spark, root).admission


def conflict_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For every request that lost its time slot, the times that were still free on its date."""
    data = BookingData(spark, root)
    offered, current = data.materialize(data.offered), data.materialize(data.current_bookings)
    candidates = data.materialize(ops.admission_candidates(offered, current, data.t.businesses))
    admission = ops.admit_bookings(candidates)
    return ops.conflict_alternatives(offered, candidates, admission, current, data.t.businesses)


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct request, computed over the whole table at once."""
    return BookingData(spark, root).outcomes


def write_bookings(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """Persist admitted requests as stored bookings partitioned by date, and read them back.

    ``batch`` names the requests being written, by default after their folder.
    A repeated or retried write replaces what its own batch wrote before and
    leaves all other batches of the same dates alone.
    """
    data = BookingData(spark, root)
    rows = ops.stored_bookings(data.outcomes, data.requests, data.payloads, data.resolved)
    path = out or f"{run_dir(spark, 'bookings')}/bookings"
    name = batch or hashlib.md5(root.encode()).hexdigest()
    write_partitioned(rows.withColumn("batch", F.lit(name)), path, ["batch", "booking_date"], replace_partitions=True)
    return read_partitioned(spark, path, STORED_BOOKING_SCHEMA)


def pending_hold_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per business, how its pending holds ended and how long they lasted."""
    tables = BookingData(spark, root).t
    return metrics.pending_hold_outcomes(tables.bookings, tables.businesses)


def rejected_request_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per business, why requests did not become bookings."""
    return metrics.rejected_request_reasons(BookingData(spark, root).outcomes)


def conflict_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per business and booking date, how often requests lost their slot."""
    data = BookingData(spark, root)
    return metrics.conflict_rate_daily(data.outcomes, data.requests)


def service_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per requested service: requests, sessions, admissions and demand rank."""
    data = BookingData(spark, root)
    return metrics.service_demand(data.requests, data.outcomes)


def popular_slot_times(spark: SparkSession, root: str) -> DataFrame:
    """Per business, admitted start times ranked by how often they were booked."""
    data = BookingData(spark, root)
    return metrics.popular_slot_times(data.outcomes, data.requests)


def latest_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Name and phone of each client's latest admitted request (batch form)."""
    data = BookingData(spark, root)
    return ops.latest_contacts(data.outcomes, data.requests, data.validated)


def category_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per business and catalog category: requests, admissions and conflict rate."""
    data = BookingData(spark, root)
    return metrics.category_demand(data.outcomes, data.requests, data.stored_catalog)


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per business: days from submission to the booked date of admitted requests."""
    data = BookingData(spark, root)
    return metrics.booking_lead_time(data.outcomes, data.requests, data.t.businesses)


def seed_fallback_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per business: whether its catalog and review feed come from the seed lists, and why."""
    data = BookingData(spark, root)
    return metrics.seed_fallback_coverage(data.t.businesses, data.t.services, data.t.reviews)


def client_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per business and month of a first appointment, how many clients had one in later months."""
    data = BookingData(spark, root)
    return clients.client_retention(data.requests.join(data.admitted, "request_id", "left_semi"))
