"""Interaction-log jobs: session states, funnels and slot-lookup metrics (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import audits, clients, lookups, metrics, sessions
from slotwise.plans.context import BookingData


def session_states(spark: SparkSession, root: str) -> DataFrame:
    """Final selection, step and readiness of every booking-page session (batch form)."""
    return BookingData(spark, root).session_states


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per business, sessions that got through service, date, time and success."""
    return sessions.booking_funnel(BookingData(spark, root).annotated_events)


def abandoned_selections(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that ended ready to submit but never booked, as follow-up leads."""
    return sessions.abandoned_selections(BookingData(spark, root).session_states)


def rebooked_after_conflict(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that lost a slot: whether and how fast they still booked."""
    return sessions.rebooked_after_conflict(BookingData(spark, root).events)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per business and day, how late interaction events arrive."""
    return sessions.late_arrivals(BookingData(spark, root).events)


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per business and week, estimated distinct clients and exact event count."""
    return sessions.approx_distinct_clients(BookingData(spark, root).events)


def fresh_responses(spark: SparkSession, root: str) -> DataFrame:
    """Slot-lookup answers still current when they arrived."""
    return lookups.fresh_responses(BookingData(spark, root).lookups)


def slots_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Times each answered lookup showed, with the local template for failures."""
    data = BookingData(spark, root)
    return lookups.slots_with_fallback(lookups.answers(data.lookups), data.t.businesses).select(
        "session_id", "request_seq", "business_id", "booking_date", "shown", "is_fallback", "is_full"
    )


def displayed_slots(spark: SparkSession, root: str) -> DataFrame:
    """What each page displayed: fresh answers only, failures falling back (batch form)."""
    return BookingData(spark, root).displayed


def stale_response_share(spark: SparkSession, root: str) -> DataFrame:
    """Per business and day, answers that arrived too late to be shown."""
    return lookups.stale_response_share(BookingData(spark, root).lookups)


def response_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per business, approximate median, 90th and 99th percentile answer delay."""
    return lookups.response_delay_quantiles(BookingData(spark, root).lookups)


def session_time_to_book(spark: SparkSession, root: str) -> DataFrame:
    """Per business, minutes from a session's first event to its first successful booking."""
    return metrics.session_time_to_book(BookingData(spark, root).events)


def unoffered_time_selections(spark: SparkSession, root: str) -> DataFrame:
    """Time selections the page was not offering at that moment."""
    data = BookingData(spark, root)
    displayed = lookups.slots_with_fallback(lookups.fresh_responses(data.lookups), data.t.businesses)
    return lookups.unoffered_time_selections(data.t.session_events, displayed, data.t.availability_requests)


def audit_slot_answers(spark: SparkSession, root: str) -> DataFrame:
    """Slot-lookup answers that offered taken times or withheld free ones, judged by the bookings of that moment."""
    data = BookingData(spark, root)
    lookup_rows = data.materialize(data.lookups)
    return audits.audit_slot_answers(lookup_rows, data.t.bookings, data.t.businesses, data.stored_catalog)


def related_services(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog service, the others that the same sessions viewed."""
    data = BookingData(spark, root)
    return clients.related_services(data.t.session_events, data.catalog)
