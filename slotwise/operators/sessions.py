"""Booking-page session operators over the interaction log.

A session's final state is rebuilt without replaying events one by one: every
event is turned into *writes* of the fields it changes (step, category,
service, date, time), and each field's final value is the one written by its
last writer in ``(ts, event_id)`` order. That is a ``max_by`` per field, a
partial aggregate Spark combines map-side and keeps in a streaming state
store, so late and out-of-order events need no sorting and the batch and
streaming forms share one definition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import local_date, open_days, zone_or_default

INITIAL_STEP = "0"
INITIAL_CATEGORY = "Todos"
DETAILS_STEP = "service-details"
SUCCESS_STEP = "3"
CONFLICT_STEP = "1"
LATE_AFTER_SECONDS = 600
# A 20-day horizon without Sundays and Mondays always keeps at least 14 open days.
SURE_DAYS = 14

STATE_COLUMNS = [
    "session_id", "business_id", "client_id", "step", "category", "service_id", "booking_date",
    "slot_time", "can_proceed", "can_submit", "n_events", "last_ts",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical copies."""
    return events.dropDuplicates(["event_id"])


def _nonblank(c: Column) -> Column:
    return c.isNotNull() & (c != "")


#: An index as decimal digits, with nothing after them, not even a line feed.
DIGITS = r"^[0-9]+\z"


def annotate_events(events: DataFrame, catalog: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each event with whether it takes effect and the field values it writes.

    A service selection counts only for a catalog service of the session's
    business; a date selection only for an index of the calendar as of the
    session's first event, in the business's zone.
    """
    firsts = events.groupBy("session_id").agg(F.min("ts").alias("first_ts"))
    zones = businesses.select("business_id", F.col("timezone"))
    services = catalog.select(
        "business_id", F.col("service_id").cast("string").alias("arg"), F.col("service_id").alias("known_service")
    )
    rows = (
        events.join(firsts, "session_id")
        .join(zones, "business_id", "left")
        .join(services, ["business_id", "arg"], "left")
    )
    days = open_days(local_date("first_ts", zone_or_default("timezone")))
    index = F.when(F.col("arg").rlike(DIGITS), F.col("arg").try_cast("int"))
    chosen_date = F.when(index < F.size(days), F.element_at(days, index + 1))
    action, arg = F.col("action"), F.col("arg")
    rows = rows.select(
        "event_id", "session_id", "client_id", "business_id", "ts", "action", "arg",
        F.struct("ts", "event_id").alias("ord"),
        ((action == "select_service") & F.col("known_service").isNotNull()).alias("service_ok"),
        ((action == "select_date") & chosen_date.isNotNull()).alias("date_ok"),
        ((action == "select_time") & _nonblank(arg)).alias("time_ok"),
        ((action == "set_category") & _nonblank(arg)).alias("category_ok"),
        ((action == "go_to_step") & _nonblank(arg)).alias("step_ok"),
        (action == "booking_succeeded").alias("succeeded"),
        (action == "booking_conflicted").alias("conflicted"),
        (action == "reset").alias("reset"),
        F.col("known_service"),
        chosen_date.alias("chosen_date"),
    )
    return rows


def event_writes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each event with the field writes it makes, before the session's calendar is known.

    A session's calendar depends on its first event, which a stream may see
    late. It always holds 14 or 15 open days, so a date index up to 13 is
    valid in any case, while index 14 is valid only with 15 open days; the two
    are kept apart and resolved once the first event is known.
    """
    services = catalog.select(
        "business_id", F.col("service_id").cast("string").alias("arg"), F.col("service_id").alias("known_service")
    )
    rows = events.join(services, ["business_id", "arg"], "left")
    action, arg = F.col("action"), F.col("arg")
    index = F.when(arg.rlike(DIGITS), arg.try_cast("int"))
    return rows.select(
        "event_id", "session_id", "client_id", "business_id", "ts", "arg",
        F.struct("ts", "event_id").alias("ord"),
        ((action == "select_service") & F.col("known_service").isNotNull()).alias("service_ok"),
        ((action == "select_date") & (index <= SURE_DAYS - 1)).alias("date_sure"),
        ((action == "select_date") & (index == SURE_DAYS)).alias("date_last"),
        index.alias("day_index"),
        ((action == "select_time") & _nonblank(arg)).alias("time_ok"),
        ((action == "set_category") & _nonblank(arg)).alias("category_ok"),
        ((action == "go_to_step") & _nonblank(arg)).alias("step_ok"),
        (action == "booking_succeeded").alias("succeeded"),
        (action == "booking_conflicted").alias("conflicted"),
        (action == "reset").alias("reset"),
        F.col("known_service"),
    )


def _last_write(writes: Column, value: Column) -> Column:
    """Value and order of the last event that writes the field; null when none did."""
    return F.max_by(F.when(writes, F.struct(value.alias("v"), F.col("ord").alias("ord"))), F.when(writes, F.col("ord")))


def state_aggregates() -> list[Column]:
    """Per-session partial aggregates of the field writes; all combine map-side and in state stores."""
    svc, sure, last, tme = F.col("service_ok"), F.col("date_sure"), F.col("date_last"), F.col("time_ok")
    cat, stp = F.col("category_ok"), F.col("step_ok")
    ok, bad, rst = F.col("succeeded"), F.col("conflicted"), F.col("reset")
    null_str, null_long, null_int = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("int")
    step_value = (
        F.when(svc, F.lit(DETAILS_STEP)).when(stp, F.col("arg")).when(ok, F.lit(SUCCESS_STEP))
        .when(bad, F.lit(CONFLICT_STEP)).otherwise(F.lit(INITIAL_STEP))
    )
    return [
        F.min("business_id").alias("business_id"),
        F.min("client_id").alias("client_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_events"),
        _last_write(svc | stp | ok | bad | rst, step_value).alias("w_step"),
        _last_write(cat | rst, F.when(cat, F.col("arg")).otherwise(F.lit(INITIAL_CATEGORY))).alias("w_category"),
        _last_write(svc | rst, F.when(svc, F.col("known_service")).otherwise(null_long)).alias("w_service"),
        _last_write(svc | sure | rst, F.when(sure, F.col("day_index")).otherwise(null_int)).alias("w_date"),
        F.max(F.when(last, F.col("ord"))).alias("w_last_day"),
        _last_write(svc | sure | tme | bad | rst, F.when(tme, F.col("arg")).otherwise(null_str)).alias("w_time"),
    ]


def session_partials(writes: DataFrame) -> DataFrame:
    return writes.groupBy("session_id").agg(*state_aggregates())


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per session from several, each made from other events of it by :func:`session_partials`."""
    fields = [c for c in partials.columns if c.startswith("w_") and c != "w_last_day"]
    return partials.groupBy("session_id").agg(
        F.min("business_id").alias("business_id"),
        F.min("client_id").alias("client_id"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_events").alias("n_events"),
        F.max("w_last_day").alias("w_last_day"),
        *(F.max_by(c, F.col(f"{c}.ord")).alias(c) for c in fields),
    )


def resolve_state(partials: DataFrame, businesses: DataFrame) -> DataFrame:
    """Final state from the per-session aggregates, with dates from the first event's calendar."""
    zones = businesses.select("business_id", F.col("timezone"))
    rows = partials.join(zones, "business_id", "left")
    days = open_days(local_date("first_ts", zone_or_default("timezone")))
    last_day_wins = (F.size(days) > SURE_DAYS) & F.col("w_last_day").isNotNull()
    date_from_last = last_day_wins & (F.col("w_date").isNull() | (F.col("w_last_day") > F.col("w_date.ord")))
    time_cleared = last_day_wins & (F.col("w_time").isNull() | (F.col("w_last_day") > F.col("w_time.ord")))
    booking_date = F.when(date_from_last, F.element_at(days, SURE_DAYS + 1)).otherwise(
        F.element_at(days, F.col("w_date.v") + 1)
    )
    state = rows.select(
        "session_id", "business_id", "client_id",
        F.coalesce(F.col("w_step.v"), F.lit(INITIAL_STEP)).alias("step"),
        F.when(F.col("w_category").isNull(), F.lit(INITIAL_CATEGORY)).otherwise(F.col("w_category.v")).alias("category"),
        F.col("w_service.v").alias("service_id"),
        booking_date.alias("booking_date"),
        F.when(time_cleared, F.lit(None).cast("string")).otherwise(F.col("w_time.v")).alias("slot_time"),
        F.col("n_events").cast("bigint").alias("n_events"),
        "last_ts",
    )
    can_proceed = F.col("booking_date").isNotNull() & F.col("slot_time").isNotNull()
    return state.withColumn("can_proceed", can_proceed).withColumn(
        "can_submit", can_proceed & F.col("service_id").isNotNull()
    ).select(*STATE_COLUMNS)


def session_state(events: DataFrame, catalog: DataFrame, businesses: DataFrame) -> DataFrame:
    """Final selection, step and readiness of every session, from its distinct events."""
    return resolve_state(session_partials(event_writes(events, catalog)), businesses)


def booking_funnel(annotated: DataFrame) -> DataFrame:
    """Per business: sessions, and sessions whose service, date and time selections took effect."""
    per_session = annotated.groupBy("session_id").agg(
        F.min("business_id").alias("business_id"),
        F.max(F.col("service_ok").cast("int")).alias("s"),
        F.max(F.col("date_ok").cast("int")).alias("d"),
        F.max(F.col("time_ok").cast("int")).alias("t"),
        F.max(F.col("succeeded").cast("int")).alias("ok"),
    )
    return per_session.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("s").cast("bigint").alias("n_service"),
        F.sum("d").cast("bigint").alias("n_date"),
        F.sum("t").cast("bigint").alias("n_time"),
        F.sum("ok").cast("bigint").alias("n_succeeded"),
    ).withColumn("conversion", (F.col("n_succeeded") / F.col("n_sessions")).cast("double"))


def abandoned_selections(states: DataFrame) -> DataFrame:
    """Sessions that ended ready to submit but never reached the success step."""
    return states.where(F.col("can_submit") & (F.col("step") != SUCCESS_STEP)).select(
        "session_id", "business_id", "client_id", "service_id", "booking_date", "slot_time", "last_ts"
    )


def rebooked_after_conflict(events: DataFrame) -> DataFrame:
    """Sessions that lost a slot: how many conflicts, and whether and how fast they still booked."""
    rows = events.select(
        "session_id", "business_id", "ts", "action", F.struct("ts", "event_id").alias("ord")
    )
    conflicts = rows.where(F.col("action") == "booking_conflicted").groupBy("session_id").agg(
        F.min("business_id").alias("business_id"),
        F.count(F.lit(1)).alias("n_conflicts"),
        F.min("ord").alias("first_conflict"),
    )
    recoveries = (
        rows.where(F.col("action") == "booking_succeeded")
        .join(conflicts.select("session_id", "first_conflict"), "session_id")
        .where(F.col("ord") > F.col("first_conflict"))
        .groupBy("session_id")
        .agg(F.min("ts").alias("recovered_at"))
    )
    out = conflicts.join(recoveries, "session_id", "left")
    first_ts = F.col("first_conflict.ts")
    return out.select(
        "session_id",
        "business_id",
        F.col("n_conflicts").cast("bigint"),
        first_ts.alias("first_conflict_ts"),
        F.col("recovered_at").isNotNull().alias("recovered"),
        ((F.unix_micros("recovered_at") - F.unix_micros(first_ts)) / F.lit(60_000_000.0)).alias("minutes_to_recover"),
    )


def late_arrivals(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per business and event date: how late events arrive after they happen."""
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        events.select("business_id", F.to_date("ts").alias("event_date"), lateness.alias("lateness"))
        .groupBy("business_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("lateness") > late_after_seconds, 1)).alias("n_late"),
            F.max("lateness").alias("max_lateness_s"),
        )
        .select(
            "business_id", "event_date", "n_events", "n_late",
            (F.col("n_late") / F.col("n_events")).cast("double").alias("late_share"),
            F.col("max_lateness_s").cast("double"),
        )
    )


def approx_distinct_clients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per business and ISO week: estimated distinct clients (HyperLogLog sketch) and exact events.

    A sketch lists its few first clients and only grows to its full size with
    many of them, so very many small groups take little memory.
    """
    week = F.date_trunc("week", F.col("ts")).cast("date")
    log_registers = math.ceil(2 * math.log2(1.04 / rsd))
    return events.groupBy("business_id", week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log_registers)).cast("double").alias("approx_clients"),
        F.count(F.lit(1)).alias("n_events"),
    )
