"""Availability operators: open days, candidate start times, blocking bookings, free slots.

Free-time checks never pair bookings with slots one by one. For a template
start ``s`` and a blocking interval ``[a, e)``, a service of ``D`` minutes
starting at ``s`` collides exactly when ``e > s`` and ``max(a - s, 0) < D``.
So the only thing a business-day's bookings contribute to slot ``s`` is the
*smallest* such gap, a MIN aggregate that Spark combines map-side before the
shuffle: a day with any number of bookings reduces to at most ten rows, one
per template start, however skewed the bookings are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import (
    HORIZON_DAYS,
    SLOT_TEMPLATE,
    instant,
    is_past_slot,
    local_date,
    local_minute,
    month_label,
    open_days,
    slot_minute,
    weekday_label,
    zone_or_default,
)
from slotwise.functions.durations import label_minutes

DEFAULT_HOLD_MINUTES = 15
DAY_MINUTES = 1440
CONFIRMED = "confirmed"
PENDING = "pending"

BOOKING_COLUMNS = [
    "booking_id", "business_id", "service_id", "booking_date", "slot_time", "duration_minutes",
    "status", "customer_name", "customer_phone", "customer_notes", "created_at", "updated_at",
]


def template_slots() -> Column:
    """The daily template as an array of (slot_time, slot_minute) structs."""
    return F.array(*[
        F.struct(F.lit(t).alias("slot_time"), F.lit(int(t[:2]) * 60 + int(t[3:])).alias("slot_minute"))
        for t in SLOT_TEMPLATE
    ])


def business_clock(businesses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per business: its zone, and the local date and minute of ``as_of``."""
    zone = zone_or_default("timezone")
    now = instant(as_of)
    return businesses.select(
        "business_id",
        zone.alias("zone"),
        local_date(now, zone).alias("today"),
        local_minute(now, zone).alias("now_minute"),
    )


def booking_calendar(businesses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open days of the 20-day horizon per business (no Sundays or Mondays), with labels."""
    clock = business_clock(businesses, as_of)
    days = clock.select("business_id", F.posexplode(open_days(F.col("today"))).alias("day_index", "booking_date"))
    return days.select(
        "business_id",
        "booking_date",
        F.col("day_index").cast("int").alias("day_index"),
        F.dayofmonth("booking_date").alias("day"),
        weekday_label("booking_date").alias("weekday"),
        month_label("booking_date").alias("month"),
    )


def candidate_slots(businesses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every open day times the slot template, minus the local today's passed starts."""
    clock = business_clock(businesses, as_of)
    days = clock.select(
        "business_id", "today", "now_minute", F.explode(open_days(F.col("today"))).alias("booking_date")
    )
    slots = days.select(
        "business_id", "booking_date", "today", "now_minute", F.explode(template_slots()).alias("t")
    )
    return slots.where(
        ~is_past_slot(F.col("booking_date"), F.col("t.slot_minute"), F.col("today"), F.col("now_minute"))
    ).select("business_id", "booking_date", F.col("t.slot_time").alias("slot_time"), F.col("t.slot_minute").alias("slot_minute"))


def current_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id: its version with the greatest ``updated_at``.

    ``max_by`` is a partial aggregate, so repeated and superseded versions are
    collapsed map-side before the shuffle on ``booking_id``.
    """
    latest = bookings.groupBy("booking_id").agg(F.max_by(F.struct(*BOOKING_COLUMNS), "updated_at").alias("b"))
    return latest.select(*[F.col(f"b.{c}").alias(c) for c in BOOKING_COLUMNS])


def booking_changes(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Latest versions in a change log that a stored bookings table does not have yet."""
    known = current_bookings(stored).select("booking_id", F.col("updated_at").alias("known_at"))
    rows = current_bookings(log).join(known, "booking_id", "left")
    return rows.where("known_at IS NULL OR updated_at > known_at").select(*BOOKING_COLUMNS)


def hold_minutes(c: Column) -> Column:
    """A business's pending hold: its setting, or 15 minutes when null or 0."""
    return F.coalesce(F.when(c != 0, c), F.lit(DEFAULT_HOLD_MINUTES))


def booking_minutes(current: DataFrame) -> DataFrame:
    """Minute interval ``[start_minute, end_minute)`` of each booking on its date."""
    start = slot_minute("slot_time")
    length = F.coalesce(F.when(F.col("duration_minutes") != 0, F.col("duration_minutes")), F.lit(1))
    return current.withColumn("start_minute", start).withColumn(
        "end_minute", F.when(start.isNotNull(), F.least(start + length, F.lit(DAY_MINUTES)))
    )


def blocking_bookings(current: DataFrame, businesses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current bookings that occupy time at ``as_of``: confirmed, or pending within the hold."""
    holds = businesses.select("business_id", hold_minutes(F.col("pending_hold_minutes")).alias("hold"))
    with_hold = current.join(holds, "business_id", "left").withColumn(
        "hold", F.coalesce("hold", F.lit(DEFAULT_HOLD_MINUTES))
    )
    now = instant(as_of)
    blocks = (F.col("status") == CONFIRMED) | (
        (F.col("status") == PENDING)
        & (now < F.timestamp_add("MINUTE", F.col("hold"), F.col("created_at")))
    )
    return booking_minutes(with_hold.where(blocks)).select(
        "booking_id", "business_id", "booking_date",
        F.col("start_minute").cast("int"), F.col("end_minute").cast("int"), "status",
    )


def slot_gaps(blocking: DataFrame) -> DataFrame:
    """Per business, date and template start ``s``: the least ``max(start - s, 0)`` over
    blocking intervals that end after ``s``. Null when nothing lies ahead of ``s``.
    """
    spread = blocking.where(F.col("start_minute").isNotNull()).select(
        "business_id", "booking_date", "start_minute", "end_minute", F.explode(template_slots()).alias("t")
    )
    return (
        spread.where(F.col("end_minute") > F.col("t.slot_minute"))
        .groupBy("business_id", "booking_date", F.col("t.slot_minute").alias("slot_minute"))
        .agg(F.min(F.greatest(F.col("start_minute") - F.col("t.slot_minute"), F.lit(0))).alias("gap"))
    )


def service_minutes(catalog: DataFrame) -> DataFrame:
    """Catalog minutes per service, with non-positive durations occupying one minute."""
    minutes = label_minutes("duration")
    return catalog.select(
        "business_id", "service_id", F.when(minutes > 0, minutes).otherwise(F.lit(1.0)).alias("need")
    )


def free_slots(catalog: DataFrame, candidates: DataFrame, blocking: DataFrame) -> DataFrame:
    """Catalog services times candidate starts whose ``[s, s + D)`` meets no blocking interval."""
    gaps = slot_gaps(blocking)
    slots = candidates.join(gaps, ["business_id", "booking_date", "slot_minute"], "left")
    paired = slots.join(service_minutes(catalog), "business_id")
    return paired.where(F.col("gap").isNull() | (F.col("gap") >= F.col("need"))).select(
        "business_id", "service_id", "booking_date", "slot_time", "slot_minute"
    )


def day_status(catalog: DataFrame, calendar: DataFrame, free: DataFrame) -> DataFrame:
    """Every catalog service and open day, with its free-slot count; full when none is left."""
    counts = free.groupBy("business_id", "service_id", "booking_date").agg(F.count(F.lit(1)).alias("free_slots"))
    days = catalog.select("business_id", "service_id").join(calendar.select("business_id", "booking_date"), "business_id")
    return (
        days.join(counts, ["business_id", "service_id", "booking_date"], "left")
        .select(
            "business_id", "service_id", "booking_date",
            F.coalesce("free_slots", F.lit(0)).cast("bigint").alias("free_slots"),
        )
        .withColumn("is_full", F.col("free_slots") == 0)
    )


def next_free_slot(catalog: DataFrame, free: DataFrame) -> DataFrame:
    """Earliest free start per catalog service, and the number of dates with any free start."""
    firsts = free.groupBy("business_id", "service_id").agg(
        F.min(F.struct("booking_date", "slot_minute", "slot_time")).alias("first"),
        F.countDistinct("booking_date").alias("n_free_days"),
    )
    return catalog.select("business_id", "service_id").join(firsts, ["business_id", "service_id"], "left").select(
        "business_id",
        "service_id",
        F.col("first.booking_date").alias("booking_date"),
        F.col("first.slot_time").alias("slot_time"),
        F.coalesce("n_free_days", F.lit(0)).cast("bigint").alias("n_free_days"),
    )


def slot_occupancy(calendar: DataFrame, candidates: DataFrame, blocking: DataFrame) -> DataFrame:
    """Per business and open day: candidate starts, those inside a blocking interval, and bookings."""
    gaps = slot_gaps(blocking)
    per_day = (
        candidates.join(gaps, ["business_id", "booking_date", "slot_minute"], "left")
        .groupBy("business_id", "booking_date")
        .agg(
            F.count(F.lit(1)).alias("n_candidates"),
            F.count(F.when(F.col("gap") == 0, 1)).alias("n_blocked"),
        )
    )
    bookings_per_day = blocking.groupBy("business_id", "booking_date").agg(F.count(F.lit(1)).alias("n_bookings"))
    return (
        calendar.select("business_id", "booking_date")
        .join(per_day, ["business_id", "booking_date"], "left")
        .join(bookings_per_day, ["business_id", "booking_date"], "left")
        .select(
            "business_id",
            "booking_date",
            F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
            F.coalesce("n_blocked", F.lit(0)).cast("bigint").alias("n_blocked"),
            F.when(F.coalesce("n_candidates", F.lit(0)) > 0, F.col("n_blocked") / F.col("n_candidates"))
            .cast("double").alias("share_blocked"),
            F.coalesce("n_bookings", F.lit(0)).cast("bigint").alias("n_bookings"),
        )
    )


def drop_past_slots(lookups: DataFrame, businesses: DataFrame) -> DataFrame:
    """Offered times of answered lookups, minus those already past when the answer arrived."""
    zones = businesses.select("business_id", F.col("timezone"))
    answered = lookups.where(F.col("slots").isNotNull()).join(zones, "business_id", "left")
    zone = zone_or_default("timezone")
    entries = answered.select(
        "session_id", "request_seq", "business_id", "booking_date",
        local_date("responded_at", zone).alias("now_date"),
        local_minute("responded_at", zone).alias("now_minute"),
        F.explode("slots").alias("slot_time"),
    ).where(F.col("slot_time").isNotNull() & (F.col("slot_time") != ""))
    past = is_past_slot(F.col("booking_date"), slot_minute("slot_time"), F.col("now_date"), F.col("now_minute"))
    return (
        entries.where(~F.coalesce(past, F.lit(False)))
        .select("session_id", "request_seq", "business_id", "booking_date", "slot_time")
        .dropDuplicates(["session_id", "request_seq", "slot_time"])
    )


def staff_agenda(blocking: DataFrame, current: DataFrame, catalog: DataFrame, services: DataFrame, businesses: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """Appointments of the next 20 calendar days in time order, with client, service and the gap before each.

    The gap is counted from the latest end of all earlier appointments, so it
    is right after a long one that spans short ones, and negative for a double
    booking. Appointments without a readable time come last in their day.
    """
    entry = ["business_id", "service_id"]
    days = business_clock(businesses, as_of).select("business_id", "today")
    unknown_today = local_date(instant(as_of), zone_or_default(F.lit(None).cast("string")))
    rows = blocking.join(days, "business_id", "left").withColumn("today", F.coalesce("today", unknown_today))
    rows = rows.where(F.col("booking_date").between(F.col("today"), F.date_add("today", HORIZON_DAYS - 1)))
    clients = current.select("booking_id", "service_id", "customer_name", "customer_phone", "customer_notes")
    published = catalog.select(*entry, F.struct("title").alias("entry"))
    rows = rows.join(clients, "booking_id").join(published, entry, "left").join(
        services.select(*entry, F.col("title").alias("stored_title")), entry, "left"
    )
    day = Window.partitionBy("business_id", "booking_date").orderBy(F.asc_nulls_last("start_minute"), "booking_id")
    busy_until = F.max("end_minute").over(day.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "booking_id", "business_id", "booking_date", F.row_number().over(day).cast("int").alias("seq"),
        "start_minute", "end_minute", "status",
        F.when(F.col("entry").isNotNull(), F.col("entry.title")).otherwise(F.col("stored_title")).alias("title"),
        "customer_name", "customer_phone", "customer_notes", (F.col("start_minute") - busy_until).cast("int").alias("gap_minutes"),
    )


def booked_revenue(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per business, month and catalog category: value of confirmed bookings, and of cancelled ones."""
    entries = catalog.select("business_id", "service_id", "category", "price")
    rows = current.where(F.col("status").isin(CONFIRMED, "cancelled")).join(entries, ["business_id", "service_id"], "left")
    is_confirmed = F.col("status") == CONFIRMED

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("price"))), F.lit(0)).cast("decimal(22,2)")

    return rows.groupBy("business_id", F.trunc("booking_date", "month").alias("month"), "category").agg(
        F.count_if(is_confirmed).alias("n_confirmed"), F.count_if(~is_confirmed).alias("n_cancelled"),
        total(is_confirmed).alias("revenue"), total(~is_confirmed).alias("lost_revenue"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
    )
