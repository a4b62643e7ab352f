"""Availability jobs: open days, candidate starts, stored bookings and free slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slotwise.operators import availability as ops
from slotwise.plans.context import BookingData
from slotwise.schemas import BOOKINGS
from slotwise.session import run_dir

FREE_SLOT_SCHEMA = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("slot_time", T.StringType()),
])


def publish_free_slots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Free start times of every catalog service and open day, written per business and date."""
    data = BookingData(spark, root)
    path = out or f"{run_dir(spark, 'free-slots')}/free_slots"
    return data.publish(data.free_slots.select(*FREE_SLOT_SCHEMA.fieldNames()), path, ["business_id", "booking_date"])


def booking_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each business's bookable days over the 20-day horizon, with Portuguese labels."""
    return BookingData(spark, root).calendar


def candidate_slots(spark: SparkSession, root: str) -> DataFrame:
    """Open days times the daily slot template, minus today's passed starts."""
    return BookingData(spark, root).candidates


def drop_past_slots(spark: SparkSession, root: str) -> DataFrame:
    """Offered times of answered lookups that had not passed when the answer arrived."""
    data = BookingData(spark, root)
    return ops.drop_past_slots(data.lookups, data.t.businesses)


def current_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the booking change log into the current-bookings table at ``out`` and read the table back.

    Only bookings that are new or newer than the stored ones are added, and the
    table is read as the latest version of each, so the same log adds nothing
    when it comes again.
    """
    log = BookingData(spark, root).t.bookings
    path = out or f"{run_dir(spark, 'current-bookings')}/current_bookings"
    spark.createDataFrame([], BOOKINGS).write.mode("ignore").parquet(path)
    ops.booking_changes(spark.read.schema(BOOKINGS).parquet(path), log).write.mode("append").parquet(path)
    return ops.current_bookings(spark.read.schema(BOOKINGS).parquet(path))


def blocking_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings that occupy time at the valuation instant, with minute intervals."""
    return BookingData(spark, root).blocking


def day_status(spark: SparkSession, root: str) -> DataFrame:
    """Free-slot count per catalog service and open day; full when none is left."""
    data = BookingData(spark, root)
    return ops.day_status(data.catalog, data.calendar, data.free_slots)


def next_free_slot(spark: SparkSession, root: str) -> DataFrame:
    """Earliest free start per catalog service, and the number of dates with one."""
    data = BookingData(spark, root)
    return ops.next_free_slot(data.catalog, data.free_slots)


def slot_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per business and open day: candidate starts, those taken by bookings, bookings."""
    data = BookingData(spark, root)
    return ops.slot_occupancy(data.calendar, data.candidates, data.blocking)


def publish_agenda(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each business's appointments of the next 20 days in time order, a folder per business and date."""
    data = BookingData(spark, root)
    current = data.materialize(data.current_bookings)
    blocking = ops.blocking_bookings(current, data.t.businesses, data.as_of)
    agenda = ops.staff_agenda(blocking, current, data.catalog, data.t.services, data.t.businesses, data.as_of)
    return data.publish(agenda, out or f"{run_dir(spark, 'agenda')}/agenda", ["business_id", "booking_date"])


def booked_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per business, month and category, what confirmed bookings are worth and what cancelled ones would have brought."""
    data = BookingData(spark, root)
    return ops.booked_revenue(data.current_bookings, data.catalog)
