"""Export jobs: appointments, confirmation outbox, calendar links and iCalendar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import exports as ops
from slotwise.plans.context import BookingData
from slotwise.session import run_dir
from slotwise.sources import read_text_documents, write_text_documents


def _appointments(data: BookingData) -> DataFrame:
    return ops.appointment_intervals(data.admitted, data.requests, data.resolved, data.validated, data.t.businesses)


def appointment_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock start and end, UTC stamps, title and description of each admitted booking."""
    return _appointments(BookingData(spark, root))


def export_confirmations(spark: SparkSession, root: str, out: str | None = None,
                         template: ops.MessageTemplate = ops.MessageTemplate()) -> DataFrame:
    """Build the confirmation outbox and write it partitioned by business; nothing is sent."""
    data = BookingData(spark, root)
    outbox = ops.confirmation_outbox(data.admitted, data.requests, data.resolved, data.validated,
                                     data.t.businesses, template)
    path = out or f"{run_dir(spark, 'outbox')}/outbox"
    return data.publish(outbox, path, ["business_id"])


def calendar_links(spark: SparkSession, root: str) -> DataFrame:
    """An add-to-calendar link for each admitted booking."""
    data = BookingData(spark, root)
    return ops.calendar_links(_appointments(data), data.t.businesses)


def export_ics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one iCalendar document per admitted booking, a folder per business, and read them back."""
    data = BookingData(spark, root)
    docs = ops.ics_documents(_appointments(data), data.t.businesses, data.as_of)
    path = out or f"{run_dir(spark, 'ics')}/ics"
    write_text_documents(docs, "ics", path, ["business_id"])
    back = read_text_documents(spark, path)
    return back.select(
        ops.ics_request_id(F.col("value")).alias("request_id"),
        F.col("business_id").cast("bigint").alias("business_id"),
        F.col("value").alias("ics"),
    )
