"""Audits of slot-lookup answers against what was booked when they arrived.

A version of a booking takes time from the moment it was stored until the next
version, or until its hold ends. The beginnings and ends of these spells and
the answers of one business and date form one timeline. It is read once in
order, so no answer is paired with the day's bookings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import (
    SLOT_TEMPLATE,
    is_past_slot,
    local_date,
    local_minute,
    slot_minute,
    template_array,
    zone_or_default,
)
from slotwise.operators.availability import (
    BOOKING_COLUMNS,
    CONFIRMED,
    DEFAULT_HOLD_MINUTES,
    PENDING,
    booking_minutes,
    hold_minutes,
    service_minutes,
)
from slotwise.operators.lookups import answers

TEMPLATE_MINUTES = [int(t[:2]) * 60 + int(t[3:]) for t in SLOT_TEMPLATE]
TIMELINE = ["business_id", "booking_date", "at", "is_answer", "session_id", "request_seq", "start_minute", "end_minute", "change", "need"]


def blocking_spells(bookings: DataFrame, businesses: DataFrame) -> DataFrame:
    """When each stored version of a booking blocked time: ``[since, until)``, open-ended when ``until`` is null."""
    versions = bookings.select(*BOOKING_COLUMNS).dropDuplicates(["booking_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("booking_id").orderBy("updated_at"))
    holds = businesses.select("business_id", hold_minutes(F.col("pending_hold_minutes")).alias("hold"))
    rows = booking_minutes(versions.withColumn("replaced_at", following)).join(holds, "business_id", "left")
    hold_end = F.timestamp_add("MINUTE", F.coalesce("hold", F.lit(DEFAULT_HOLD_MINUTES)), F.col("created_at"))
    until = F.when(F.col("status") == CONFIRMED, F.col("replaced_at")).otherwise(F.least("replaced_at", hold_end))
    rows = rows.where(F.col("status").isin(CONFIRMED, PENDING) & F.col("start_minute").isNotNull())
    return rows.select(
        "business_id", "booking_date", "start_minute", "end_minute", F.col("updated_at").alias("since"), until.alias("until")
    ).where("until IS NULL OR until > since")


def taken_times(timeline: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The template times that were taken at each answer of an ordered timeline.

    For every template time it counts the current spells that end after it, by
    the minutes from the template time to their start. A service needs that
    time free for longer than this gap when they collide.
    """
    day, gaps = None, Counter()
    for batch in timeline:
        found = []
        for business, date, _, is_answer, session, seq, start, end, change, need in zip(*(c.to_pylist() for c in batch.columns)):
            if day != (business, date):
                day, gaps = (business, date), Counter()
            if is_answer:
                taken = {SLOT_TEMPLATE[place] for place, gap in gaps if gap < need}
                found.append((session, seq, sorted(taken)))
                continue
            for place, minute in enumerate(TEMPLATE_MINUTES):
                if end > minute:
                    key = (place, max(start - minute, 0))
                    gaps[key] += change
                    if not gaps[key]:
                        del gaps[key]
        columns = zip(*found) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["session_id", "request_seq", "taken"]
        )


def audit_slot_answers(lookups: DataFrame, bookings: DataFrame, businesses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offered times that were taken, and free times not offered, for every answered lookup of a catalog service."""
    usable = answers(lookups).where("booking_date IS NOT NULL AND slots IS NOT NULL AND NOT coalesce(failed, false)")
    asked = usable.join(service_minutes(catalog), ["business_id", "service_id"])
    spells = blocking_spells(bookings, businesses)

    def change(at: str, by: int) -> DataFrame:
        rows = spells.where(F.col(at).isNotNull())
        return rows.withColumns({"at": F.col(at), "is_answer": F.lit(False), "change": F.lit(by)})

    timeline = change("since", 1).unionByName(change("until", -1)).unionByName(
        asked.withColumns({"at": F.col("responded_at"), "is_answer": F.lit(True)}).select(
            "business_id", "booking_date", "at", "is_answer", "session_id", "request_seq", "need"
        ), allowMissingColumns=True,
    )
    day = ["business_id", "booking_date"]
    # What changes at the very moment of an answer counts for it, so changes come first.
    ordered = timeline.select(*TIMELINE).repartition(*day).sortWithinPartitions(*day, "at", "is_answer")
    taken = ordered.mapInArrow(taken_times, "session_id bigint, request_seq bigint, taken array<string>")

    rows = asked.join(taken, ["session_id", "request_seq"]).join(businesses.select("business_id", "timezone"), "business_id", "left")
    zone = zone_or_default("timezone")
    now = local_date("responded_at", zone), local_minute("responded_at", zone)
    ahead = F.filter(template_array(), lambda t: ~is_past_slot(F.col("booking_date"), slot_minute(t), *now))
    rows = rows.withColumn("free", F.array_except(ahead, "taken")).withColumn(
        "offered", F.filter("slots", lambda s: s.isNotNull() & (s != ""))
    )
    return rows.select(
        "session_id", "request_seq", "business_id", "service_id", "booking_date",
        F.sort_array(F.array_except("offered", "free")).alias("offered_taken"),
        F.sort_array(F.array_except("free", "offered")).alias("free_withheld"),
    ).withColumn("is_right", (F.size("offered_taken") == 0) & (F.size("free_withheld") == 0))
