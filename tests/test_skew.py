"""One hot business-day with thousands of requests and bookings: results stay exact and bounded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import availability, bookings

T0 = dt.datetime(2024, 1, 16, 12, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 20)


def test_hot_day_admits_at_most_one_request_per_start(spark):
    n = 20_000
    starts = [540, 600, 660, 780, 840, 900, 960, 1020, 1080, 1140]
    cands = spark.range(n).select(
        F.col("id").alias("request_id"),
        F.lit(7).cast("bigint").alias("business_id"),
        F.lit(DAY).alias("booking_date"),
        F.element_at(F.array(*[F.lit(f"{s // 60:02d}:00") for s in starts]), (F.col("id") % 10 + 1).cast("int")).alias("slot_time"),
        (F.lit(T0) + F.make_dt_interval(secs=F.col("id").cast("decimal(10,0)"))).alias("submitted_at"),
        F.element_at(F.array(*[F.lit(s) for s in starts]), (F.col("id") % 10 + 1).cast("int")).alias("slot_minute"),
        F.element_at(F.array(F.lit(30), F.lit(60), F.lit(90)), (F.col("id") % 3 + 1).cast("int")).cast("bigint").alias("need"),
        F.lit(True).alias("eligible"),
    )
    decided = bookings.admit_bookings(cands.repartition(16))
    admitted = {r.request_id for r in decided.where("success").collect()}
    assert decided.count() == n
    taken, expected = [], set()
    for i in range(n):
        s, need = starts[i % 10], [30, 60, 90][i % 3]
        if not any(a < s + need and s < e for a, e in taken):
            taken.append((s, s + need))
            expected.add(i)
    assert admitted == expected and len(admitted) <= 10


def test_hot_day_bookings_reduce_to_one_gap_per_start(spark):
    n = 50_000
    blocking = spark.range(n).select(
        F.col("id").alias("booking_id"),
        F.lit(7).cast("bigint").alias("business_id"),
        F.lit(DAY).alias("booking_date"),
        (F.lit(600) + F.col("id") % 7).cast("int").alias("start_minute"),
        (F.lit(630) + F.col("id") % 7).cast("int").alias("end_minute"),
        F.lit("confirmed").alias("status"),
    )
    gaps = availability.slot_gaps(blocking.repartition(16)).collect()
    assert len(gaps) <= 10
    by_start = {r.slot_minute: r.gap for r in gaps}
    assert by_start[540] == 60 and by_start[600] == 0 and 660 not in by_start


def test_one_session_with_most_submits(spark):
    """Submits every second, each in flight for 2.5 seconds: every third one is kept."""
    n = 300_000
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id"))
    submits = spark.range(n).select(
        F.col("id").alias("request_id"), F.lit(1).cast("long").alias("session_id"), F.lit(5).alias("service_id"),
        F.lit(DAY).alias("booking_date"), F.lit("10:00").alias("slot_time"), F.lit("Ana").alias("customer_name"),
        F.lit("11900001234").alias("customer_phone"), at.alias("submitted_at"),
        (at + F.expr("INTERVAL 2.5 SECOND")).alias("finished_at"),
    )
    decided = bookings.dedupe_submissions(submits.repartition(8))
    assert decided.count() == n
    assert decided.where(F.col("kept") != (F.col("request_id") % 3 == 0)).count() == 0
