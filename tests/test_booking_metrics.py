"""Time to book and hold outcomes on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotwise.functions.durations import label_minutes
from slotwise.operators import lookups


def at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_duration_needs_digits_after_the_dot(spark):
    labels = [("45.", 0.0), ("45\n", 0.0), (".5 h", 0.5), ("-1.5", -1.5), ("45 min", 45.0), (None, 0.0)]
    rows = spark.createDataFrame(labels, "label string, minutes double").select(label_minutes("label").alias("m"), "minutes")
    assert all(r.m == r.minutes for r in rows.collect())


def test_fallback_without_a_date_shows_the_whole_template(spark):
    answer = [(1, 1, 7, None, None, at(0), True, None)]
    columns = "session_id long, request_seq long, business_id long, service_id long, booking_date date, "
    answers = spark.createDataFrame(answer, columns + "responded_at timestamp, failed boolean, slots array<string>")
    businesses = spark.createDataFrame([(7, None)], "business_id long, timezone string")
    assert lookups.slots_with_fallback(answers, businesses).select(F.size("shown")).first()[0] == 10
