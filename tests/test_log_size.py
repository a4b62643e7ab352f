"""Jobs over long interaction logs move little more than the rows and groups they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import shuffled_bytes
from slotwise.operators import lookups, sessions
from slotwise.schemas import TABLES

T0 = 1_700_000_000


def log(spark, n, action):
    """``n`` events made up for the test, each of its own session, client and business."""
    number = F.lit(n - 1) - F.col("id")
    return spark.range(n).select(
        number.alias("event_id"), number.alias("session_id"), number.alias("client_id"), number.alias("business_id"),
        F.timestamp_seconds(F.lit(T0) + number % 1000).alias("ts"), action.alias("action"), F.lit("10:00").alias("arg"),
        F.timestamp_seconds(F.lit(T0) + number % 1000).alias("ingested_at"),
    )


def test_small_groups_have_small_client_sketches(spark):
    weekly = sessions.approx_distinct_clients(log(spark, 3_000, F.lit("reset")))
    assert shuffled_bytes(weekly) < 3_000 * 500
    assert {(r.approx_clients, r.n_events) for r in weekly.collect()} == {(1.0, 1)}


def test_many_clients_of_one_business_are_estimated(spark):
    one = log(spark, 100_000, F.lit("reset")).withColumn("business_id", F.lit(1).cast("long"))
    [week] = sessions.approx_distinct_clients(one).collect()
    assert abs(week.approx_clients - 100_000) <= 5_000 and week.n_events == 100_000


def test_only_time_selections_are_searched_for_copies(spark):
    events = log(spark, 20_000, F.when(F.col("id") % 1000 == 0, "select_time").otherwise("set_category"))
    requests = spark.createDataFrame([], TABLES["availability_requests"])
    shown = lookups.displayed_slots(requests, spark.createDataFrame([], TABLES["businesses"]))
    flagged = lookups.unoffered_time_selections(events.union(events), shown, requests)
    assert shuffled_bytes(flagged) < 20_000
    assert sorted(r.event_id for r in flagged.collect()) == list(range(999, 20_000, 1000))
