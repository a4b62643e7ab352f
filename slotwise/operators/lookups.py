"""Slot-lookup log operators: which answers a page displayed, and how late they came.

Every lookup takes the next counter value of its session, and so does a
service change. An answer is displayed only when no later-numbered request of
its session was issued before the answer arrived; a failed answer falls back
to the local slot template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import (
    is_past_slot,
    local_date,
    local_minute,
    slot_minute,
    template_array,
    zone_or_default,
)

SLOTS_KIND = "slots"

ANSWER_COLUMNS = [
    "session_id", "request_seq", "business_id", "service_id", "booking_date", "responded_at", "failed", "slots",
]


def distinct_lookups(lookups: DataFrame) -> DataFrame:
    """One row per (session_id, request_seq); repeats are identical copies."""
    return lookups.dropDuplicates(["session_id", "request_seq"])


def answers(lookups: DataFrame) -> DataFrame:
    return lookups.where((F.col("kind") == SLOTS_KIND) & F.col("responded_at").isNotNull())


def with_freshness(lookups: DataFrame) -> DataFrame:
    """Answered lookups with an ``is_fresh`` flag.

    ``next_issued`` is the earliest issue time among the session's
    later-numbered requests of either kind; an answer that arrived at or after
    it was overtaken.
    """
    # Counted from the last request back, the frame only ever grows, so a session takes linear time.
    later = Window.partitionBy("session_id").orderBy(F.desc("request_seq")).rowsBetween(Window.unboundedPreceding, -1)
    marked = lookups.withColumn("next_issued", F.min("issued_at").over(later))
    return answers(marked).withColumn(
        "is_fresh", F.col("next_issued").isNull() | (F.col("next_issued") > F.col("responded_at"))
    )


def fresh_responses(lookups: DataFrame) -> DataFrame:
    return with_freshness(lookups).where("is_fresh").select(*ANSWER_COLUMNS)


def slots_with_fallback(answered: DataFrame, businesses: DataFrame, *also: str) -> DataFrame:
    """Times each answer displayed, with the columns ``also``; failed or service-less answers show the unexpired template."""
    zones = businesses.select("business_id", F.col("timezone"))
    rows = answered.join(zones, "business_id", "left")
    zone = zone_or_default("timezone")
    now_date, now_minute = local_date("responded_at", zone), local_minute("responded_at", zone)
    fallback = F.coalesce(F.col("failed"), F.lit(False)) | F.col("service_id").isNull()
    template_left = F.filter(
        template_array(),
        lambda t: ~F.coalesce(is_past_slot(F.col("booking_date"), slot_minute(t), now_date, now_minute), F.lit(False)),
    )
    offered = F.filter(F.coalesce("slots", F.array().cast("array<string>")), lambda s: s.isNotNull() & (s != ""))
    shown = F.when(fallback, template_left).otherwise(offered)
    return rows.select(
        "session_id", "request_seq", "business_id", "service_id", "booking_date", "responded_at",
        shown.alias("shown"),
        fallback.alias("is_fallback"),
        (~fallback & (F.size(shown) == 0)).alias("is_full"),
        *also,
    )


def displayed_slots(lookups: DataFrame, businesses: DataFrame) -> DataFrame:
    """What each page showed: fresh answers only, with failures falling back to the template."""
    return slots_with_fallback(fresh_responses(lookups), businesses).select(
        "session_id", "request_seq", "business_id", "service_id", "booking_date", "shown", "is_fallback", "is_full"
    )


def settle_answers(lookups: DataFrame, businesses: DataFrame) -> DataFrame:
    """All answers received so far: what each would show, whether it is fresh, and whether that is settled.

    A session numbers its requests from 1 in the order it issues them. Once the
    next-numbered request is known, and no earlier one is missing, no request
    still to come can overtake the answer. One that is already overtaken stays so.
    """
    in_order = Window.partitionBy("session_id").orderBy("request_seq")
    followed = (F.row_number().over(in_order) == F.col("request_seq")) & (
        F.lead("request_seq").over(in_order) == F.col("request_seq") + 1
    )
    marked = with_freshness(lookups.withColumn("is_followed", F.coalesce(followed, F.lit(False))))
    settled = marked.withColumn("is_settled", F.col("is_followed") | ~F.col("is_fresh"))
    return slots_with_fallback(settled, businesses, "is_fresh", "is_settled")


def stale_response_share(lookups: DataFrame) -> DataFrame:
    """Per business and UTC issue date: answers, those overtaken before arriving, and failures."""
    return (
        with_freshness(lookups)
        .groupBy("business_id", F.to_date("issued_at").alias("issued_date"))
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count(F.when(~F.col("is_fresh"), 1)).alias("n_stale"),
            F.count(F.when(F.col("failed") == F.lit(True), 1)).alias("n_failed"),
        )
        .select(
            "business_id", "issued_date", "n_answers", "n_stale",
            (F.col("n_stale") / F.col("n_answers")).cast("double").alias("stale_share"), "n_failed",
        )
    )


def response_delay_quantiles(lookups: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per business: answer count and approximate 50th, 90th and 99th percentile delay in seconds.

    ``percentile_approx`` keeps a bounded sketch per business, so a business
    with a huge share of lookups still aggregates in bounded memory.
    """
    delay = (F.unix_micros("responded_at") - F.unix_micros("issued_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return answers(lookups).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_answers"), q.alias("q")).select(
        "business_id", "n_answers",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p90_s"),
        F.col("q")[2].cast("double").alias("p99_s"),
    )


def unoffered_time_selections(events: DataFrame, displayed: DataFrame, lookups: DataFrame) -> DataFrame:
    """Time selections whose time the page was not offering at that moment.

    An answer is on the page from its arrival until the session issues its next
    request, which clears the page. A selection is flagged when nothing was
    shown at its moment, or when its time is not among the times shown.
    ``events`` and ``lookups`` may hold copies. ``displayed`` may bring the
    arrival of each answer as ``responded_at``; else it is looked up.
    """
    answer_type = "struct<request_seq:bigint,booking_date:date,shown:array<string>>"
    distinct = lookups.dropDuplicates(["session_id", "request_seq"])
    cleared = distinct.where(F.col("issued_at").isNotNull()).select(
        "session_id",
        F.col("issued_at").alias("at"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.struct(F.lit(None).cast(answer_type).alias("answer")).alias("page"),
        F.lit(None).cast("string").alias("slot_time"),
        F.lit(None).cast("bigint").alias("business_id"),
        F.lit(0).alias("kind_order"),
        F.col("request_seq").alias("seq"),
    )
    if "responded_at" not in displayed.columns:
        arrivals = distinct.select("session_id", "request_seq", "responded_at")
        displayed = displayed.join(arrivals, ["session_id", "request_seq"])
    shown = displayed.select(
        "session_id",
        F.col("responded_at").alias("at"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.struct(F.struct("request_seq", "booking_date", "shown").alias("answer")).alias("page"),
        F.lit(None).cast("string").alias("slot_time"),
        F.lit(None).cast("bigint").alias("business_id"),
        F.lit(1).alias("kind_order"),
        F.col("request_seq").alias("seq"),
    )
    chosen = (F.col("action") == "select_time") & F.col("arg").isNotNull() & (F.col("arg") != "")
    picks = events.where(chosen).dropDuplicates(["event_id"]).select(
        "session_id",
        F.col("ts").alias("at"),
        "event_id",
        F.lit(None).cast(f"struct<answer:{answer_type}>").alias("page"),
        F.col("arg").alias("slot_time"),
        "business_id",
        F.lit(2).alias("kind_order"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    timeline = Window.partitionBy("session_id").orderBy("at", "kind_order", "seq", "event_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    merged = cleared.unionByName(shown).unionByName(picks)
    merged = merged.withColumn("page", F.last("page", ignorenulls=True).over(timeline)["answer"])
    flagged = merged.where(F.col("kind_order") == 2).select(
        "session_id", "event_id", "business_id", F.col("at").alias("ts"), "slot_time",
        F.col("page.request_seq").alias("request_seq"),
        F.col("page.booking_date").alias("booking_date"),
        F.col("page.shown").alias("shown"),
        F.when(F.col("page").isNull(), F.lit("nothing_shown"))
        .when(~F.array_contains(F.col("page.shown"), F.col("slot_time")), F.lit("not_offered"))
        .alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())
