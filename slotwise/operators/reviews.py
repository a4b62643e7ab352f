"""Review operators: approved reviews become each business's published feed.

A business with approved reviews shows its top 29 (featured first, then
newest), cleaned and labelled with their age; any other business shows the
shared seed feed. Card fields and per-business summaries derive from these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import instant
from slotwise.functions.text import clean, collapse
from slotwise.operators.catalog import fan_out_fixed_list

APPROVED = "approved"
FEED_SIZE = 29
PREVIEW_SIZE = 6
DEFAULT_NAME = "Cliente"
DEFAULT_META = "Avaliação verificada"
DEFAULT_TEXT = "Avaliação 5 estrelas sem comentário público."
UNKNOWN_AGE = "recentemente"

REVIEW_COLUMNS = [
    "review_id", "business_id", "service_id", "rating", "comment", "public_name",
    "admin_reply", "created_at", "is_featured",
]

FEED_COLUMNS = [
    "business_id", "pos", "review_id", "name", "meta", "time", "rating", "text", "owner_reply", "from_seed",
]

MICROS_PER_DAY = 86_400_000_000


def scan_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose status is exactly 'approved' (case and white space matter)."""
    return reviews.where(F.col("status") == F.lit(APPROVED)).select(*REVIEW_COLUMNS)


def reviews_with_service(approved: DataFrame, services: DataFrame) -> DataFrame:
    """Each approved review with the title of its service, '' when unknown or untitled."""
    titles = services.select("service_id", F.col("title").alias("service_title"))
    return approved.join(titles, "service_id", "left").select(
        "review_id", "business_id", "service_id", F.coalesce("service_title", F.lit("")).alias("service_title")
    )


def top_reviews(approved: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """Per business: featured first (null, true, false), newest first (null first), then id; first ``k``.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so a business with very many reviews ships only ``k`` rows per
    map task.
    """
    w = Window.partitionBy("business_id").orderBy(
        F.col("is_featured").desc_nulls_first(),
        F.col("created_at").desc_nulls_first(),
        F.col("review_id").asc(),
    )
    return (
        approved.select("business_id", "review_id", F.row_number().over(w).alias("pos"))
        .where(F.col("pos") <= k)
        .select("business_id", "review_id", F.col("pos").cast("int").alias("pos"))
    )


def age_days(created_at: Column, as_of: dt.datetime) -> Column:
    """Whole elapsed 24-hour periods from ``created_at`` to ``as_of``, at least 0."""
    elapsed = F.unix_micros(instant(as_of)) - F.unix_micros(created_at)
    days = F.greatest(F.floor(elapsed / F.lit(MICROS_PER_DAY)), F.lit(0)).cast("bigint")
    return F.when(created_at.isNotNull(), days)


def age_label(days: Column) -> Column:
    months = F.floor(days / 30)
    years = F.floor(days / 365)
    return (
        F.when(days.isNull(), F.lit(UNKNOWN_AGE))
        .when(days == 0, F.lit("hoje"))
        .when(days == 1, F.lit("ontem"))
        .when(days < 30, F.format_string("há %d dias", days))
        .when(days < 365, F.when(months == 1, F.lit("há 1 mês")).otherwise(F.format_string("há %d meses", months)))
        .otherwise(F.when(years == 1, F.lit("há 1 ano")).otherwise(F.format_string("há %d anos", years)))
    )


def review_age(reviews: DataFrame, as_of: dt.datetime) -> DataFrame:
    days = age_days(F.col("created_at"), as_of)
    return reviews.select("review_id", days.alias("days"), age_label(days).alias("label"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def display_rating(rating: Column) -> Column:
    """Null and 0 display as 5; every other value as it is."""
    return F.when(rating.isNull() | (rating == 0), F.lit(5)).otherwise(rating).cast("int")


def normalize_reviews(approved: DataFrame, services: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Display record of each approved review; defaults apply before cleaning."""
    titled = approved.join(reviews_with_service(approved, services).select("review_id", "service_title"), "review_id")
    name, comment, reply = F.col("public_name"), F.col("comment"), F.col("admin_reply")
    return titled.select(
        "review_id",
        "business_id",
        F.when(_blank(name), F.lit(DEFAULT_NAME)).otherwise(clean(name)).alias("name"),
        F.when(F.col("service_title") == "", F.lit(DEFAULT_META)).otherwise(F.col("service_title")).alias("meta"),
        age_label(age_days(F.col("created_at"), as_of)).alias("time"),
        display_rating(F.col("rating")).alias("rating"),
        F.when(_blank(comment), F.lit(DEFAULT_TEXT)).otherwise(clean(comment)).alias("text"),
        clean(reply).alias("owner_reply"),
    )


def build_review_feed(businesses: DataFrame, reviews: DataFrame, services: DataFrame,
                      seed_reviews: DataFrame, as_of: dt.datetime, k: int = FEED_SIZE) -> DataFrame:
    """Published feed of every business: top ``k`` approved reviews, or the shared seed feed."""
    known = businesses.select("business_id")
    approved = scan_reviews(reviews).join(known, "business_id", "left_semi")
    top = top_reviews(approved, k)
    chosen = approved.join(top.select("review_id", "pos"), "review_id")
    live = normalize_reviews(chosen, services, as_of).join(top.select("review_id", "pos"), "review_id")
    live = live.withColumn("from_seed", F.lit(False)).select(*FEED_COLUMNS)
    fallback = known.join(approved.select("business_id"), "business_id", "left_anti")
    seed = fan_out_fixed_list(fallback, seed_reviews.withColumnRenamed("pos", "seed_pos"), "seed_pos").select(
        "business_id",
        (F.col("seed_pos") + 1).cast("int").alias("pos"),
        F.lit(None).cast("bigint").alias("review_id"),
        "name", "meta", "time", "rating", "text", "owner_reply",
        F.lit(True).alias("from_seed"),
    )
    return live.unionByName(seed)


def initials(name: Column) -> Column:
    """Upper-cased first code point of the first two non-empty space-separated words."""
    words = F.slice(F.filter(F.split(F.coalesce(name, F.lit("")), " "), lambda w: w != ""), 1, 2)
    return F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), "")


def review_cards(feed: DataFrame) -> DataFrame:
    return feed.select(
        "business_id",
        "pos",
        initials(F.col("name")).alias("initials"),
        F.when(F.col("rating") > 0, F.col("rating")).otherwise(F.lit(0)).cast("int").alias("stars"),
        (F.col("owner_reply").isNotNull() & (F.col("owner_reply") != "")).alias("has_reply"),
    )


def review_preview(feed: DataFrame, show_all: bool = False, n: int = PREVIEW_SIZE) -> DataFrame:
    rows = feed if show_all else feed.where(F.col("pos") <= n)
    return rows.select("business_id", "pos", "review_id", "name", "text")


def review_overflow(feed: DataFrame, n: int = PREVIEW_SIZE) -> DataFrame:
    return feed.groupBy("business_id").agg(F.count(F.lit(1)).alias("feed_size")).select(
        "business_id", "feed_size", (F.col("feed_size") > n).alias("has_more")
    )


def review_rating_summary(approved: DataFrame) -> DataFrame:
    return approved.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("is_featured") == F.lit(True), 1)).alias("n_featured"),
        F.avg(display_rating(F.col("rating"))).cast("double").alias("mean_rating"),
    )


def review_reply_rate(approved: DataFrame) -> DataFrame:
    return (
        approved.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count(F.when(clean(F.col("admin_reply")) != "", 1)).alias("n_replied"),
        )
        .withColumn("reply_rate", (F.col("n_replied") / F.col("n_reviews")).cast("double"))
    )


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Cleaned and collapsed forms of the free-text review columns, any status."""
    return reviews.select(
        "review_id",
        clean("comment").alias("comment_clean"),
        collapse("comment").alias("comment_collapsed"),
        clean("public_name").alias("name_clean"),
        clean("admin_reply").alias("reply_clean"),
    )
