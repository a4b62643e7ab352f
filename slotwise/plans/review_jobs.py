"""Review jobs: the published review feed and per-business review metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import reviews as ops
from slotwise.plans.context import BookingData
from slotwise.session import run_dir


def publish_review_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every business's review feed, write it partitioned by business, and return it."""
    data = BookingData(spark, root)
    path = out or f"{run_dir(spark, 'review-feed')}/feed"
    return data.publish(data.review_feed, path, ["business_id"])


def scan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose status is exactly 'approved'."""
    return BookingData(spark, root).approved


def reviews_with_service(spark: SparkSession, root: str) -> DataFrame:
    """Each approved review with the title of the service it is about."""
    data = BookingData(spark, root)
    return ops.reviews_with_service(data.approved, data.t.services)


def top_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The first 29 approved reviews of each business: featured first, then newest."""
    return ops.top_reviews(BookingData(spark, root).approved)


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Display records of approved reviews, with defaults for missing fields."""
    data = BookingData(spark, root)
    return ops.normalize_reviews(data.approved, data.t.services, data.as_of)


def review_age(spark: SparkSession, root: str) -> DataFrame:
    """Age in whole days and Portuguese relative-time label of every review."""
    data = BookingData(spark, root)
    return ops.review_age(data.t.reviews, data.as_of)


def review_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card fields of each feed entry: initials, stars and whether a reply shows."""
    return ops.review_cards(BookingData(spark, root).review_feed)


def review_preview(spark: SparkSession, root: str, show_all: bool = False, n: int = ops.PREVIEW_SIZE) -> DataFrame:
    """The collapsed preview of each business's feed (first six entries)."""
    return ops.review_preview(BookingData(spark, root).review_feed, show_all, n)


def review_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Whether each business's feed holds more reviews than the preview shows."""
    return ops.review_overflow(BookingData(spark, root).review_feed)


def review_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approved reviews per business: count, featured count, mean displayed rating."""
    return ops.review_rating_summary(BookingData(spark, root).approved)


def review_reply_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each business's approved reviews that carry an owner reply."""
    return ops.review_reply_rate(BookingData(spark, root).approved)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and collapsed forms of the free-text review columns."""
    return ops.clean_review_text(BookingData(spark, root).t.reviews)
