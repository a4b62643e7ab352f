"""Catalog jobs: the published service catalog and the views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import catalog as ops
from slotwise.plans.context import BookingData
from slotwise.session import run_dir

DEFAULT_CATEGORY_CHOICE = "Cabelo"


def publish_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every business's catalog, write it partitioned by business, and return it."""
    data = BookingData(spark, root)
    path = out or f"{run_dir(spark, 'catalog')}/catalog"
    return data.publish(data.catalog, path, ["business_id"])


def scan_services(spark: SparkSession, root: str) -> DataFrame:
    """Active live services with their catalog columns, values unchanged."""
    return ops.scan_services(BookingData(spark, root).t.services)


def order_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Display position of every active service within its business."""
    return ops.order_catalog(BookingData(spark, root).active_services)


def match_seed(spark: SparkSession, root: str) -> DataFrame:
    """The seed-catalog row that completes each active service (by id or exact title)."""
    data = BookingData(spark, root)
    return ops.match_seed(data.active_services, data.t.seed_services)


def normalize_services(spark: SparkSession, root: str) -> DataFrame:
    """Display fields of each active service: live value, else its seed match, else a default."""
    data = BookingData(spark, root)
    return ops.normalize_services(data.active_services, data.t.seed_services)


def parse_durations(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of every catalog entry's duration label."""
    return ops.parse_durations(BookingData(spark, root).catalog)


def filter_category(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY_CHOICE) -> DataFrame:
    """Catalog entries of one exact category; 'Todos' keeps them all."""
    return ops.filter_category(BookingData(spark, root).catalog, category)


def services_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each business's catalog as category sections in first-seen order."""
    return ops.services_by_category(BookingData(spark, root).catalog)


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each business's distinct categories, numbered in first-seen order."""
    return ops.distinct_categories(BookingData(spark, root).catalog)


def category_options(spark: SparkSession, root: str) -> DataFrame:
    """Category filter options per business: 'Todos' first, then the categories."""
    return ops.category_options(BookingData(spark, root).catalog)


def price_list(spark: SparkSession, root: str) -> DataFrame:
    """Published price label, badge and media mode of every catalog entry."""
    return ops.price_list(BookingData(spark, root).catalog)


def catalog_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality flags on every live service row that forces seed values or defaults."""
    return ops.catalog_anomalies(BookingData(spark, root).t.services)

