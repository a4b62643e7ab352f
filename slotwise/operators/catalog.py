"""Service catalog operators.

A business publishes its active live services, numbered in display order and
completed from the shared seed catalog; a business without any active service
publishes the whole seed catalog instead. Every operator works on all
businesses at once and keys its output by ``business_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.durations import label_minutes, minutes_text
from slotwise.functions.formatting import brl
from slotwise.functions.text import is_blank, is_blank_or_space, non_blank_or

SERVICE_COLUMNS = [
    "service_id", "business_id", "title", "category", "description",
    "duration_minutes", "price", "is_active", "sort_order",
]

CATALOG_COLUMNS = [
    "business_id", "service_id", "pos", "title", "price", "duration", "description",
    "category", "icon", "popular", "media", "from_seed",
]

ALL_CATEGORIES = "Todos"
DEFAULT_CATEGORY = "Serviços"
DEFAULT_ICON = "sparkles"
SEED_DEFAULT_ICON = "star"
NO_DURATION = "Consulte"
POPULAR_BADGE = "Mais procurado"
DEFAULT_BADGE = "Atendimento premium"


def scan_services(services: DataFrame) -> DataFrame:
    """Active live services (``is_active`` true; false and null dropped), values unchanged."""
    return services.where(F.col("is_active") == F.lit(True)).select(*SERVICE_COLUMNS)


def order_catalog(active: DataFrame) -> DataFrame:
    """Display position per business: sort_order, then title (code-point order), then id; nulls last."""
    w = Window.partitionBy("business_id").orderBy(
        F.col("sort_order").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("service_id").asc(),
    )
    return active.select("business_id", "service_id", F.row_number().over(w).cast("int").alias("pos"))


def match_seed(active: DataFrame, seed: DataFrame) -> DataFrame:
    """The seed row of least ``seed_pos`` whose id or exact title matches each active service.

    The two match kinds are separate equi-joins whose union is reduced per
    service, so no nested-loop join is planned for the OR condition.
    """
    seeds = seed.select("seed_id", "seed_pos", F.col("title").alias("seed_title"))
    by_id = active.join(seeds, active["service_id"] == seeds["seed_id"]).select(
        "service_id", "seed_pos", "seed_id"
    )
    by_title = active.join(seeds, active["title"] == seeds["seed_title"]).select(
        "service_id", "seed_pos", "seed_id"
    )
    best = (
        by_id.unionByName(by_title)
        .groupBy("service_id")
        .agg(F.min(F.struct("seed_pos", "seed_id")).alias("m"))
        .select("service_id", F.col("m.seed_id").alias("seed_id"))
    )
    return active.select("business_id", "service_id").join(best, "service_id", "left").select(
        "business_id", "service_id", "seed_id"
    )


def _seed_values(seed: DataFrame) -> DataFrame:
    return seed.select(
        "seed_id",
        F.col("price").alias("seed_price"),
        F.col("duration").alias("seed_duration"),
        F.col("description").alias("seed_description"),
        F.col("category").alias("seed_category"),
        F.col("icon").alias("seed_icon"),
        F.col("popular").alias("seed_popular"),
        F.col("media").alias("seed_media"),
    )


def normalized_minutes(live_minutes: Column, seed_duration: Column) -> Column:
    """Live minutes unless null or 0, else the seed label's minutes, else 0."""
    return F.when(
        live_minutes.isNull() | (live_minutes == 0),
        F.coalesce(F.when(seed_duration.isNotNull(), label_minutes(seed_duration)), F.lit(0.0)),
    ).otherwise(live_minutes.cast("double"))


def normalize_services(active: DataFrame, seed: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Display fields of each active service: live value, else its seed match, else a default."""
    if matches is None:
        matches = match_seed(active, seed)
    joined = (
        active.join(matches.select("service_id", "seed_id"), "service_id", "left")
        .join(_seed_values(seed), "seed_id", "left")
    )
    joined = joined.withColumn("m", normalized_minutes(F.col("duration_minutes"), F.col("seed_duration")))
    m = F.col("m")
    duration = (
        F.when(m > 0, F.concat(minutes_text(m), F.lit(" min")))
        .when(~is_blank("seed_duration"), F.col("seed_duration"))
        .otherwise(F.lit(NO_DURATION))
    )
    return joined.select(
        "business_id",
        "service_id",
        "title",
        F.coalesce(F.col("price"), F.col("seed_price"), F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("price"),
        duration.alias("duration"),
        non_blank_or("description", non_blank_or("seed_description", F.lit(""))).alias("description"),
        non_blank_or("category", non_blank_or("seed_category", F.lit(DEFAULT_CATEGORY))).alias("category"),
        non_blank_or("seed_icon", F.lit(DEFAULT_ICON)).alias("icon"),
        F.coalesce(F.col("seed_popular") == F.lit(True), F.lit(False)).alias("popular"),
        F.coalesce(F.col("seed_media"), F.array().cast("array<string>")).alias("media"),
    )


def fan_out_fixed_list(keys: DataFrame, fixed: DataFrame, pos_col: str) -> DataFrame:
    """Give every row of ``keys`` a copy of each row of a small fixed list.

    The list's positions are spread onto each key with ``sequence`` and the
    list is then equi-joined on position, so the planner sees an ordinary
    keyed join against a tiny table instead of a cartesian product.
    """
    bounds = fixed.agg(F.min(pos_col).alias("lo"), F.max(pos_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return keys.withColumn(pos_col, F.lit(None).cast("int")).join(fixed, pos_col)
    spread = keys.withColumn(pos_col, F.explode(F.sequence(F.lit(int(bounds["lo"])), F.lit(int(bounds["hi"])))))
    return spread.join(fixed, pos_col)


def seed_catalog_rows(fallback_businesses: DataFrame, seed: DataFrame) -> DataFrame:
    """The whole seed catalog for each business that has no active live service."""
    rows = fan_out_fixed_list(fallback_businesses.select("business_id"), seed, "seed_pos")
    return rows.select(
        "business_id",
        F.col("seed_id").alias("service_id"),
        (F.col("seed_pos") + 1).cast("int").alias("pos"),
        "title",
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.col("duration"),
        "description",
        "category",
        F.coalesce(F.col("icon"), F.lit(SEED_DEFAULT_ICON)).alias("icon"),
        "popular",
        "media",
        F.lit(True).alias("from_seed"),
    )


def build_catalog(businesses: DataFrame, services: DataFrame, seed: DataFrame) -> DataFrame:
    """Published catalog of every business: live rows when any is active, else the seed list.

    Live or seed is decided per business after filtering, and the two sources
    are never mixed within a business.
    """
    known = businesses.select("business_id")
    active = scan_services(services).join(known, "business_id", "left_semi")
    positions = order_catalog(active)
    live = (
        normalize_services(active, seed)
        .join(positions, ["business_id", "service_id"])
        .withColumn("from_seed", F.lit(False))
    )
    fallback = known.join(active.select("business_id"), "business_id", "left_anti")
    return live.select(*CATALOG_COLUMNS).unionByName(seed_catalog_rows(fallback, seed).select(*CATALOG_COLUMNS))


def parse_durations(catalog: DataFrame) -> DataFrame:
    return catalog.select("business_id", "service_id", "duration", label_minutes("duration").alias("minutes"))


def filter_category(catalog: DataFrame, category: str) -> DataFrame:
    """Entries of one exact category; the 'Todos' choice keeps every entry."""
    rows = catalog if category == ALL_CATEGORIES else catalog.where(F.col("category") == F.lit(category))
    return rows.select("business_id", "service_id", "pos", "title", "category")


def distinct_categories(catalog: DataFrame) -> DataFrame:
    """Distinct categories per business, numbered from 1 in first-seen order."""
    firsts = catalog.groupBy("business_id", "category").agg(F.min("pos").cast("int").alias("first_pos"))
    w = Window.partitionBy("business_id").orderBy(F.col("first_pos"), F.col("category").asc_nulls_last())
    return firsts.select(
        "business_id", "category", "first_pos", F.row_number().over(w).cast("int").alias("position")
    )


def services_by_category(catalog: DataFrame) -> DataFrame:
    """Category sections in first-seen order, each listing its services in catalog order."""
    sections = catalog.groupBy("business_id", "category").agg(
        F.min("pos").alias("first_pos"),
        F.array_sort(F.collect_list(F.struct("pos", "service_id"))).alias("entries"),
    )
    w = Window.partitionBy("business_id").orderBy(F.col("first_pos"), F.col("category").asc_nulls_last())
    ids = F.transform("entries", lambda e: e["service_id"])
    return sections.select(
        "business_id",
        "category",
        F.row_number().over(w).cast("int").alias("section"),
        ids.alias("service_ids"),
        F.size(ids).cast("bigint").alias("n_services"),
    )


def category_options(catalog: DataFrame) -> DataFrame:
    """'Todos' at position 0, then the categories in first-seen order (never merged with it)."""
    categories = distinct_categories(catalog).select("business_id", "position", F.col("category").alias("option"))
    sentinel = catalog.select("business_id").distinct().select(
        "business_id", F.lit(0).cast("int").alias("position"), F.lit(ALL_CATEGORIES).alias("option")
    )
    return sentinel.unionByName(categories)


def price_list(catalog: DataFrame) -> DataFrame:
    """Published price label, badge and media mode of every catalog entry."""
    n_media = F.coalesce(F.size("media"), F.lit(-1))
    return catalog.select(
        "business_id",
        "service_id",
        brl("price").alias("price_label"),
        F.when(F.col("popular") == F.lit(True), F.lit(POPULAR_BADGE)).otherwise(F.lit(DEFAULT_BADGE)).alias("badge"),
        F.when(n_media == 2, F.lit("pair")).when(n_media == 1, F.lit("single")).otherwise(F.lit("placeholder")).alias("media_mode"),
    )


def catalog_anomalies(services: DataFrame) -> DataFrame:
    """Flags on every live service row whose values force seed values or defaults."""
    title_counts = (
        services.where(F.col("title").isNotNull())
        .groupBy("business_id", "title")
        .agg(F.count(F.lit(1)).alias("title_rows"))
    )
    flagged = services.join(title_counts, ["business_id", "title"], "left").select(
        "service_id",
        "business_id",
        (F.col("duration_minutes").isNull() | (F.col("duration_minutes") <= 0)).alias("missing_duration"),
        F.col("price").isNull().alias("missing_price"),
        is_blank_or_space("category").alias("blank_category"),
        is_blank("title").alias("missing_title"),
        F.coalesce(F.col("title_rows") > 1, F.lit(False)).alias("duplicate_title"),
        (~F.coalesce(F.col("is_active"), F.lit(False))).alias("inactive"),
    )
    return flagged.withColumn(
        "any_issue",
        F.col("missing_duration") | F.col("missing_price") | F.col("blank_category")
        | F.col("missing_title") | F.col("duplicate_title"),
    )
