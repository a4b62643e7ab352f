"""Micro-batch sinks that make streaming results exact and restart-safe.

Every micro-batch writes its rows into its own folder ``batch_id=<n>``. A
retried batch (after a failure or a restart from the checkpoint) rewrites
exactly that folder, so nothing is lost or repeated. The current table is
read as *latest version per key*: for each key only the row of the highest
batch that wrote it counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, below: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only by batches before ``below``); None when nothing was."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return None
    if below is not None:
        rows = rows.where(F.col(BATCH_COL) < below)
    return rows


def newest_versions(rows: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The row of each key that the latest batch wrote."""
    newest = rows.groupBy(*key_cols).agg(F.max_by(F.struct(*value_cols), BATCH_COL).alias("newest"))
    return newest.select("newest.*")


def keep_unseen(batch: DataFrame, path: str, batch_id: int, id_col: str, time_col: str) -> DataFrame:
    """Rows whose id no earlier micro-batch had, however late they are.

    The ids are logged under ``path`` by the day of ``time_col``, so a batch
    reads back only the days of its own rows. Repeats of a row are identical
    copies and so fall on the same day.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date(time_col), F.lit("1970-01-01").cast("date"))
    fresh = batch.dropDuplicates([id_col]).withColumn("day", day)
    days = [row[0] for row in fresh.select("day").distinct().collect()]
    schema = T.StructType([batch.schema[id_col], T.StructField("day", T.DateType())])
    seen = read_batches(spark, path, schema, below=batch_id)
    if seen is not None:
        fresh = fresh.join(seen.where(F.col("day").isin(days)).select(id_col), id_col, "left_anti")
    write_batch(fresh.select(id_col, "day"), path, batch_id, ["day"])
    return fresh.select(batch.columns)
