"""Writers for the published tables and their read-back.

Writes replace only the partitions present in the written DataFrame (dynamic
partition overwrite), so a retried batch replaces its own output and leaves
every other partition alone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SEPARATOR = "\u001e"
#: How the separator and the character that marks a replacement are written inside a document.
REPLACEMENTS = {"\u001f": "\u001fu", RECORD_SEPARATOR: "\u001fs"}
#: On local disks Hadoop adds a checksum file to every file and starts a process to set the permissions of each.
#: Small files cost little else, so tables of many folders go without checksum files. Other file systems ignore this.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
#: Folder value of rows without one, as Spark writes it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _writer(df: DataFrame, replace_partitions: bool):
    writer = df.write.options(**NO_CHECKSUM_FILES)
    if replace_partitions:
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.mode("errorifexists")


def _clustered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of one folder together, but a folder with many rows spread over several tasks."""
    return df.hint("rebalance", *partition_cols)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _all_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """Spread small results over all cores too: opening a folder's file costs more than writing its rows."""
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")


def _few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """List many folders per task: by default each folder gets a task, which costs far more than listing it."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                      replace_partitions: bool = False, together: list[str] | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``.

    Rows are rebalanced by the partition columns first, so a small folder
    receives one file and a large one is written by several tasks. Where the
    first columns alone have many values, name them in ``together``: a task then
    writes their folders whole, and each is moved into place at once instead of
    folder by folder. With ``replace_partitions`` the written partitions replace those
    already under ``path`` (others stay); otherwise ``path`` must not exist yet.
    """
    writer = _writer(_clustered(df, together or partition_cols), replace_partitions).partitionBy(*partition_cols)
    with _all_cores(df.sparkSession):
        writer.format(fmt).save(path)


def write_small_folders(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` under ``path`` in very many small folders, one for each value of ``partition_cols``.

    The layout is that of :func:`write_partitioned`; ``partition_cols`` hold numbers
    or dates, and ``path`` must not exist yet. On a local or mounted disk (``file:``)
    Hadoop starts a process for every file it creates, so tasks write the files
    with Arrow there, one folder after the other. The table is moved to ``path`` as a whole once
    it is complete, and a task that runs again replaces its own files.
    """
    if not path.startswith("file:"):
        write_partitioned(df, path, partition_cols, together=partition_cols[:1])
        return
    target = "/" + path.removeprefix("file:").strip("/")
    if os.path.exists(target):
        raise FileExistsError(target)
    parent, name = os.path.split(target)
    unfinished = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    columns = [c for c in df.columns if c not in partition_cols]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, folder, part, rows = None, None, None, 0

        def finish() -> None:
            if writer:
                writer.close()
                os.replace(part, f"{unfinished}/{folder}/part-00000.parquet")

        for batch in batches:
            data, start = batch.select(columns), 0
            runs = pc.run_end_encode(batch.column("_folder"))
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if name != folder:
                    finish()
                    folder, part = name, f"{unfinished}/{name}/.part-{uuid.uuid4().hex}"
                    os.makedirs(f"{unfinished}/{name}", exist_ok=True)
                    writer = pq.ParquetWriter(part, data.schema)
                writer.write_batch(data.slice(start, end - start))
                start = end
            rows += batch.num_rows
        finish()
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    values = (F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE))) for c in partition_cols)
    rows = df.select(F.concat_ws("/", *values).alias("_folder"), *columns)
    with _all_cores(df.sparkSession):
        sorted_rows = rows.repartition("_folder").sortWithinPartitions("_folder")
        sorted_rows.mapInArrow(write, "rows long").agg(F.sum("rows")).collect()
    os.makedirs(unfinished, exist_ok=True)
    open(f"{unfinished}/_SUCCESS", "w").close()
    os.rename(unfinished, target)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its declared schema.

    Partition columns take their types from ``schema`` and the columns come
    back in the schema's order.
    """
    with _few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_text_documents(df: DataFrame, text_col: str, path: str, partition_cols: list[str],
                         replace_partitions: bool = False) -> None:
    """Write one text document per row, grouped in one folder per partition value.

    Documents may contain line breaks, so records are separated by the ASCII
    record separator instead of a newline. One inside a document is written in
    another form, which :func:`read_text_documents` turns back.
    """
    value = F.col(text_col)
    for plain, written in REPLACEMENTS.items():
        value = F.replace(value, F.lit(plain), F.lit(written))
    rows = _clustered(df.select(*partition_cols, value.alias("value")), partition_cols)
    writer = _writer(rows, replace_partitions).partitionBy(*partition_cols)
    with _all_cores(df.sparkSession):
        writer.option("lineSep", RECORD_SEPARATOR).text(path)


def read_text_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by :func:`write_text_documents`; one row per document."""
    value = F.col("value")
    for plain, written in reversed(REPLACEMENTS.items()):
        value = F.replace(value, F.lit(written), F.lit(plain))
    with _few_listing_tasks(spark):
        return spark.read.option("lineSep", RECORD_SEPARATOR).text(path).withColumn("value", value)
