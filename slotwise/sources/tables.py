"""Schema-declared readers for the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Column pruning and filters applied downstream reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The stream source needs a folder or a glob; a single ``name.parquet`` file
    is turned into a glob that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or a single file) of one raw table as a stream, with its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


class Tables:
    """Lazy access to the raw tables of one data folder, one DataFrame per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.root, name)
