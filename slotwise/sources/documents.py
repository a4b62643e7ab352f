"""Tables delivered as JSON documents, one object per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT = "_document"
IS_READABLE = "is_readable"


@dataclass
class LoadedTable:
    """A loaded delivery: the rows of its readable documents, and the text of all others."""

    rows: DataFrame
    quarantine: DataFrame


def load_documents(spark: SparkSession, source: str, schema: T.StructType, path: str) -> LoadedTable:
    """Load JSON documents with a declared schema into a Parquet table under ``path``, a new folder.

    Every line of ``source`` is one document. Fields that are null or missing
    become null, fields outside the schema are ignored. Instants are ISO 8601
    text. A document that is cut off, is no object, goes on after its closing
    brace or has a value of another type gives no row; it is kept as received
    in a partition of its own. Lines without any text are skipped. Documents
    are read and parsed once.
    """
    parsed = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema.fields), T.StructField(DOCUMENT, T.StringType())])
    text = F.col("value")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DOCUMENT, "timeZone": "UTC"}
    lines = spark.read.option("lineSep", "\n").text(source).where(F.trim(text) != "")
    # Inside a list an object is read to its end, so that text after its closing brace shows.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    is_object = F.coalesce(F.size(alone) == 1, F.lit(False)) & F.ltrim(text).startswith("{")
    rows = lines.select("value", F.from_json(text, parsed, options).alias("row"), is_object.alias("is_object"))
    readable = F.col("is_object") & F.col("row").isNotNull() & F.col(f"row.{DOCUMENT}").isNull()
    rows = rows.withColumn(IS_READABLE, readable).select(
        *(F.when(F.col(IS_READABLE), F.col("row")[f.name]).alias(f.name) for f in schema.fields),
        F.when(~F.col(IS_READABLE), text).alias(DOCUMENT), IS_READABLE,
    )
    rows.write.partitionBy(IS_READABLE).parquet(path)
    stored = spark.read.schema(T.StructType([*parsed.fields, T.StructField(IS_READABLE, T.BooleanType())])).parquet(path)
    return LoadedTable(
        stored.where(F.col(IS_READABLE)).select(*schema.fieldNames()),
        stored.where(~F.col(IS_READABLE)).select(F.col(DOCUMENT).alias("document")),
    )
