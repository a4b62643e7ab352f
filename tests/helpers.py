"""Shared helpers for comparing Spark results with independent expectations."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

from slotwise.schemas import TABLES


def normalize(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def spark_rows(df, columns):
    return [tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duckdb_rows(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def multiset_diff(left, right):
    a, b = collections.Counter(left), collections.Counter(right)
    return list((a - b).elements()), list((b - a).elements())


def shuffled_bytes(df) -> int:
    """Run ``df`` and add up the bytes that its exchanges moved between tasks."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("dataSize").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return total
