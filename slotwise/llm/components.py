"""Connected components of links between keys, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest key reachable from each linked key.

    ``links`` has the columns ``a`` and ``b`` and is read several times. Each round
    points the larger neighbours of a key, then the smaller ones, to its smallest
    neighbour, until every component is a star; rounds grow with the logarithm of its
    size, and links that are stars already need none. Each round is a table under
    ``folder``. Returns ``node`` and ``component``, a row for each key with a link to
    another one.
    """
    number, stars = 0, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        ends = stars.select(F.col("a").alias("node"), "b").union(stars.select(F.col("b").alias("node"), "b"))
        ends = ends.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("most"))
        if not ends.where("component != most").count():
            return ends.select("node", "component")
        # Larger neighbours of each key go to the smallest key around it ...
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # ... and then each key's smaller neighbours, and the key itself, to the smallest of them.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = smaller.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        number += 1
        joined.write.parquet(f"{folder}/round={number}")
        stars = links.sparkSession.read.parquet(f"{folder}/round={number}")
