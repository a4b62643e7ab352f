"""Near-duplicate documents by Order MinHash and banded alignment.

Texts are sequences of shingles of five words, each labelled with its occurrence
number. A sketch picks the shingles with the smallest hashes and keeps them in
text order, so that texts share a sketch when the same shingles follow each other
in the same order. Texts that share a sketch are compared with one centre first.
Those of sketches that still hold several classes are then matched by their rarest
shingles. Texts are compared by aligning the shingle sequences within a band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.word_stream import CHAIN, MIX, Words, byte_slices, chain
from slotwise.session import run_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of each text; two texts at the least similarity share none of them with a chance of 1 in 15,000.
SKETCHES = 32
#: Shingles picked by each sketch.
PICKED = 6
#: Texts with at most so many shingles are found exactly; their partners have at most a quarter more.
SHORT = 10
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 19
#: Cells of the hash matrix worked on at once.
CELLS = 4_000_000
SEEDS = np.random.default_rng(20240312).integers(1 << 62, 1 << 63, SKETCHES, np.uint64) | np.uint64(1)


def shingles_of(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the five-word shingles of each text; a shorter text is one shingle, one without words none."""
    words = Words(texts)
    ends = np.cumsum(words.counts).tolist()
    result, start = [], 0
    for end in ends:
        size = min(SHINGLE, end - start)
        result.append(chain(words.hash, np.arange(start + size - 1, end), size) * MIX if size else np.zeros(0, np.uint64))
        start = end
    return result


def occurrences(shingles: np.ndarray) -> np.ndarray:
    """How many times each shingle stood in the text before."""
    order = np.argsort(shingles, kind="stable")
    same = shingles[order]
    first = np.concatenate(([True], same[1:] != same[:-1]))
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    result = np.empty(len(order), np.int64)
    result[order] = rank
    return result


def labels(shingles: np.ndarray) -> np.ndarray:
    """One number for each shingle and its occurrence number."""
    labelled = (shingles + occurrences(shingles).astype(np.uint64) * CHAIN) * MIX
    return labelled ^ labelled >> np.uint64(31)


def sketches_of(shingles: np.ndarray) -> np.ndarray:
    """The numbers of which texts that are alike share at least one.

    Two short texts that are alike lack at most a fifth of each other's shingles,
    so they share one of the smallest of each, if one more than that is taken.
    """
    size, found = len(shingles), []
    if 0 < size <= SHORT / SIMILARITY:
        found.append(np.sort(labels(shingles))[: size - math.ceil(SIMILARITY * size - 1e-9) + 1])
    if size > SHORT:
        found.append(sketch(shingles))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One number for each sketch: its smallest labelled shingles, in text order."""
    labelled = labels(shingles)
    picked = min(PICKED, len(shingles))
    best, best_at = np.zeros((SKETCHES, 0), np.uint64), np.zeros((SKETCHES, 0), np.int64)
    step = max(picked, CELLS // SKETCHES)
    for start in range(0, len(labelled), step):
        part = labelled[None, start : start + step] * SEEDS[:, None]
        hashes = np.concatenate((best, part), axis=1)
        at = np.concatenate((best_at, np.broadcast_to(np.arange(start, start + part.shape[1]), part.shape)), axis=1)
        chosen = np.argpartition(hashes, picked - 1, axis=1)[:, :picked] if hashes.shape[1] > picked else np.argsort(at, axis=1)
        best, best_at = np.take_along_axis(hashes, chosen, 1), np.take_along_axis(at, chosen, 1)
    total = SEEDS.copy()
    for column in np.sort(best_at, axis=1).T:
        total = (total ^ (total >> np.uint64(29))) * CHAIN + labelled[column]
    return total


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence of two sequences, matching positions at most ``band`` apart.

    Bit-parallel: one integer holds a row of the alignment table.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[int, int] = {}
    for i, shingle in enumerate(a):
        places[shingle] = places.get(shingle, 0) | 1 << i
    full, reach = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    row = full
    for j, shingle in enumerate(b):
        match = places.get(shingle, 0)
        if match:
            match &= reach << j - band if j >= band else reach >> band - j
            found = row & match
            row = ((row + found) | (row - found)) & full
    return start + end + len(a) - row.bit_count()


def alike(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the shingles that two texts share in order make up the least similarity of all their shingles."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    needed = least * total / (1 + least)
    if len(np.intersect1d(a, b)) < needed - (total - len(np.unique(a)) - len(np.unique(b))):
        return False
    return aligned(a.tolist(), b.tolist(), int(total - 2 * needed)) >= needed - 1e-9


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """Class of near-duplicates of every document.

    Two texts are linked when the five-word shingles they share in order make up
    at least 0.8 of all their shingles; classes are the connected texts. Returns
    ``id_col``, ``text_key`` (digest of the text) and ``class_id``, the smallest
    id in the class (null if no member has one), for every row, repeated rows
    included. Null texts count as empty and equal texts are always one class;
    texts without words are compared as a whole. Other columns are left out.
    Exact copies are one text from the start, and texts that share a sketch are
    compared with one centre per sketch first, so a class of any size gives a
    number of links in proportion to its texts. Texts of sketches with several
    classes after that are compared where they share one of their rarest shingles,
    which texts that are alike always do.
    """
    rows = _components(docs, id_col, text_col, folder or run_dir(docs.sparkSession, "near-duplicates"))
    least = rows.groupBy("component").agg(F.min("key").alias("class_id"))
    return rows.join(least, "component").select(F.col("key").alias(id_col), F.hex("node").alias("text_key"), "class_id")


def _components(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """Id, digest of the text (``node``) and smallest digest in the class (``component``) of every row."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("key"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1).cast(pa.large_binary()).to_pylist()):
                found = [sketches_of(s) for s in shingles_of(texts)]
                values = pa.array(np.concatenate(found).view(np.int64))
                offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), lists], names=["node", "sketches"])
                done += len(texts)

    found = keyed.select("node", "text").mapInArrow(sketches, "node binary, sketches array<long>")
    found.select("node", F.explode("sketches").alias("sketch")).distinct().write.parquet(f"{folder}/sketches")
    shared = spark.read.parquet(f"{folder}/sketches")
    several = shared.groupBy("sketch").agg(F.count("node").alias("texts")).where("texts > 1")
    shared.join(several, "sketch").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    texts = _shingle_table(keyed, groups.select("node").distinct(), f"{folder}/texts")
    # The centre is the text that meets the most others in all its sketches: of edited copies, the one nearest to all.
    met = groups.groupBy("node").agg(F.sum("texts").alias("met"))
    centres = groups.join(met, "node").groupBy("sketch").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    pairs = groups.join(centres, "sketch").where("node != centre").groupBy(F.col("node").alias("a"), F.col("centre").alias("b"))
    pairs.agg(F.count("*").alias("shared")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    alone = pairs.select("*", F.col("a").alias("class_a"), F.col("b").alias("class_b"))
    classes = connected_components(_link(alone, texts, f"{folder}/centres").select("a", "b"), f"{folder}/centre-classes")
    # A centre may be unlike texts that are alike, so the texts of sketches with several classes are matched anew.
    members = groups.join(classes, "node", "left").select("sketch", "node", F.coalesce("component", "node").alias("class"))
    mixed = members.groupBy("sketch").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    members = members.join(mixed, "sketch", "left_semi").select("node", "class").distinct()
    met = _share_rare_shingles(members.join(texts, "node"), f"{folder}/rare")
    known = pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    new = (F.greatest("a", "b") == known["high"]) & (F.least("a", "b") == known["low"])
    met.join(known, new, "left_anti").write.parquet(f"{folder}/rest")
    links = _link(spark.read.parquet(f"{folder}/rest"), texts, f"{folder}/others")
    links = links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    classes = connected_components(classes.toDF("a", "b").union(links), f"{folder}/all-classes")
    rows = keyed.select("key", "node").join(classes, "node", "left")
    return rows.withColumn("component", F.coalesce("component", "node"))


def _shingle_table(keyed: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """The shingles of the texts in ``nodes``, once for each text, written to ``path``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1).cast(pa.large_binary()).to_pylist()):
                data = pa.array([s.tobytes() for s in shingles_of(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), data], names=["node", "shingles"])
                done += len(texts)

    texts = keyed.join(nodes, "node", "left_semi").select("node", "text").mapInArrow(packed, "node binary, shingles binary")
    texts.dropDuplicates(["node"]).write.parquet(path)
    return keyed.sparkSession.read.parquet(path)


def rarest(labelled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The labelled shingles of a text of which every text that is alike has one among its own, the rarest first.

    Two such texts lack at most a fifth of each other's shingles. So in any order
    that both follow, the first fifth of each and one more have one in common.
    """
    taken = len(labelled) - math.ceil(SIMILARITY * len(labelled) - 1e-9) + 1
    return labelled[np.lexsort((labelled, counts[labelled % np.uint64(len(counts))]))][:taken]


def _share_rare_shingles(texts: DataFrame, folder: str) -> DataFrame:
    """Pairs of texts of different classes that may be alike, by a rare shingle in common.

    ``texts`` has ``node``, ``class`` and ``shingles``. What many texts share, such
    as a template or a quoted passage, brings none of them together. How often
    shingles occur is counted by their remainder, in a table of fixed size; a
    coarse count changes how many pairs are compared, never which are found.
    """
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in byte_slices(batch.column(0).to_pylist()):
                found = np.concatenate([labels(np.frombuffer(data, np.uint64)) for data in texts])
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = texts.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found, counts = found.toPandas(), np.zeros(COUNTERS, np.int64)
    counts[found["counter"]] = found["n"]
    table = spark.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [np.frombuffer(data, np.uint64) for data in batch.column(2).to_pylist()]
            chosen = [rarest(labels(s), table.value) for s in shingles]
            sizes = np.array([len(c) for c in chosen], np.int64)
            row = np.repeat(np.arange(len(chosen)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            length = np.array([len(s) for s in shingles], np.int64)[row]
            columns = [pa.array(c) for c in (np.concatenate(chosen).view(np.int64), place, length)] if chosen else []
            if chosen:
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in (0, 1)), *columns],
                    names=["node", "class", "shingle", "place", "size"],
                )

    rare = texts.select("node", "class", "shingles").mapInArrow(
        pick, "node binary, class binary, shingle long, place long, size long"
    )
    rare.write.parquet(folder)
    rare = spark.read.parquet(folder)
    mixed = rare.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    rare = rare.join(mixed, "shingle", "left_semi")
    x, y = (rare.select("shingle", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "class", "place", "size"))) for n in "xy")
    # At the first shingle that two texts share, what is left of both must suffice for the least similarity.
    left = F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    enough = left * (1 + SIMILARITY) >= SIMILARITY * (F.col("size_x") + F.col("size_y")) - 1e-6
    met = x.join(y, (x["shingle"] == y["shingle"]) & (F.col("class_x") < F.col("class_y")) & enough)
    met = met.groupBy(*(F.col(f"{c}_{n}").alias(to) for c, n, to in (
        ("node", "y", "a"), ("node", "x", "b"), ("class", "y", "class_a"), ("class", "x", "class_b"),
    )))
    return met.agg(F.count("*").alias("shared"))


def _link(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Enough of the pairs whose texts are alike to connect all classes that these pairs connect.

    ``shared`` tells how much the texts of a pair were seen to have in common. Comparing
    each text with its likeliest partner joins most classes. Of the other pairs, those
    whose classes lead to the same one over at most two of these links are left out.
    """
    likeliest = pairs.groupBy("a").agg(F.max(F.struct("shared", "b", "class_a", "class_b")).alias("best"))
    verified = _verify(likeliest.select("a", "best.b", "best.class_a", "best.class_b"), texts, f"{folder}/first")
    joined = verified.groupBy(F.col("class_a").alias("class")).agg(F.min("class_b").alias("next"))
    further = joined.select(F.col("class").alias("next"), F.col("next").alias("last"))
    joined = joined.join(further, "next", "left").select("class", F.coalesce("last", "next").alias("last"))
    others = pairs.join(likeliest.select("a", F.col("best.b").alias("likeliest")), "a").where("b != likeliest")
    for side in ("a", "b"):
        others = others.join(joined.select(F.col("class").alias(f"class_{side}"), F.col("last").alias(f"last_{side}")), f"class_{side}", "left")
    apart = others.where(F.coalesce("last_a", "class_a") != F.coalesce("last_b", "class_b"))
    return verified.union(_verify(apart.select(verified.columns), texts, f"{folder}/second"))


def _verify(pairs: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The pairs whose texts are alike, with their classes, written to ``path``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(c).to_pylist() for c in ("left", "right"))
            passed = [alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(*sides, strict=True)]
            yield batch.select(columns).filter(pa.array(passed, pa.bool_()))

    columns = ["a", "b", "class_a", "class_b"]
    side = lambda key, name: texts.select(F.col("node").alias(key), F.col("shingles").alias(name))
    both = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select(*columns, "left", "right")
    both.mapInArrow(compare, ", ".join(f"{c} binary" for c in columns)).write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def text_key(text: Column) -> Column:
    """The digest that :func:`near_duplicates` returns for a text."""
    return F.upper(F.md5(F.coalesce(text.cast("string"), F.lit(""))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of near-duplicates, with all its columns.

    The one with the smallest id stays, or among equal ids and rows without one,
    one of them.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    classes = _components(docs, id_col, text_col, folder)
    first = F.min(F.struct(F.col("key").isNull(), F.col("key").alias(id_col), F.hex("node").alias("text_key")))
    kept = classes.groupBy("component").agg(first.alias("first"), F.count("*").alias("rows"))
    kept = kept.select(F.col("first")[id_col].alias("_kept_id"), F.col("first.text_key").alias("_kept_text"), "rows")
    match = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (text_key(F.col(text_col)) == F.col("_kept_text"))
    joined = docs.join(kept.withColumnRenamed("rows", "_kept_rows"), match)
    columns = [joined[c] for c in docs.columns]
    alone = joined.where("_kept_rows = 1").select(columns)
    return alone.union(joined.where("_kept_rows > 1").dropDuplicates(["_kept_id", "_kept_text"]).select(columns))
