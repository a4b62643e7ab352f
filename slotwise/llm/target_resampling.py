"""Draw documents that resemble a target: importance resampling over hashed words and word runs.

A Regex Split of the ``tokenizers`` library, which needs no training, finds
the words of ASCII-lowered texts with their offsets. Runs of consecutive
offsets are the features of a text; their CRC-32 names a bucket. How much more
common a bucket is in the target than in the corpus is its gain. A document's
weight is the mean gain of its features, and the highest weights, after noise
that makes the draw random but repeatable, are drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, pre_tokenizers

from slotwise.llm.word_stream import byte_slices

#: Words: letters, digits and everything outside ASCII, after lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Words in the longest feature.
LONGEST_RUN = 2
#: Gains, weights and noise count thousandths of a natural logarithm.
SCALE = 1000
#: ``monotonically_increasing_id`` counts rows in the low bits, partitions above.
ROW_BITS = 33


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32 state, by eight steps of its reversed polynomial."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = (state >> np.uint32(1)) ^ np.where(state & 1, np.uint32(0xEDB88320), np.uint32(0))
    return state


CRC = _crc_table()


def _add_byte(states: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    return CRC[(states ^ data) & np.uint32(255)] ^ (states >> np.uint32(8))


def run_checksums(texts: list[bytes], longest: int = LONGEST_RUN) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space.

    Returns the number of words of each text and, for each length of run, the
    checksums and the text that each belongs to.
    """
    split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
    lowered = [text.lower() for text in texts]
    # One character per byte, so that offsets count bytes; those outside ASCII belong to words either way.
    words = [split.pre_tokenize_str(text.decode("latin-1")) if text else [] for text in lowered]
    counts = np.array([len(w) for w in words], np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    offsets = np.fromiter(chain.from_iterable(o for w in words for _, o in w), np.int64, 2 * len(text)).reshape(-1, 2)
    first_byte = np.cumsum([0, *map(len, lowered)])[:-1]
    data = np.frombuffer(b"".join(lowered), np.uint8)
    # Long words first: those that still have a byte to add are then always at the front.
    lengths = offsets[:, 1] - offsets[:, 0]
    order = np.argsort(-lengths, kind="stable")
    starts = (offsets[:, 0] + first_byte[text])[order]
    longer = len(text) - np.cumsum(np.bincount(lengths))
    sums, owners = [], []
    before = np.full(len(text), 0xFFFFFFFF, np.uint32)
    for run in range(1, longest + 1):
        states = before[order]
        for place, still in enumerate(longer[:-1].tolist()):
            states[:still] = _add_byte(states[:still], data[starts[:still] + place])
        after = np.empty_like(states)
        after[order] = states
        # Only runs whose first word lies in the same text as their last.
        whole = np.flatnonzero(text[run - 1 :] == text[: len(text) - run + 1]) + run - 1 if len(text) >= run else []
        sums.append(~after[whole])
        owners.append(text[whole])
        before = np.empty_like(after)
        before[1:] = _add_byte(after[:-1], 32)
        before[:1] = 0
    return counts, sums, owners


def write_features(docs: DataFrame, path: str, id_col: str | None = "doc_id", text_col: str = "text",
                   buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """Write the buckets of each text's features as a table and read it back.

    The table has ``key`` (null without an ``id_col``), ``n_words`` and ``features`` (little-endian unsigned
    32-bit bucket numbers, 16-bit ones up to 65,536 buckets). A null text has
    no words; repeated rows stay.
    """
    kind = feature_type(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1).to_pylist()):
                counts, sums, owners = run_checksums(texts, longest)
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                numbers = (np.concatenate(sums) % np.uint32(buckets)).astype(kind)[order].tobytes()
                ends = np.cumsum(np.bincount(owner, minlength=len(texts))) * np.dtype(kind).itemsize
                features = [numbers[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
                columns = [batch.column(0).slice(done, len(texts)), pa.array(counts), pa.array(features, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "features"])
                done += len(texts)

    key = F.col(id_col) if id_col else F.lit(None).cast("long")
    rows = docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("text"))
    fields = [rows.schema["key"], T.StructField("n_words", T.LongType()), T.StructField("features", T.BinaryType())]
    rows.mapInArrow(run, T.StructType(fields)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def feature_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall into each bucket; only these counts reach the driver."""
    kind = feature_type(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(value, kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = features.select("features").mapInArrow(run, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the source, each count raised by one."""
    source_all, target_all = float(source.sum()) + len(source), float(target.sum()) + len(target)
    ratios = ((target + 1.0) * source_all) / ((source + 1.0) * target_all)
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios.tolist()], np.int64)


def write_weights(features: DataFrame, gains: np.ndarray, path: str) -> DataFrame:
    """Write each row's mean gain, rounded down and 0 without features, and read the table back."""
    kind = feature_type(len(gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(value, kind) for value in batch.column("features").to_pylist()]
            sizes = np.array([len(f) for f in features], np.int64)
            sums = np.array([gains[f].sum() for f in features], np.int64)
            columns = [batch.column("key"), batch.column("n_words"), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_features", "weight"])

    fields = [features.schema["key"], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))]
    features.mapInArrow(run, T.StructType(fields)).write.parquet(path)
    return features.sparkSession.read.parquet(path)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the key: adding it turns taking the highest weights into a random draw."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((number + 0.5) / 2.0**32))).cast("long")


def rank_highest(scored: DataFrame, percent: int, path: str) -> DataFrame:
    """Add ``rank``, from 1 by falling ``score`` and rising ``key``, to the highest ``percent`` of the rows.

    Rows are sorted by ranges over all tasks and written with their place;
    a row's rank is its place plus the sizes of the ranges before its own.
    """
    order = [F.desc("score"), F.asc_nulls_last("key")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = scored.sparkSession.read.parquet(path)
    part = F.shiftright("place", ROW_BITS)
    before, ranges = 0, []
    for number, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        ranges.append((number, before))
        before += n
    starts = scored.sparkSession.createDataFrame(ranges, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    ranked = placed.withColumn("part", part).join(starts, "part").withColumn("rank", rank)
    drawn = F.when(F.col("rank") <= percent * before // 100, F.col("rank"))
    return ranked.select(*scored.columns, drawn.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 25, min_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
             longest: int = LONGEST_RUN) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to the target's texts.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for every document; documents that are not drawn have no rank.
    Interim tables are written under ``folder``, a new folder that all machines
    reach. Null and empty texts have no features and weight 0. Rows without an
    id share the noise of an empty one and rank after equal scores. Repeated
    rows are weighed and ranked each. An empty table gives an empty result, an
    empty target one without preference for any bucket it lacks.
    """
    features = write_features(docs, f"{folder}/features", id_col, text_col, buckets, longest)
    wanted = write_features(target, f"{folder}/target", None, text_col, buckets, longest)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    weighed = write_weights(features, gains, f"{folder}/weights")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed))
    enough = F.col("n_words") >= min_words
    ranked = rank_highest(scored.where(enough), percent, f"{folder}/ranks")
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).withColumnRenamed("key", id_col)
