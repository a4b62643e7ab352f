"""Removal of repeated passages by prefix-free parsing and a suffix order of the phrases.

A rolling hash over short byte strings triggers phrases: the start of every
string of ``LENGTH`` bytes belongs to the phrase of the smallest hash inside the
string. Phrases overlap so far that each of these strings lies whole in one
phrase, and equal strings always lie in phrases with the same trigger. Triggers
that occur once cannot be part of a repeat and fall away, and where all phrases
with a trigger are equal, all of each is a repeat. The other distinct phrases
form the dictionary; the suffixes of phrases with one trigger are ranked by
prefix doubling, and strings with the same rank at full length are repeats. The
parse, which says where each phrase stands, carries them back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.word_stream import CHAIN, MIX, byte_slices
from slotwise.session import run_dir

LENGTH = 200
#: Bytes that the rolling hash covers.
GRAM = 51
#: Phrases with one trigger that a task ranks together; more are compared string by string over all tasks.
MOST_PHRASES = 100_000
#: Bytes of phrases ranked at once.
RANKED_BYTES = 2_000_000
#: Bytes of text parsed at once.
PARSED_BYTES = 2_000_000
POSITION = np.uint64(0xFFFFFFFF)
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
#: Columns that name a text: a hash and its size.
TEXT = ["node", "size"]


def spread(values: np.ndarray, reach: int, size: int, join) -> np.ndarray:
    """``join`` over each run of ``size`` values, from joined runs of ``reach`` values; the runs may overlap."""
    while reach < size:
        step = min(reach, size - reach)
        values = join(values[:-step], values[step:])
        reach += step
    return values


def grams(data: bytes) -> np.ndarray:
    """Hash of every string of ``GRAM`` bytes."""
    count = len(data) - 7
    words = np.empty(count, np.uint64)
    for offset in range(min(8, count)):
        words[offset::8] = np.frombuffer(data, "<u8", (count - offset + 7) // 8, offset)

    def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * MIX
        mixed ^= mixed >> np.uint64(31)
        mixed *= CHAIN
        mixed += right
        return mixed

    return join(joined := spread(words, 8, GRAM, join), joined)


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``MIX`` and of its inverse."""
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full((1 << bits) - 1, base)))) for base in (MIX, inverse))


def names(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end, from sums over all bytes before."""
    up, down = powers(max(21, len(data).bit_length()))
    letters = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    letters *= up[: len(data)]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(letters)))
    return (sums[ends] - sums[starts]) * down[starts]


def parse(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Phrases of the texts.

    Arrays of the text number, the first byte, the number of ``length``-byte
    strings that start in the phrase, the trigger and a hash of the whole phrase.
    """
    data = b"".join(texts)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = grams(data)
    keys = hashes & ~POSITION | np.arange(len(hashes), dtype=np.uint64)
    trigger = (spread(keys, 1, length - GRAM + 1, np.minimum) & POSITION).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    for start, end in zip((ends - [len(t) for t in texts]).tolist(), ends.tolist(), strict=True):
        trigger[max(start, end - length + 1) : end] = -1  # strings that would reach into the next text
    starts = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
    widths = np.diff(np.append(starts, len(trigger)))
    whole = trigger[starts] >= 0
    starts, widths = starts[whole], widths[whole]
    text = np.searchsorted(ends, starts, side="right")
    first = starts - np.concatenate(([0], ends[:-1]))[text]
    name = names(data, starts, starts + widths + length - 1)
    return text, first, widths, hashes[trigger[starts]].view(np.int64), name.view(np.int64)


def ranked_repeats(phrases: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For each byte of the joined phrases, whether the ``length`` bytes from there stand somewhere else in them.

    Ranks of ever longer prefixes, each from the ranks of two shorter ones. A
    suffix that differs from all others drops out; -1 marks it. Strings that
    would reach into the next phrase do not count.
    """
    data = b"".join(phrases)
    ends = np.cumsum([len(p) for p in phrases])
    inside = np.ones(len(data), bool)
    for back in range(1, length):
        inside[ends - back] = False
    count, reach = len(data) - 7, 8
    rank = np.empty(count, np.uint64)
    for offset in range(min(8, count)):
        rank[offset::8] = np.frombuffer(data, ">u8", (count - offset + 7) // 8, offset)
    rank = _dense(rank, np.arange(count), count)
    while reach < length:
        step = min(reach, length - reach)
        low, high = rank[:-step], rank[step:]
        alive = (low >= 0) & (high >= 0)
        if reach + step == length:
            alive &= inside[: len(low)]
        alive = np.flatnonzero(alive)
        rank = _dense(low[alive] << 32 | high[alive], alive, len(low))
        reach += step
    return np.append(rank >= 0, np.zeros(len(data) - len(rank), bool))


def _dense(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Rank of each key in sorted order at its place, -1 for keys that occur once and for other places."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, bool)
    alone = new & np.append(new[1:], True)
    result = np.full(size, -1, np.int64)
    result[places[order]] = np.where(alone, -1, np.cumsum(new))
    return result


def runs(flags: np.ndarray) -> np.ndarray:
    """First and past-the-last position of every run of true flags, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Remove every byte that a ``LENGTH``-byte string covers which starts elsewhere too.

    Texts are UTF-8 bytes; strings lie within one text, are compared with those
    of all texts including their own, and may overlap. Returns for every row,
    repeated rows included: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the other bytes, joined; with ``as_text`` a
    string without the characters that were cut in two). Null texts count as
    empty, and a text shorter than the length keeps all. Other columns are left
    out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("key"), F.xxhash64(text).alias("node"), F.octet_length(text).alias("size"), text.cast("binary").alias("text")
    )
    long = keyed.where(F.col("size") >= LENGTH).select("node", "size", "text")

    def phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(2).to_pylist(), PARSED_BYTES):
                number, first, width, trigger, name = parse(texts)
                named = batch.select([0, 1]).take(pa.array(number + done))
                places = [pa.array(first.astype(np.int32)), pa.array(width.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger), pa.array(name), *named.columns, *places],
                    names=["trigger", "name", "node", "size", "first", "width"],
                )
                done += len(texts)

    columns = "trigger long, name long, node long, size int, first int, width int"
    long.mapInArrow(phrase_rows, columns).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    groups = phrases.groupBy("trigger").agg(F.count("*").alias("times"), (F.min("name") != F.max("name")).alias("mixed"))
    groups.where("times > 1").drop("times").write.parquet(f"{folder}/triggers")  # a table of its own, so that the join can split hot triggers
    phrases.join(spark.read.parquet(f"{folder}/triggers"), "trigger").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    mixed = shared.where("mixed")
    places = mixed.groupBy(TEXT).agg(F.collect_set(F.struct("first", "width", "trigger", "name")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each phrase, once for each task that meets it."""
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            rows = {"trigger": [], "name": [], "bytes": []}
            for data, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for place in held:
                    phrase = place["trigger"], place["name"]
                    if phrase not in seen:
                        seen.add(phrase)
                        part = data[place["first"] : place["first"] + place["width"] + LENGTH - 1]
                        for column, value in zip(rows.values(), (*phrase, part), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows.values(), cut_kinds, strict=True)], names=list(rows))

    cut_kinds = [pa.int64(), pa.int64(), pa.binary()]
    texts = long.join(places, TEXT).select("text", "places")
    texts.mapInArrow(cut, "trigger long, name long, bytes binary").write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    hot = dictionary.groupBy("trigger").count().where(F.col("count") > MOST_PHRASES).select("trigger")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[:2] == held[-1][:2]:
                    continue
                if size > RANKED_BYTES and row[0] != held[-1][0]:
                    yield ranked(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield ranked(held)

    def ranked(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        flags, end, spans = ranked_repeats([p for _, _, p in held]), 0, []
        for _, _, phrase in held:
            spans.append(runs(flags[end : end + len(phrase) - LENGTH + 1]).astype(np.int32))
            end += len(phrase)
        numbers = [pa.array([row[i] for row in held], pa.int64()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*numbers, pa.array(spans, pa.list_(pa.int32()))], names=["trigger", "name", "spans"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trigger, name, phrase in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digests = [hashlib.md5(phrase[i : i + LENGTH]).digest() for i in range(len(phrase) - LENGTH + 1)]
                size = len(digests)
                yield pa.RecordBatch.from_pydict(
                    {"trigger": [trigger] * size, "name": [name] * size, "at": pa.array(range(size), pa.int32()), "string": digests}
                )

    phrase = ["trigger", "name"]
    cold = dictionary.join(hot, "trigger", "left_anti").select(*phrase, "bytes")
    found = cold.repartition("trigger").sortWithinPartitions(phrase).mapInArrow(rank, "trigger long, name long, spans array<int>")
    single = dictionary.join(hot, "trigger", "left_semi").select(*phrase, "bytes").dropDuplicates(phrase)
    single = single.mapInArrow(strings, "trigger long, name long, at int, string binary")
    twice = single.groupBy("string").count().where("count > 1").select("string")
    at = F.array(F.col("at"), F.col("at") + 1)
    found = found.union(single.join(twice, "string").groupBy(phrase).agg(F.flatten(F.collect_list(at)).alias("spans")))
    times = mixed.groupBy(phrase).agg(F.count("*").alias("times"))
    found = times.join(found, phrase, "left").where("times > 1 or size(spans) > 0")
    whole = F.array(F.lit(0), F.col("width"))
    parsed = mixed.join(found, phrase).withColumn("spans", F.when(F.col("times") > 1, whole).otherwise(F.col("spans")))
    parsed = parsed.select(*TEXT, "first", "spans").union(shared.where("not mixed").select(*TEXT, "first", whole))
    placed = F.transform("spans", lambda s: s + F.col("first"))
    repeats = parsed.select(*TEXT, placed.alias("spans")).groupBy(TEXT).agg(F.flatten(F.collect_set("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                steps = np.zeros(len(data) + 1, np.int64)
                bounds = np.array(spans or [], np.int64).reshape(-1, 2)
                np.add.at(steps, bounds[:, 0], 1)
                np.add.at(steps, bounds[:, 1] + LENGTH - 1, -1)
                gone = np.cumsum(steps)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                left = kept.decode("utf-8", "ignore") if as_text else kept
                for column, value in zip(rows.values(), (len(data), int(gone.sum()), len(runs(gone)) // 2, left), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.values(), kinds)], names=["key", *rows])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()]
    joined = keyed.join(repeats, TEXT, "left").select("key", "text", "spans")
    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    result = T.StructType([keyed.schema["key"], *counts, T.StructField("kept", T.StringType() if as_text else T.BinaryType())])
    return joined.mapInArrow(remove, result).withColumnRenamed("key", id_col)
