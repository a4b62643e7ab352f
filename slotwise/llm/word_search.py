"""Benchmark decontamination with a Wu-Manber search over words.

Patterns are windows of consecutive words of the benchmark items. A table
gives, for each block of two neighbouring words, how far a search may move on
without passing the end of a pattern; a block in no pattern lets it skip nearly
a whole window. Where a block ends a pattern, the hash of the full window picks
the pattern and the words themselves confirm it. All texts of a batch are
searched at once: one cursor starts in every stretch that a full skip covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.shared_files import file_system
from slotwise.llm.word_stream import MIX, Words, byte_slices, chain
from slotwise.session import run_dir

WINDOW = 10
#: Benchmark items searched for in one go; a larger benchmark is searched in blocks.
ITEMS_PER_BLOCK = 20_000

class Patterns:
    """Wu-Manber tables for the windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str]], hashes: np.ndarray):
        """``hashes`` holds the word hashes of the windows, one row each."""
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        flat, ends = hashes.ravel(), np.arange(1, len(windows) + 1) * length - 1
        shifts: dict[int, int] = {}
        for back in range(self.skip - 1, -1, -1):
            shifts |= dict.fromkeys(chain(flat, ends - back, self.block).tolist(), back)
        self.block_keys = np.array(sorted(shifts), np.uint64)
        self.shifts = np.array([shifts[k] for k in self.block_keys.tolist()], np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.block_keys)] = True
        self.buckets = defaultdict(list)
        for key, window in zip(chain(flat, ends, length).tolist(), windows.items(), strict=True):
            self.buckets[key].append(window)
        self.window_keys = np.array(sorted(self.buckets), np.uint64)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * MIX) >> np.uint64(44)

    def _shift(self, words: Words, at: np.ndarray) -> np.ndarray:
        keys = chain(words.hash, at, self.block)
        shift = np.full(len(at), self.skip, np.int64)
        likely = np.flatnonzero(self.maybe[self._slot(keys)])
        slot = np.minimum(np.searchsorted(self.block_keys, keys[likely]), len(self.block_keys) - 1)
        same = self.block_keys[slot] == keys[likely]
        shift[likely[same]] = self.shifts[slot[same]]
        return shift

    def find(self, words: Words) -> Iterator[tuple[int, list[str]]]:
        """Position of the last word of every occurrence, with the items that hold the window."""
        at = np.arange(self.length - 1, len(words.hash), self.skip)
        limit = np.minimum(at + self.skip, len(words.hash))
        while len(at):
            shift = self._shift(words, at)
            ends = at[shift == 0]
            ends = ends[words.text[ends] == words.text[ends - self.length + 1]]
            for position in ends[np.isin(chain(words.hash, ends, self.length), self.window_keys)].tolist():
                found = words.between(position - self.length + 1, position)
                key = int(chain(words.hash, np.array([position]), self.length)[0])
                for window, items in self.buckets[key]:
                    if window == found:
                        yield position, items
            at = at + np.maximum(shift, 1)
            at, limit = at[at < limit], limit[at < limit]


def build_patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Search tables of the items' windows, by window length; a shorter item is one window."""
    words = Words([(text or "").encode("utf-8", "surrogatepass") for _, text in items])
    windows: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(dict)
    hashes = defaultdict(list)
    end = 0
    for (item, _), count in zip(items, words.counts.tolist(), strict=True):
        start, end = end, end + count
        length = min(window, count)
        for first in range(start, end - length + 1 if count else start):
            key = words.between(first, first + length - 1)
            if key not in windows[length]:
                windows[length][key] = []
                hashes[length].append(words.hash[first : first + length])
            if item is not None and item not in windows[length][key]:
                windows[length][key].append(item)
    return [Patterns(length, found, np.array(hashes[length])) for length, found in windows.items()]


@lru_cache(maxsize=2)
def _patterns_of_block(folder: str, block: int, window: int) -> list[Patterns]:
    files, path = file_system(folder)
    table = ds.dataset(f"{path}/block={block}", filesystem=files, format="parquet").to_table(["item", "text"])
    return build_patterns(list(zip(*(table.column(c).to_pylist() for c in ("item", "text")), strict=True)), window)


def _search(texts: list[bytes], blocks: Iterator[list[Patterns]]) -> tuple[list[int], list[int], list[list[str]]]:
    """Per text: its words, its words inside an occurrence, and the items found."""
    words = Words(texts)
    cover = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for patterns in blocks:
        for pattern in patterns:
            for last, found in pattern.find(words):
                cover[last - pattern.length + 1] += 1
                cover[last + 1] -= 1
                items[words.text[last]].update(found)
    hit = np.bincount(words.text[np.cumsum(cover)[:-1] > 0], minlength=len(texts))
    return words.counts.tolist(), hit.tolist(), [sorted(i) for i in items]


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Count the words of each document that lie in a passage of ``window`` benchmark words.

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased. An item shorter than ``window`` words counts as one passage.
    Returns ``id_col``, ``n_words``, ``n_hit`` and ``items`` (ids of the items
    found, as sorted strings) for every row, repeated rows included. Null texts
    have no words; an item without an id marks words but is not listed; with an
    empty benchmark nothing is hit. Other columns are left out.
    """
    folder = f"{run_dir(docs.sparkSession, 'benchmark')}/items"
    held = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).where(F.col("text").isNotNull())
    blocks = held.count() // items_per_block + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    held = held.withColumn("block", block)
    filled = sorted(r["block"] for r in held.select("block").distinct().collect())
    held.write.partitionBy("block").parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1).cast(pa.large_binary()).to_pylist()):
                found = _search(texts, (_patterns_of_block(folder, b, window) for b in filled))
                columns = [pa.array(c, t) for c, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], names=names)
                done += len(texts)

    names, types = ["key", "n_words", "n_hit", "items"], [pa.int64(), pa.int64(), pa.list_(pa.string())]
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", rows.schema["key"].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("key", id_col)
