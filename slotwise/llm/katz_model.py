"""Language-model scores from a Katz backoff bigram model.

Seen pairs keep their Good-Turing discounted share of their first word's count;
what that leaves goes to all other words by the unigram model, with a weight
that makes every distribution sum to exactly one. All words and all pairs count,
however rare. Their counts are tables that grow with the corpus. Tasks hold the
common words and the frequent pairs, both of bounded size, and look up everything
else by joins, with the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.word_stream import CHAIN, MIX, NONBLANK, Words, byte_slices

#: Least share of all tokens for a word to be held by every task, at most a million; the others are joined.
WORD_SHARE = 1e-6
#: Least share for a pair to be held by every task, at most five million; the others are joined.
PAIR_SHARE = 2e-7
#: What the unigram model adds to every count.
ADDED = 0.1
#: Counts up to this one are discounted.
DISCOUNTED = 5
END = np.uint64(1)
#: The half of a pair's key that holds its second word.
SECOND = 0xFFFFFFFF
#: Distinct entries a counting task gathers before it hands them on.
GATHERED = 4_000_000


@dataclass
class KatzModel:
    """A fitted model: tables of rare words and of all pairs, and arrays over the common words and frequent pairs.

    ``pairs`` has the pairs of two common words, ``rare_pairs`` all others.
    """

    rare_words: DataFrame
    pairs: DataFrame
    rare_pairs: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    factors: np.ndarray
    divisors: np.ndarray
    backoff: np.ndarray
    frequent: np.ndarray
    frequent_scores: np.ndarray

    def unigram(self, counts):
        """Probability of a word with this count; ``counts`` may be a number, an array or a column."""
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def kept(self, count: Column) -> Column:
        """What discounting leaves of the count of a pair."""
        factors = F.array(*(F.lit(f) for f in self.factors.tolist()))
        return count * F.when(count <= DISCOUNTED, F.get(factors, count.cast("int"))).otherwise(1.0)

    def rare_gains(self, common: bool) -> DataFrame:
        """How much more each pair with a rare word scores than backing off does, for common or for rare first words."""
        tables = self.pairs.sparkSession.sparkContext.broadcast((self.words, np.log10(self.divisors) + self.backoff))

        def look_up(first: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
            words, prices = tables.value
            return *others, prices[find(words, first.view(np.uint64))]

        own = F.log10(self.kept(F.col("n"))) - F.log10(self.unigram(F.col("second_n")))
        pairs = self.rare_pairs.select("first", "common", "key", own.alias("own"))
        price = (F.log10("divisor") + F.col("backoff")).alias("price")
        if common:
            priced = _map_arrays(pairs.where("common").select("first", "key", "own"), look_up, "key long, own double, price double")
        else:
            priced = pairs.where("not common").join(self.rare_words.select(F.col("key").alias("first"), price), "first")
        return priced.select("key", (F.col("own") - F.col("price")).alias("gain"))


def token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each closed by an end token, and the number of tokens of each."""
    words = Words(texts, NONBLANK)
    return np.insert(words.hash, np.cumsum(words.counts), END), words.counts + 1


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted array, -1 where it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1, np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def pair_keys(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its common-word number, that of the token before it, and the pair's key (below 0 if either is rare)."""
    number = find(words, tokens)
    before = np.concatenate((find(words, np.array([END])), number[:-1]))
    keys = np.where((number >= 0) & (before >= 0), before << 32 | number, -1)
    rare = keys < 0
    keys[rare] = rare_keys(tokens_before(tokens)[rare], tokens[rare])
    return number, before, keys


def tokens_before(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate((np.array([END]), tokens[:-1]))


def rare_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys, all below 0, of pairs that are known by the hashes of their words."""
    mixed = (first * CHAIN + second) * MIX
    return ((mixed ^ mixed >> np.uint64(31)) | np.uint64(1 << 63)).view(np.int64)


def _count(docs: DataFrame, text_col: str, keys_of) -> DataFrame:
    """Sum of the occurrences of every key that ``keys_of`` takes from the token streams."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for texts in byte_slices(batch.column(0).cast(pa.large_binary()).to_pylist()):
                parts.append(np.unique(keys_of(token_stream(texts)[0]).astype(np.int64), return_counts=True))
                size += len(parts[-1][0])
                if size > 2 * GATHERED:
                    parts = [merge(parts)]
                    size = len(parts[0][0])
                if size > GATHERED:
                    yield from rows(*merge(parts))
                    parts, size = [], 0
        if parts:
            yield from rows(*merge(parts))

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000]), pa.array(counts[i : i + 100_000])], names=["key", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def _count_rare_pairs(docs: DataFrame, text_col: str, counts: DataFrame, common: Broadcast) -> DataFrame:
    """Every pair with a rare word: hash of the first word, whether that is common, key, count, and the second word's count.

    Pairs are gathered by their rare word, which never has many, so no task gets
    all pairs of a common one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = common.value
        for batch in batches:
            for texts in byte_slices(batch.column(0).cast(pa.large_binary()).to_pylist()):
                stream = token_stream(texts)[0]
                number, _, keys = pair_keys(words, stream)
                chosen = keys < 0
                first, second, after = tokens_before(stream)[chosen], stream[chosen], number[chosen] < 0
                sides = np.where(after, second, first), np.where(after, first, second)
                columns = [*(pa.array(side.view(np.int64)) for side in sides), pa.array(after)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "other", "after"])

    def place(rare: np.ndarray, other: np.ndarray, after: np.ndarray, n: np.ndarray, rare_n: np.ndarray) -> tuple[np.ndarray, ...]:
        words, word_counts = common.value
        first, second = np.where(after, other, rare).view(np.uint64), np.where(after, rare, other).view(np.uint64)
        number = find(words, other.view(np.uint64))
        other_n = word_counts[number] if len(words) else rare_n
        return first.view(np.int64), after & (number >= 0), rare_keys(first, second), n, np.where(after, rare_n, other_n)

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "key long, other long, after boolean")
    found = found.repartition("key").groupBy("key", "other", "after").agg(F.count("*").alias("n"))
    found = found.join(counts.withColumnRenamed("n", "rare_n"), "key").select("key", "other", "after", "n", "rare_n")
    return _map_arrays(found, place, "first long, common boolean, key long, n long, second_n long")


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing factor of each count up to ``DISCOUNTED``; ``times`` has the number of pairs by count.

    Where the numbers of a small corpus give no factor between 0 and 1, a count
    ``r`` keeps ``r / (r + 1)``.
    """
    factors = np.ones(DISCOUNTED + 1)
    once = times.get(1, 0)
    rest = (DISCOUNTED + 1) * times.get(DISCOUNTED + 1, 0) / once if once else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * times.get(r + 1, 0) / (r * times[r]) if times.get(r) else 0.0
        factor = (turing - rest) / (1 - rest) if rest < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else r / (r + 1)
    return factors


def pair_shares(keys: np.ndarray, counts: np.ndarray, factors: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Probability of the second word of each pair after the first, from the pair's discounted count."""
    return factors[np.where(counts <= DISCOUNTED, counts, 0)] * counts / divisors[keys >> 32]


def _map_arrays(rows: DataFrame, work, schema: str) -> DataFrame:
    """Columns that ``work`` makes of the columns of each batch, all of them arrays of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(m) for m in made], names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(run, schema)


def fit(docs: DataFrame, folder: str, text_col: str = "text") -> KatzModel:
    """Learn a model from whole texts; the count tables are written under ``folder``.

    Tokens are runs of anything but white space, with A-Z lower-cased, and an end
    token after each text. Null texts are empty; repeated rows count each time.
    """
    spark = docs.sparkSession
    _count(docs, text_col, lambda tokens: tokens).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = counts.where(F.col("n") >= WORD_SHARE * tokens).toPandas()
    words = common["key"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(words)
    words, word_counts = words[order], common["n"].to_numpy(np.int64)[order]

    vocabulary = spark.sparkContext.broadcast((words, word_counts))

    def common_pairs(stream: np.ndarray) -> np.ndarray:
        keys = pair_keys(vocabulary.value[0], stream)[2]
        return keys[keys >= 0]

    _count(docs, text_col, common_pairs).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    _count_rare_pairs(docs, text_col, counts, vocabulary).write.parquet(f"{folder}/rare-pairs")
    rare_pairs = spark.read.parquet(f"{folder}/rare-pairs")
    few = pairs.select("n").union(rare_pairs.select("n")).where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    factors = discounts({r["n"]: r["count"] for r in few})

    model = KatzModel(counts, pairs, rare_pairs, tokens, distinct, words, word_counts, factors, *[np.zeros(0)] * 4)
    tables = spark.sparkContext.broadcast((word_counts, model.unigram(word_counts)))

    def by_first_word(keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        divisors, unigram = tables.value
        first, at = np.unique(keys >> 32, return_inverse=True)
        shares = pair_shares(keys, seen, factors, divisors)
        return first, np.bincount(at, shares, len(first)), np.bincount(at, unigram[keys & SECOND], len(first))

    sums = _map_arrays(pairs.select("key", "n"), by_first_word, "first long, taken double, lower double").groupBy("first")
    sums = sums.agg(F.sum("taken").alias("taken"), F.sum("lower").alias("lower")).toPandas()
    taken, lower = np.zeros(len(words)), np.zeros(len(words))
    taken[sums["first"]], lower[sums["first"]] = sums["taken"], sums["lower"]
    sums = rare_pairs.groupBy(F.col("first").alias("key"), "common").agg(
        F.sum(model.kept(F.col("n"))).alias("kept"), F.sum(model.unigram(F.col("second_n"))).alias("lower")
    )
    sums.join(counts, "key").write.parquet(f"{folder}/first-words")
    sums = spark.read.parquet(f"{folder}/first-words")
    more = sums.where("common").select("key", "kept", "lower").toPandas()
    at = find(words, more["key"].to_numpy(np.int64).view(np.uint64))
    taken[at] += more["kept"].to_numpy() / word_counts[at]
    lower[at] += more["lower"].to_numpy()
    full = taken > 1 - 1e-9  # nothing left for other words: act as if the first word had been seen once more
    model.divisors = word_counts + full
    model.backoff = np.log10((1 - taken * word_counts / model.divisors) / (1 - lower))
    divisor = F.col("n") + (F.col("kept") > (1 - 1e-9) * F.col("n")).cast("int")
    model.rare_words = sums.where("not common").select("key", "n", divisor.alias("divisor"), "kept", "lower").select(
        "key", "n", "divisor", F.log10((1 - F.col("kept") / F.col("divisor")) / (1 - F.col("lower"))).alias("backoff")
    )
    held = pairs.where(F.col("n") >= PAIR_SHARE * tokens).toPandas().sort_values("key")
    model.frequent = held["key"].to_numpy(np.int64)
    model.frequent_scores = np.log10(pair_shares(model.frequent, held["n"].to_numpy(np.int64), factors, model.divisors))
    return model


def score(docs: DataFrame, model: KatzModel, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a fitted model.

    Returns for every row, repeated rows included: ``id_col``, ``n_tokens`` (with
    the end token), ``n_known`` (tokens seen in training), ``unigram_score`` and
    ``score`` (log10 probabilities of the text). A null or empty text is its end
    token alone. Other columns are left out. Interim sums go to ``folder``.
    """
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast(
        (model.words, np.log10(model.unigram(model.word_counts)), model.frequent, model.frequent_scores, model.backoff)
    )
    factors, divisors = model.factors, spark.sparkContext.broadcast(model.divisors)

    def gains(rows: np.ndarray, keys: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much more the pair of common words in each row scores than backing off does."""
        _, unigram, _, _, backoff = tables.value
        return rows, np.log10(pair_shares(keys, seen, factors, divisors.value)) - backoff[keys >> 32] - unigram[keys & SECOND]

    looked_up = ("rare", "pairs", "after_common", "after_rare")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, unigram, pairs, pair_scores, backoff = tables.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1).cast(pa.large_binary()).to_pylist()):
                stream, sizes = token_stream(texts)
                text = np.repeat(np.arange(len(texts)), sizes)
                number, before, keys = pair_keys(words, stream)
                common, held = number >= 0, find(pairs, keys)
                base = np.where(common, unigram[number], 0.0) if len(words) else np.zeros(len(stream))
                weight = np.where(before >= 0, backoff[before], 0.0) if len(words) else base
                full = np.where(held >= 0, pair_scores[held], base + weight) if len(pairs) else base + weight
                lists, rare = [], keys < 0
                for values, chosen in (
                    (stream.astype(np.int64), ~common),
                    (keys, (held < 0) & ~rare),
                    (keys, rare & (before >= 0)),
                    (keys, rare & (before < 0)),
                ):
                    offsets = np.concatenate(([0], np.cumsum(np.bincount(text[chosen], minlength=len(texts)))))
                    lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[chosen])))
                sums = [np.bincount(text, v, len(texts)) for v in (common, base, full)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(texts))),
                        batch.column(0).slice(done, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(sums[0].astype(np.int64)),
                        pa.array(sums[1]),
                        pa.array(sums[2]),
                        *lists,
                    ],
                    names=["row", "key", "tokens", "known", "base", "full", *looked_up],
                )
                done, row = done + len(texts), row + len(texts)

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    numbers = {"tokens": T.LongType(), "known": T.LongType(), "base": T.DoubleType(), "full": T.DoubleType()}
    kinds = numbers | dict.fromkeys(looked_up, T.ArrayType(T.LongType()))
    schema = T.StructType([T.StructField("row", T.LongType()), rows.schema["key"], *(T.StructField(k, t) for k, t in kinds.items())])
    rows.mapInArrow(run, schema).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")

    def log_unigram(count: Column) -> Column:
        return F.log10(model.unigram(F.coalesce(count, F.lit(0))))

    def add_up(name: str, found: DataFrame) -> DataFrame:
        """Sums for each text, written so that the shuffle files of one lookup are gone before the next one starts."""
        found.groupBy("row").agg(*(F.sum(c).alias(c) for c in found.columns if c != "row")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Each rare word of a text is also the one before another token, which backs off from it.
    rare = sums.select("row", F.explode("rare").alias("key")).join(model.rare_words, "key", "left")
    weight = F.coalesce("backoff", F.lit(0.0)).alias("gain")
    hits = F.col("n").isNotNull().cast("long").alias("hits")
    found = add_up("rare-word-sums", rare.select("row", hits, log_unigram(F.col("n")).alias("lower"), weight))
    others = model.pairs.where(F.col("n") < PAIR_SHARE * model.tokens)
    seen = sums.select("row", F.explode("pairs").alias("key")).join(others, "key").select("row", "key", "n")
    found = found.unionByName(add_up("pair-sums", _map_arrays(seen, gains, "row long, gain double")), allowMissingColumns=True)
    for name in ("after_common", "after_rare"):
        seen = sums.select("row", F.explode(name).alias("key")).join(model.rare_gains(name == "after_common"), "key")
        found = found.unionByName(add_up(f"{name}-sums", seen.select("row", "gain")), allowMissingColumns=True)
    found = found.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("hits", "lower", "gain")))
    more = lambda name: F.coalesce(name, F.lit(0))
    return sums.join(found, "row", "left").select(
        F.col("key").alias(id_col),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + more("hits")).alias("n_known"),
        (F.col("base") + more("lower")).alias("unigram_score"),
        (F.col("full") + more("lower") + more("gain")).alias("score"),
    )
