"""Byte-level BPE encoding and decoding with a segment tree over each word's pairs.

The leaves of a word's tree hold the ranks of its neighbouring pairs, every
inner node the lesser of its two children, with the position as tie-break. The
root is therefore the leftmost merge of the lowest rank. Doing it changes
three leaves, which are carried up to the root, until no pair can merge. Words
of similar length share one array of trees and advance together, one merge
each. The ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.piece_codec import PairTable, slices

#: Above every rank: nothing merges here.
NO_PAIR = np.int64(2**62)
#: Words of more bytes have a tree of their own.
SHORT_WORD = 256
#: Words that share one array of trees.
WORDS_AT_ONCE = 50_000
#: Words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 600_000
#: How byte-level models cut a text into words: English contractions, letters, digits, other marks, white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that byte-level models write as the character of the same number.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_letters() -> dict[str, int]:
    """The byte of each letter in a vocabulary: other bytes stand, in order, from character 256 on."""
    letters = {chr(byte): byte for byte in PRINTABLE}
    rest = (byte for byte in range(256) if chr(byte) not in letters)
    return letters | {chr(256 + place): byte for place, byte in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE file of the ``tokenizers`` library.

    Supports files that cut words by :data:`WORD` without a normaliser or a
    prefix space; any other file is refused with a ``ValueError``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, words, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(model.get(name) for name in options)
            or spec["normalizer"]
            or words.get("type") != "ByteLevel"
            or words.get("add_prefix_space")
            or not words.get("use_regex", True)
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError(f"{path}: only byte-level BPE files without normaliser, prefix space or dropout")
        letters, vocabulary = byte_letters(), model["vocab"]
        self.width = max([*vocabulary.values(), *(t["id"] for t in added)]) + 1
        self.surface = [b""] * self.width
        for token, i in vocabulary.items():
            known = all(c in letters for c in token)
            self.surface[i] = bytes(map(letters.__getitem__, token)) if known else token.encode()
        self.byte_symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_symbol[byte] = vocabulary[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.product = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = [vocabulary[a] * self.width + vocabulary[b] for a, b in merges]
        self.rank = {key: rank for rank, key in enumerate(keys)}
        self.pairs = PairTable({key: (rank, 0) for key, rank in self.rank.items()})
        self.specials = {}
        for token in added:
            self.surface[token["id"]] = token["content"].encode()
            self.specials[token["content"]] = np.uint32(token["id"]).tobytes()
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.word = regex.compile(WORD)
        self.known: dict[str, bytes] = dict(self.specials)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, :data:`NO_PAIR` where it does not merge or a symbol is missing."""
        found = self.pairs.find(np.where((left < 0) | (right < 0), -2, left * self.width + right))
        return np.where(found >= 0, self.pairs.ranks[found], NO_PAIR)

    def merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, a power of two; all trees merge once a round."""
        lengths = np.array([len(w) for w in words])
        row, column = np.repeat(np.arange(len(words)), lengths), np.arange(width + 2)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # Each row has an empty symbol on both sides, so every place has neighbours.
        symbols = np.full((len(words), width + 2), -1, np.int64)
        symbols[row, place + 1] = self.byte_symbol[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((len(words), 2 * width), NO_PAIR)
        ranks = self._ranks(symbols[:, 1:-1].ravel(), symbols[:, 2:].ravel()).reshape(-1, width)
        tree[:, width:] = np.where(ranks < NO_PAIR, ranks * width + column[:-2], NO_PAIR)
        node = width
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2
        after = np.tile(np.minimum(column + 1, width + 1), (len(words), 1)).ravel()
        before = np.tile(np.maximum(column - 1, 0), (len(words), 1)).ravel()
        symbols, tree, rows = symbols.ravel(), tree.ravel(), np.arange(len(words))
        while True:
            best = tree[rows * 2 * width + 1]
            rows, best = rows[best < NO_PAIR], best[best < NO_PAIR]
            if not len(rows):
                break
            cells, roots = rows * (width + 2), rows * 2 * width
            at = best % width + 1
            gone = after[cells + at]
            following, previous = after[cells + gone], before[cells + at]
            merged = self.product[best // width]
            symbols[cells + at], symbols[cells + gone] = merged, -1
            after[cells + at], before[cells + following] = following, at
            ranks = self._ranks(
                np.concatenate((symbols[cells + previous], merged)), np.concatenate((merged, symbols[cells + following]))
            )
            ranks = np.where(ranks < NO_PAIR, ranks * width + np.concatenate((previous, at)) - 1, NO_PAIR)
            # The first place has no pair before it; its own leaf then takes the second value.
            left = np.where(previous > 0, previous, at) - 1
            nodes = np.concatenate((left, gone - 1, at - 1)) + width
            roots = np.tile(roots, 3)
            tree[roots + nodes] = np.concatenate((ranks[: len(rows)], np.full(len(rows), NO_PAIR), ranks[len(rows) :]))
            while nodes[0] > 1:
                nodes >>= 1
                tree[roots + nodes] = np.minimum(tree[roots + 2 * nodes], tree[roots + 2 * nodes + 1])
        symbols = symbols.reshape(len(words), width + 2)
        flat = symbols[symbols >= 0].astype("<u4").tobytes()
        ends = 4 * np.cumsum((symbols >= 0).sum(1))
        return [flat[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word of any length, by a tree of its own."""
        symbols = self.byte_symbol[np.frombuffer(word, np.uint8)].tolist()
        size = len(symbols)
        width = 1 << (size - 1).bit_length()
        none = len(self.rank) * width
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def value(at: int) -> int:
            """Rank and place, as one number, of the pair that starts at a place."""
            following = after[at]
            if following >= size:
                return none
            rank = self.rank.get(symbols[at] * self.width + symbols[following])
            return none if rank is None else rank * width + at

        tree = [none] * width + [value(i) for i in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            symbols[at], symbols[gone] = int(self.product[rank]), -1
            tree[width + gone], tree[width + at] = none, value(at)
            changed = [gone, at]
            if before[at] >= 0:
                changed.append(before[at])
                tree[width + before[at]] = value(before[at])
            for leaf in changed:
                node = (width + leaf) >> 1
                while node:
                    left, right = tree[2 * node], tree[2 * node + 1]
                    least = left if left < right else right
                    if tree[node] == least:
                        break
                    tree[node] = least
                    node >>= 1
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, those of like length merged together."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if len(data) > SHORT_WORD:
                self.known[word] = self.merge_long(data)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((word, data))
        for width, group in by_width.items():
            for start in range(0, len(group), WORDS_AT_ONCE):
                some = group[start : start + WORDS_AT_ONCE]
                ids = self.merge_short([data for _, data in some], width)
                self.known.update(zip((word for word, _ in some), ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        units = []
        for text in texts:
            words: list[str] = []
            for number, part in enumerate(self.special.split(text) if self.special else [text]):
                words += [part] if number % 2 else self.word.findall(part)
            units.append(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.specials)
        self._learn(list(set().union(*units) - self.known.keys()))
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in units]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids; bytes that are no UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.surface.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts to byte-pair ids and decode the ids again.

    Returns ``id_col``, ``ids`` (little-endian unsigned 32-bit integers in one
    binary value) and ``decoded`` for every row, repeated rows included. Names
    of added tokens inside a text become those tokens, as in the library. A
    null or empty text has no ids and decodes to the empty string; a null id
    stays null; other columns are left out. Every row is encoded by itself, so
    an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(tokenizer_path)
        for batch in batches:
            texts, done = [t or "" for t in batch.column(1).to_pylist()], 0
            for part in slices(texts):
                ids = pairs.encode(part)
                columns = [
                    batch.column(0).slice(done, len(part)),
                    pa.array(ids, pa.binary()),
                    pa.array([pairs.decode(i) for i in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "ids", "decoded"])
                done += len(part)

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    fields = [rows.schema["key"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return rows.mapInArrow(run, T.StructType(fields)).withColumnRenamed("key", id_col)
