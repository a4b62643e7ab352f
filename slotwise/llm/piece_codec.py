"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

The distinct words of a batch are laid out as one flat array of symbols. Each
round looks up the rank of every neighbouring pair, finds the best pair of
every word with a segmented minimum (leftmost on ties), merges all of them at
once and compacts the array; words without a pair left drop out. The ids equal
those of the ``sentencepiece`` library for the same model file.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
NO_PAIR = np.int64(2**62)
#: Words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 600_000
#: Characters of text encoded at once.
SLICE_CHARS = 8_000_000


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("slotwise-mark-bytes", _one_mark_per_byte)


class PairTable:
    """Open-addressing table from integer keys to a rank and a symbol, looked up in whole arrays."""

    def __init__(self, entries: dict[int, tuple[int, int]]):
        bits = max(4, (4 * len(entries)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.zeros(1 << bits, np.int64)
        self.symbols = np.zeros(1 << bits, np.int32)
        keys = np.fromiter(entries, np.int64, len(entries))
        for slot, (key, (rank, symbol)) in zip(self._slots(keys).tolist(), entries.items(), strict=True):
            while self.keys[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.ranks[slot], self.symbols[slot] = key, rank, symbol

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where it is missing."""
        slots = self._slots(keys)
        there = self.keys[slots]
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        slots[there < 0] = -1
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there = self.keys[slots[open_]]
            slots[open_[there < 0]] = -1
            open_ = open_[(there != keys[open_]) & (there >= 0)]
        return slots


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model file.

    Supports models with the identity normaliser, a dummy prefix and byte
    fallback; any other model is refused with a ``ValueError``.
    """

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        model = model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        normalizer, trainer = model.normalizer_spec, model.trainer_spec
        types = {p.type for p in model.pieces}
        if (
            trainer.model_type != trainer.BPE
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.add_dummy_prefix
            or not normalizer.escape_whitespaces
            or trainer.treat_whitespace_as_suffix
            or not trainer.byte_fallback
            or types - {1, 2, 3, 6}
        ):
            raise ValueError(f"{model_path}: only BPE models with identity normalisation and byte fallback")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 1}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in model.pieces]
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        for i, p in enumerate(model.pieces):
            if p.type == 2:
                self.surface[i] = " ⁇ ".encode()
        self.spaced = {i for p, i in normal.items() if p.startswith(SPACE)}
        self._build_tables(normal, [p.score for p in model.pieces])
        # A run of spaces and what follows is a unit; line feeds stand alone unless a longer piece has one.
        alone = "" if any("\n" in p and len(p) > 1 for p in normal) else "\n"
        self.units = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|{alone}" * bool(alone))
        #: Ids of words as 32-bit integers in bytes, a third of what Python numbers take.
        self.known: dict[str, bytes] = {}

    def _build_tables(self, normal: dict[str, int], scores: list[float]) -> None:
        """Symbol of each character; rank and merged symbol of each pair; characters that meet in a piece."""
        ranks = dict(zip(normal, np.unique([-scores[i] for i in normal.values()], return_inverse=True)[1], strict=True))
        self.width = len(scores)
        self.char_symbol = np.full(0x110000, -1, np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = i
        merges = {}
        meeting = set()
        for piece, i in normal.items():
            for at in range(1, len(piece)):
                meeting.add(ord(piece[at - 1]) << 21 | ord(piece[at]))
                left, right = normal.get(piece[:at]), normal.get(piece[at:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = (int(ranks[piece]), i)
        self.pairs = PairTable(merges)
        self.meeting = PairTable(dict.fromkeys(meeting, (0, 0)))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slot of each pair in the merge table, -1 where the pair does not merge."""
        keys = left.astype(np.int64) * self.width + right
        keys[(left < 0) | (right < 0)] = -2
        return self.pairs.find(keys)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (a run of spaces and what follows), by merge rounds over all words."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        symbols = self.char_symbol[codes]
        final = np.where(symbols >= 0, symbols.astype(np.int64), -1 - codes)  # below 0: a character outside the model
        alive = np.ones(len(codes), bool)
        # No piece spans two characters that never meet in one, so words split there into shorter runs.
        joined = self.meeting.find(codes[:-1] << 21 | codes[1:]) >= 0
        joined[ends[:-1] - 1] = False
        position = np.arange(len(codes))
        run = np.concatenate(([0], np.cumsum(~joined)))
        found = np.full(len(codes), -1, np.int64)
        found[:-1][joined] = self._find(symbols[:-1][joined], symbols[1:][joined])
        while len(position):
            starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
            order = np.where(found >= 0, self.pairs.ranks[found] * len(position) + np.arange(len(position)), NO_PAIR)
            best = np.minimum.reduceat(order, starts)
            active = best < NO_PAIR
            if not active.any():
                break
            merged = best[active] % len(position)
            symbols[merged] = self.pairs.symbols[found[merged]]
            final[position[merged]] = symbols[merged]
            alive[position[merged + 1]] = False
            keep = np.repeat(active, np.diff(np.append(starts, len(position))))
            keep[merged + 1] = False
            moved = np.cumsum(keep) - 1
            merged = moved[merged]
            position, run, symbols, found = position[keep], run[keep], symbols[keep], found[keep]
            for left in (merged, merged[merged > 0] - 1):
                found[left] = -1
                left = left[left + 1 < len(run)]
                left = left[run[left] == run[left + 1]]
                found[left] = self._find(symbols[left], symbols[left + 1])
        tokens = final[alive]
        counts = np.cumsum(alive)[ends - 1]
        starts = np.append(0, counts[:-1])
        flat = tokens.astype(np.int32).tobytes()
        ids = [flat[i:j] for i, j in zip((4 * starts).tolist(), (4 * counts).tolist(), strict=True)]
        for i in np.unique(np.searchsorted(counts, np.flatnonzero(tokens < 0), side="right")).tolist():
            ids[i] = np.fromiter(self._with_bytes(tokens[starts[i] : counts[i]].tolist()), np.int32).tobytes()
        return ids

    def _with_bytes(self, word: list[int]) -> Iterator[int]:
        for i in word:
            if i >= 0:
                yield i
            else:
                yield from (self.byte_ids[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without begin or end ids."""
        units = [self.units.findall(f"{SPACE}{text}".replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(units)) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge_words(new), strict=True))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32).tolist() for words in units]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; the space that encoding puts in front is taken off."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "slotwise-mark-bytes")
        first = next((i for i in ids if self.surface[i]), None)
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; a longer text is alone in its list."""
    taken, size = [], 0
    for text in texts:
        if taken and size + len(text) > most:
            yield taken
            taken, size = [], 0
        taken.append(text)
        size += len(text)
    if taken:
        yield taken


def encode_and_decode(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts to piece ids and decode the ids again.

    Returns ``id_col``, ``ids`` (array of int) and ``decoded`` for every row,
    repeated rows included. A null or empty text has no ids and decodes to the
    empty string; a null id stays null; other columns are left out. Every row
    is encoded by itself, so an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            done = 0
            for part in slices(texts):
                ids = pieces.encode(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(part)),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array([pieces.decode(i) for i in ids], pa.string()),
                    ],
                    names=["key", "ids", "decoded"],
                )
                done += len(part)
        pieces.known.clear()  # the worker may live on and serve other steps

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", rows.schema["key"].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("key", id_col)
