"""Compress vectors to one small code per part, with codebooks learned from all of them.

Vectors become integers and are cut into equal parts. Each part takes the
nearest entry of its position's codebook. To find it, the part's coarse grid
cell is hashed into a table that remembers which entries can be nearest to any
point of that cell: those whose least distance to the cell's box is not above
the greatest distance of some other entry. Only these are measured exactly.
All arithmetic is in whole numbers, so results do not depend on how the rows
are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Whole-number steps per unit of a component.
STEPS = 4096
#: A grid cell spans two to this power steps in every component.
CELL_BITS = 8
#: Cells that one part position remembers.
REMEMBERED_CELLS = 1 << 16
#: Spreads the coordinates of a cell over the table.
MIX = np.uint64(0x9E3779B97F4A7C15)


class NearestEntries:
    """Finds the nearest codebook entry of every part, remembering the candidates of each grid cell."""

    def __init__(self, codebooks: np.ndarray, cell_bits: int = CELL_BITS, slots: int = REMEMBERED_CELLS):
        """``codebooks``: whole numbers by part position, entry and component."""
        self.books, self.bits, self.slots = codebooks, cell_bits, slots
        positions, entries, width = codebooks.shape
        self.cells = np.zeros((positions * slots, width), np.int64)
        # No entry is a candidate yet, which marks an unused slot.
        self.candidates = np.zeros((positions * slots, entries), bool)
        self.factors = np.cumprod(np.full(width, MIX, np.uint64))

    def _remember(self, slots: np.ndarray, cells: np.ndarray) -> None:
        """Store for each cell the entries that are not dominated across its whole box."""
        books = self.books[slots // self.slots]
        low = (cells << self.bits)[:, None]
        below, above = books - low, low + (1 << self.bits) - 1 - books
        least = (np.maximum(np.maximum(-below, -above), 0) ** 2).sum(-1)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(-1)
        self.cells[slots], self.candidates[slots] = cells, least <= most.min(1, keepdims=True)

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance of each part of each vector; ties go to the lower number."""
        positions, entries, width = self.books.shape
        parts = vectors.reshape(-1, width)
        cells = parts >> self.bits
        spread = (cells.view(np.uint64) * self.factors).sum(1, dtype=np.uint64) * MIX >> np.uint64(40)
        position = np.tile(np.arange(positions), len(vectors))
        slots = (spread % np.uint64(self.slots)).astype(np.int64) + position * self.slots

        def is_new() -> np.ndarray:
            return (self.cells[slots] != cells).any(1) | ~self.candidates[slots].any(1)

        new = np.flatnonzero(is_new())
        if len(new):
            used, first = np.unique(slots[new], return_index=True)
            self._remember(used, cells[new[first]])
            new = np.flatnonzero(is_new())
        candidates = self.candidates[slots]
        candidates[new] = True  # another cell of this batch took the slot
        part, entry = np.nonzero(candidates)
        distance = ((parts[part] - self.books[position[part], entry]) ** 2).sum(1)
        starts = np.cumsum(candidates.sum(1))
        best = np.minimum.reduceat(distance * entries + entry, np.concatenate(([0], starts[:-1])))
        return (best % entries).reshape(-1, positions), (best // entries).reshape(-1, positions)


def write_steps(vectors: DataFrame, path: str, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Write all usable vectors in whole steps and read them back.

    Null and empty vectors and those with null or non-finite components are
    left out, and so are vectors of another length than most. The table has
    ``key``, ``label`` and ``steps`` (little-endian 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            finite = np.isfinite(values)
            usable = (lengths > 0) & (np.bincount(np.repeat(np.arange(len(lengths)), lengths)[~finite], minlength=len(lengths)) == 0)
            steps = np.floor(np.where(finite, values, 0) * STEPS)
            if len(steps) and np.abs(steps).max() >= 2**31:
                raise ValueError(f"vector components must lie within ±{2**31 // STEPS}")
            data, ends = steps.astype("<i4").tobytes(), 4 * np.cumsum(lengths)
            kept = np.flatnonzero(usable)
            whole = [data[ends[i] - 4 * lengths[i] : ends[i]] for i in kept.tolist()]
            columns = [batch.column(0).take(pa.array(kept)), batch.column(1).take(pa.array(kept))]
            columns += [pa.array(lengths[kept].astype(np.int32)), pa.array(whole, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "label", "length", "steps"])

    rows = vectors.select(F.col(id_col).alias("key"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    fields = [rows.schema["key"], rows.schema["label"], T.StructField("length", T.IntegerType()), T.StructField("steps", T.BinaryType())]
    rows.mapInArrow(run, T.StructType(fields)).write.parquet(path)
    table = vectors.sparkSession.read.parquet(path)
    usual = table.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    return table.where(F.col("length") == (usual["length"] if usual else 0)).select("key", "label", "steps")


def _as_vectors(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    positions, entries, width = codebooks.shape
    vectors = np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(-1, positions * width)
    span = 2 * max(np.abs(vectors).max(initial=0), np.abs(codebooks).max(initial=0)).item()
    if span**2 * width * entries >= 2**63:
        raise ValueError("vector components are too large for exact distances")
    return vectors


def first_codebooks(steps: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest keys, by part position, entry and component."""
    first = steps.orderBy(F.asc_nulls_last("key"), "steps").limit(entries).select("steps").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    vectors = np.array([np.frombuffer(row.steps, "<i4") for row in first], np.int64)
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
    return np.ascontiguousarray(vectors.reshape(len(first), parts, -1).swapaxes(0, 1))


def improve(steps: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry to the rounded-down mean of the parts nearest to it; unused ones stay.

    Each task adds up its own parts; only one sum per component reaches the driver.
    """
    positions, entries, width = codebooks.shape
    columns = width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, total = NearestEntries(codebooks), np.zeros(positions * entries * columns, np.int64)
        for batch in batches:
            vectors = _as_vectors(batch.column(0), codebooks)
            codes, _ = nearest.find(vectors)
            # A one after each part's components counts it.
            parts = np.ones((*codes.shape, columns), np.int64)
            parts[..., :-1] = vectors.reshape(-1, positions, width)
            place = (np.arange(positions) * entries + codes)[..., None] * columns + np.arange(columns)
            order = np.argsort(place, axis=None, kind="stable")
            place = place.ravel()[order]
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            if len(starts):
                total[place[starts]] += np.add.reduceat(parts.ravel()[order], starts)
        used = np.flatnonzero(total.reshape(-1, columns)[:, -1].repeat(columns))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "part_sum"])

    sums = steps.select("steps").mapInArrow(run, "place long, part_sum long").groupBy("place")
    total = dict(sums.agg(F.sum(F.col("part_sum").cast("decimal(38,0)"))).collect())
    moved = codebooks.reshape(-1, width).copy()
    for entry in range(len(moved)):
        count = int(total.get(entry * columns + width, 0))
        if count:
            moved[entry] = [int(total[entry * columns + i]) // count for i in range(width)]
    return moved.reshape(codebooks.shape)


def encode(steps: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``key``, ``label``, ``codes`` (one byte per part) and ``error`` (summed squared distance) of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestEntries(codebooks)
        for batch in batches:
            if batch.num_rows:
                codes, distances = nearest.find(_as_vectors(batch.column("steps"), codebooks))
                codes = [row.tobytes() for row in codes.astype(np.uint8)]
                columns = [batch.column("key"), batch.column("label"), pa.array(codes, pa.binary()), pa.array(distances.sum(1))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "label", "codes", "error"])

    fields = [steps.schema["key"], steps.schema["label"], T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())]
    return steps.mapInArrow(run, T.StructType(fields))


def compress(vectors: DataFrame, folder: str, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode every one of them.

    Returns the codes and the codebooks. The codes have ``id_col``, ``codes``
    (one byte per part, so at most 256 ``entries``), ``error`` and
    ``label_error``, the summed error of all vectors with the same label; null
    labels count as one. Interim tables are written under ``folder``, a new
    folder that all machines reach. Vectors that are null, empty, of an unusual
    length or hold null or non-finite components are left out; repeated rows
    count each. With fewer vectors than ``entries`` the codebooks are shorter,
    and without any the result is empty.
    """
    steps = write_steps(vectors, f"{folder}/steps", id_col, vector_col, label_col)
    codebooks = first_codebooks(steps, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improve(steps, codebooks)
    encode(steps, codebooks).write.parquet(f"{folder}/codes")
    coded = vectors.sparkSession.read.parquet(f"{folder}/codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("same")))
    return joined.select(F.col("key").alias(id_col), "codes", "error", "label_error"), codebooks
