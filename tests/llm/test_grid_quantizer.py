"""Codes, errors and codebooks equal those of a plain computation over every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from slotwise.llm.grid_quantizer import NearestEntries, compress

SCHEMA = "vec_id long, embedding array<float>, label int, codes int, key string"


def plain_codes(rows, parts, entries, rounds):
    """Whole-number k-means per part over rows of (id, vector, label), one part at a time."""
    kept = [(i, [math.floor(4096 * x) for x in v], l) for i, v, l in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            taken = [(nearest(cut(v, p), book)[1], cut(v, p)) for _, v, _ in kept]
            for e in range(len(book)):
                mine = [part for i, part in taken if i == e]
                if mine:
                    book[e] = [sum(c) // len(mine) for c in zip(*mine)]
    coded = []
    for i, v, label in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        coded.append((i, bytes(e for _, e in found), sum(d for d, _ in found), label))
    errors = {}
    for _, _, error, label in coded:
        errors[label] = errors.get(label, 0) + error
    return [(i, c, e, errors[l]) for i, c, e, l in coded], books


def vectors(count, width=16, seed=1):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    return [(i, [c + pick.gauss(0, 0.05) for c in pick.choice(centres)], pick.choice([1, 2, None])) for i in range(count)]


def rounded(rows):
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]


@pytest.mark.parametrize(("count", "rounds"), [(400, 3), (5, 2), (1, 6)])
def test_equals_plain_codes(spark, tmp_path, count, rounds):
    rows = vectors(count)
    rows += [rows[-1], (None, rows[0][1], 1)]
    rows += [(900, None, 1), (901, [None] * 16, 2), (902, [math.nan] + [0.0] * 15, 1), (903, [math.inf] * 16, None), (904, [], 1)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    got, books = compress(table, str(tmp_path), parts=4, entries=16, rounds=rounds)
    want, want_books = plain_codes(rounded(rows), 4, 16, rounds)
    assert books.tolist() == want_books
    assert got.columns == ["vec_id", "codes", "error", "label_error"]
    assert sorted(((r[0], bytes(r[1]), r[2], r[3]) for r in got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("slots", [1, 8, 1 << 12])
def test_remembered_cells_never_change_the_nearest_entry(slots):
    pick = np.random.default_rng(2)
    books = pick.integers(-900, 900, (3, 7, 5))
    books[:, 6] = books[:, 2]  # a tie
    nearest = NearestEntries(books, cell_bits=7, slots=slots)
    for _ in range(5):
        points = pick.integers(-1000, 1000, (200, 3, 5)) // 60 * 60
        distances = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        codes, least = nearest.find(points.reshape(200, -1))
        assert (codes == distances.argmin(-1)).all() and (least == distances.min(-1)).all()


def test_vectors_of_unusual_length_are_left_out(spark, tmp_path):
    rows = [(0, [0.5] * 4, 1), *((i, [i / 9] * 8, 1) for i in range(1, 5))]
    got, _ = compress(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), str(tmp_path))
    assert sorted(r.vec_id for r in got.collect()) == [1, 2, 3, 4]


def test_empty_table(spark, tmp_path):
    got, books = compress(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert got.count() == 0 and books.size == 0
