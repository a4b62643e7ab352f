"""Near copies are found, whatever their number, and other documents are left alone."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus_rows import documents, odd_documents, prose

from slotwise.llm import order_minhash
from slotwise.llm.components import connected_components
from slotwise.llm.order_minhash import alike, aligned, drop_near_duplicates, near_duplicates, shingles_of


def edited(text: str, seed: int, edits: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(999)}"
    return " ".join(words)


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_alignment_equals_table():
    pick = random.Random(5)
    for size in (0, 1, 7, 40, 150):
        a = [pick.randrange(9) for _ in range(size)]
        b = [x for x in a if pick.random() < 0.9] + [pick.randrange(9) for _ in range(size // 9)]
        assert aligned(a, b, len(a) + len(b)) == longest_common(a, b)


def plain_classes(rows):
    """Compare all pairs of texts and join those that are alike."""
    texts = sorted({t or "" for _, t in rows})
    shingles = shingles_of([t.encode() for t in texts])
    group = {t: t for t in texts}
    for i, a in enumerate(texts):
        for j in range(i):
            if len(shingles[i]) and len(shingles[j]):
                common = longest_common(shingles[i].tolist(), shingles[j].tolist())
                if common >= 0.8 * (len(shingles[i]) + len(shingles[j]) - common) - 1e-9 and group[a] != group[texts[j]]:
                    old, new = group[a], group[texts[j]]
                    group = {t: new if g == old else g for t, g in group.items()}
    least = {}
    for doc, text in rows:
        g = group[text or ""]
        least[g] = min((x for x in (least.get(g), doc) if x is not None), default=None)
    return sorted(((doc, least[group[text or ""]]) for doc, text in rows), key=str)


@pytest.fixture(scope="module")
def copies():
    rows = [(1000 + i, edited(prose(40, 120), i, i % 3)) for i in range(40)]
    rows += [(2000 + i, edited(prose(41 + i // 2, 90), i, i % 2)) for i in range(16)]
    return rows + [(3000 + i, prose(60 + i, 40) + " " + prose(99, 60)) for i in range(10)]


def test_equals_all_pairs(spark, copies):
    docs = odd_documents(spark).union(documents(spark, copies))
    got = near_duplicates(docs)
    assert got.columns == ["doc_id", "text_key", "class_id"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(((r.doc_id, r.class_id) for r in got.collect()), key=str) == plain_classes(rows)


def test_all_texts_of_a_sketch_meet(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "sketches_of", lambda shingles: np.zeros(1, np.uint64))
    rows = [(i, edited(prose(500 + i // 2, 75), i, i % 2)) for i in range(12)]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_copies_of_one_text_are_compared_with_it(spark, monkeypatch):
    compared, verify = [], order_minhash._verify
    monkeypatch.setattr(order_minhash, "_verify", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    base = prose(900, 200).split(" ")
    rows = [(0, " ".join(base))]
    for i in range(1, 40):  # each copy lacks other words, so it is like the whole text but like few other copies
        rows.append((i, " ".join(w for at, w in enumerate(base) if at not in {(7 * i + 41 * k) % 200 for k in range(4)})))
    assert {r.class_id for r in near_duplicates(documents(spark, rows)).collect()} == {0}
    assert sum(compared) < 4 * len(rows)


def test_alike_texts_share_a_rare_shingle():
    pick = random.Random(8)
    for seed in range(60):
        text = prose(700 + seed, pick.randrange(5, 200))
        a, b = shingles_of([text.encode(), edited(text, seed, pick.randrange(1, 5)).encode()])
        counts = np.random.default_rng(seed).integers(0, 4, 64)
        chosen = [order_minhash.rarest(order_minhash.labels(s), counts) for s in (a, b)]
        assert not alike(a, b) or len(np.intersect1d(*chosen))


def test_short_texts_with_a_word_more(spark):
    rows = []
    for size in range(8, 20):
        words = [f"w{size}x{i}" for i in range(size)]
        rows += [(10 * size, " ".join(words)), (10 * size + 1, " ".join([*words, "more"]))]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {doc: doc // 10 * 10 for doc, _ in rows}


def test_one_of_each_class_stays(spark, copies):
    rows = [*copies, copies[0], (copies[0][0], copies[0][1]), (None, "no id here at all"), (None, "no id here at all")]
    docs = documents(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    firsts = {c for d, c in plain_classes(rows) if d is not None}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(firsts)
    assert kept.where("doc_id is null").count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_classes_are_told_apart_without_ids(spark):
    rows = [(7, prose(80, 90)), (7, prose(81, 90)), (None, prose(82, 90)), (None, edited(prose(82, 90), 1, 1))]
    kept = [r.text for r in drop_near_duplicates(documents(spark, rows)).collect()]
    assert len(kept) == 3 and {rows[0][1], rows[1][1]} < set(kept)


def test_components_of_a_long_chain(spark, tmp_path):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = [*zip(order[:120], order[1:120]), *zip(order[120:], order[121:]), (500, 500)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path))
    assert {r.node: r.component for r in got.collect()} == {n: min(p) for p in (order[:120], order[120:]) for n in p}


def test_stars_need_no_round(spark, tmp_path):
    links = spark.createDataFrame([(n, n // 10 * 10) for n in range(40)], "a long, b long")
    got = connected_components(links, str(tmp_path))
    assert {r.node: r.component for r in got.collect()} == {n: n // 10 * 10 for n in range(40)}
    assert not list(tmp_path.iterdir())
