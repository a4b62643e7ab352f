"""Hit words and items equal a search of every window in every text."""

from __future__ import annotations

import re

import pytest
from corpus_rows import documents, odd_documents, prose

from slotwise.llm.word_search import find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    result = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            size = min(10, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows] if w else []
            hit |= {j for i in at for j in range(i, i + size)}
            found |= {str(item)} if at and item is not None else set()
        result.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(result, key=str)


@pytest.mark.parametrize("items_per_block", [20_000, 3])
def test_equals_every_window(spark, items_per_block):
    source = [prose(s, 40) for s in range(50, 62)]
    items = list(enumerate(source)) + [(2, source[1]), (30, "Kalo mi"), (31, "kalo"), (32, "tu RE sa ne do vi po ka lo")]
    items += [(40, ""), (41, None), (None, prose(63, 30)), (42, "... !")]
    planted = [(300 + i, f"{prose(i, 50)} {' '.join(t.upper().split()[4 : 4 + 6 + i])} {prose(i + 9, 20)}") for i, t in enumerate(source)]
    near = [(400, source[0] + " " + source[0]), (401, source[3].replace(" ", " ... ")), (402, prose(63, 30))]
    docs = odd_documents(spark).union(documents(spark, planted + near))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_words(docs, benchmark, items_per_block=items_per_block).collect()
    want = plain([(r.doc_id, r.text) for r in docs.collect()], items)
    assert sorted(map(tuple, got), key=str) == want
    assert sum(w[2] for w in want) > 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_words(documents(spark, []), none).count() == 0
    row = find_benchmark_words(documents(spark, [(1, "Some words.")]), none).collect()
    assert [tuple(r) for r in row] == [(1, 2, 0, [])]
