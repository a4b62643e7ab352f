"""Scores equal a plain computation, distributions sum to one, and pairs help on held-out text."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, odd_documents, prose

from slotwise.llm import katz_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("shares", [(0.0, 0.0), (0.0, 1.0), (2e-3, 1e-3), (1.0, 1.0)])
def test_equals_plain(spark, tmp_path, monkeypatch, shares):
    monkeypatch.setattr(katz_model, "WORD_SHARE", shares[0])
    monkeypatch.setattr(katz_model, "PAIR_SHARE", shares[1])
    docs = odd_documents(spark)
    model = katz_model.fit(docs, str(tmp_path))
    scored = odd_documents(spark).union(documents(spark, [(900, "Unseen words and " + prose(77, 40))]))
    got = katz_model.score(scored, model, f"{tmp_path}/scores").collect()

    lists = [tokens(r.text) for r in docs.collect()]
    counts = Counter(t for ts in lists for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    pairs = Counter(p for ts in lists for p in zip([None, *ts], ts))
    factors = katz_model.discounts(Counter(pairs.values()))
    base = lambda w: (counts[w] + 0.1) / (total + 0.1 * (distinct + 1))
    share = {p: (factors[n] if n <= 5 else 1) * n / counts[p[0]] for p, n in pairs.items()}
    taken = Counter()
    for (h, _), s in share.items():
        taken[h] += s
    share = {(h, w): s * counts[h] / (counts[h] + 1) if taken[h] > 1 - 1e-9 else s for (h, w), s in share.items()}
    left, lower = {h: 1.0 for h in counts}, {h: 1.0 for h in counts}
    for (h, w), s in share.items():
        left[h] -= s
        lower[h] -= base(w)
    prob = lambda h, w: share.get((h, w)) or (left[h] / lower[h] if h in counts else 1) * base(w)
    want = []
    for row in scored.collect():
        ts = tokens(row.text)
        want.append((
            str(row.doc_id), len(ts), sum(t in counts for t in ts), sum(math.log10(base(t)) for t in ts),
            sum(math.log10(prob(h, w)) for h, w in zip([None, *ts], ts)),
        ))
    got = sorted((str(r.doc_id), *r[1:]) for r in got)
    for g, w in zip(got, sorted(want), strict=True):
        assert g[:3] == w[:3] and g[3:] == pytest.approx(w[3:])
    unknown = 0.1 / (total + 0.1 * (distinct + 1))
    for history in [None, *list(counts)[:20]]:
        assert sum(prob(history, w) for w in counts) + (left[history] / lower[history]) * unknown == pytest.approx(1)


def test_pairs_help_on_held_out_text(spark, tmp_path):
    story = [" ".join(prose(1, 300).split()[i : i + 30]) for i in range(0, 240, 8)]
    model = katz_model.fit(documents(spark, list(enumerate(story))), str(tmp_path))
    held_out = documents(spark, [(1, " ".join(prose(1, 300).split()[100:140]))])
    row = katz_model.score(held_out, model, f"{tmp_path}/scores").first()
    assert row.score > row.unigram_score + 5


def test_empty_tables(spark, tmp_path):
    model = katz_model.fit(documents(spark, []), str(tmp_path))
    row = katz_model.score(documents(spark, [(1, None)]), model, f"{tmp_path}/a").first()
    assert (row.n_tokens, row.n_known) == (1, 0) and np.isfinite(row.score)
    assert katz_model.score(documents(spark, []), model, f"{tmp_path}/b").count() == 0


def test_lookups_end_one_by_one(spark, tmp_path):
    model = katz_model.fit(odd_documents(spark), str(tmp_path))
    scored = katz_model.score(odd_documents(spark), model, f"{tmp_path}/scores")
    assert all("/scores/" in f and "sums/" in f for f in scored.inputFiles())  # no table of words or pairs is joined late
