"""Draws equal those of a plain computation over one feature at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from corpus_rows import documents, odd_documents, prose

from slotwise.llm.target_resampling import resample, run_checksums


def features(text, longest=2):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def plain_draw(docs, target, percent=25, min_words=20, buckets=10_000, longest=2):
    s = Counter(c % buckets for _, t in docs for c in features(t, longest)[1])
    t = Counter(c % buckets for text in target for c in features(text, longest)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for key, text in docs:
        n_words, found = features(text, longest)
        gains = [
            math.floor(1000 * math.log((t[c % buckets] + 1) * (s_all + buckets) / ((s[c % buckets] + 1) * (t_all + buckets))))
            for c in found
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    pool = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(pool[: percent * len(pool) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize(("percent", "buckets", "longest"), [(25, 10_000, 2), (100, 70_000, 3), (0, 7, 1)])
def test_equals_plain_draw(spark, tmp_path, percent, buckets, longest):
    docs = odd_documents(spark)
    target = documents(spark, [(1, prose(3, 200)), (2, None), (3, "")])
    got = resample(docs, target, str(tmp_path), percent=percent, buckets=buckets, longest=longest)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain_draw(rows, [prose(3, 200)], percent, buckets=buckets, longest=longest)
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_checksums_of_words_across_texts():
    counts, sums, owners = run_checksums([b"One two", b"", b"three, FOUR; five"], 3)
    assert counts.tolist() == [2, 0, 3]
    assert [o.tolist() for o in owners] == [[0, 0, 2, 2, 2], [0, 2, 2], [2]]
    assert sums[2].tolist() == [zlib.crc32(b"three four five")]
    assert sums[1].tolist() == [zlib.crc32(x) for x in (b"one two", b"three four", b"four five")]


def test_ranks_span_partitions(spark, tmp_path):
    rows = [(i, prose(i % 40, 25)) for i in range(400)]
    got = resample(documents(spark, rows), documents(spark, rows[:5]), str(tmp_path), percent=50)
    ranked = sorted((r for r in got.collect() if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 201))
    assert ranked == sorted(ranked, key=lambda r: (-r.score, r.doc_id))


def test_empty_tables(spark, tmp_path):
    nothing, some = documents(spark, []), documents(spark, [(1, prose(1, 30))])
    assert resample(nothing, some, str(tmp_path / "a")).count() == 0
    assert resample(some, nothing, str(tmp_path / "b"), percent=100).first()["rank"] == 1
