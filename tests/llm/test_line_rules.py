"""Counts equal a plain computation; junk lines go and clean documents stay."""

from __future__ import annotations

import re
from collections import Counter

from corpus_rows import documents, odd_documents, prose

from slotwise.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain(spark):
    repeating = prose(3, 60)
    docs = odd_documents(spark).union(documents(spark, [(200, f"{repeating} {repeating}\n{repeating}\n{repeating}")]))
    for row in clean_lines(docs).collect():
        c = row.cleaned
        counts = plain_counts(row.text)
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == counts
        assert c.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_verdicts(spark):
    article = prose(5, 200)
    menu = "Home | News | Sport | Weather | Travel\n"
    rows = [(1, article), (2, menu + article + "\nAll rights reserved."), (3, menu * 9 + "One sentence stays here."), (4, None)]
    got = {r.doc_id: r.cleaned for r in clean_lines(documents(spark, rows)).collect()}
    assert (got[1].text, got[1].kept) == (article, True)
    assert (got[2].text, got[2].kept) == (article, True)
    assert (got[3].text, got[3].kept) == ("One sentence stays here.", False)
    assert (got[4].text, got[4].kept) == ("", False)


def test_mentioned_notice_stays(spark):
    article = prose(5, 200).replace("\n", " ") + " They read the privacy policy and the terms of service first."
    filler = (
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore"
        " magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip."
    )
    notice = "We use cookies. Read our privacy policy to learn more about them."
    got = clean_lines(documents(spark, [(1, f"{notice}\n{article}\n{filler}")])).first().cleaned
    assert (got.text, got.kept) == (article, True)


def test_other_columns_and_empty_table(spark):
    docs = documents(spark, []).withColumnRenamed("lang", "cleaned")
    result = clean_lines(docs)
    assert result.columns == docs.columns and result.count() == 0
