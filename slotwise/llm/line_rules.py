"""Line-first cleaning of documents with built-in column functions only.

Every line is judged by itself: menus, boilerplate notices and lines without
sentence punctuation fall away. A document is then kept if most of its text is
still there and its own counts (words, repeated word windows) are sound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document is rejected when its removed lines hold more than this share of its text.
MAX_LOST_SHARE = 0.5
#: Notices that sites put around an article.
BOILERPLATE = (
    "(?i)(lorem ipsum|dolor sit amet|eiusmod tempor|magna aliqua|minim veniam|nostrud exercitation|irure dolor"
    "|nulla pariatur|non proident|deserunt mollit|all rights reserved|terms of (use|service)|privacy policy|cookie policy"
    "|(accept|use|uses) cookies|(enable|requires) javascript|licensed under|sign up for our|subscribe to our)"
)
#: A line with fewer words than this for each of its notices is one itself; a longer one only mentions them.
WORDS_PER_NOTICE = 15
#: Marks between the entries of a menu, standing alone.
SEPARATOR = "(?:^|[ \\t])[|»›•·>/]+(?=[ \\t]|$)"
#: Two or more marks in a row that prose does not repeat.
SHOUT = "[#*$%&!?]{2,}"
SENTENCE_MARK = "[.!?…:;。！？]"
#: A line without any sentence mark falls away when it has fewer words than this.
MIN_WORDS_WITHOUT_MARK = 6


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{BLANKS}+"), "")


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``size`` words found at least twice in the text."""
    count = F.size(words)

    def covered(positions: Column) -> Column:
        reach = F.transform(
            positions, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(positions, i + 1), p + size) - p)
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def in_order(windows: Column) -> Column:
        """Positions of the windows whose print another window shares; they are next to each other when sorted."""
        shared = F.filter(
            windows,
            lambda w, i: (F.get(windows, i + 1)["print"] == w["print"]).eqNullSafe(True)
            | ((i > 0) & (F.get(windows, i - 1)["print"] == w["print"])).eqNullSafe(True),
        )
        return F.array_sort(F.transform(shared, lambda w: w["at"]))

    def repeated(prints: Column) -> Column:
        placed = F.transform(prints, lambda p, i: F.struct(p.alias("print"), i.alias("at")))
        return F.when(F.size(F.array_distinct(prints)) == F.size(prints), 0).otherwise(
            bind(F.array_sort(placed), lambda windows: bind(in_order(windows), covered))
        )

    prints = F.transform(F.sequence(F.lit(1), count - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(count <= size, 0).otherwise(bind(prints, repeated))


def line_stays(line: Column) -> Column:
    """Whether one line passes the punctuation, navigation and boilerplate rules; blank lines pass."""
    count = F.size(words_of(line))
    marked = line.rlike(SENTENCE_MARK) | (count >= MIN_WORDS_WITHOUT_MARK)
    noisy = F.regexp_count(line, F.lit(SEPARATOR)) + F.regexp_count(line, F.lit(SHOUT))
    notices = F.regexp_count(line, F.lit(BOILERPLATE))
    return (count == 0) | (marked & (notices * WORDS_PER_NOTICE <= count) & (noisy * 5 <= count))


def clean_lines(
    docs: DataFrame, text_col: str = "text", result_col: str = "cleaned", max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Add a struct column with the cleaned text, the document's counts and the verdict.

    Fields: ``text`` (the lines that stay, in order), ``n_words``, ``word_chars``
    (code points inside words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too few
    words, or too many in repeated windows) and ``kept`` (false if
    ``base_failed``, or if lines with more than ``max_lost_share`` of the text's
    characters fell away). Counts describe the whole input text.

    A null text counts as empty and is not kept. Every row, repeated or with a
    null id, is judged by itself; other columns pass through, and an input
    column named ``result_col`` is replaced.
    """

    def judge(text: Column, words: Column, lines: Column) -> Column:
        full = F.filter(lines, lambda line: line.rlike("[^ \\t-\\r]"))
        left = F.array_join(F.filter(lines, line_stays), "\n")
        counts = F.struct(
            left.alias("text"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"{BLANKS}+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

        def verdict(c: Column) -> Column:
            failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
            enough = F.length(c["text"]) >= (1 - max_lost_share) * F.length(text)
            fields = ["text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
            return F.struct(
                *(c[f].alias(f) for f in fields), failed.alias("base_failed"), (~failed & enough).alias("kept")
            )

        return bind(counts, verdict)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    result = bind(text, lambda t: bind(words_of(t), lambda w: bind(F.split(t, "\n"), lambda ls: judge(t, w, ls))))
    return docs.withColumn(result_col, result)
