"""Free-text cleaning as Column expressions.

Booking pages show user-supplied text after deleting angle brackets and
trimming white space; stored booking payloads additionally collapse inner
white-space runs to one space. White space follows the browser's definition,
which is wider than Spark's ``trim`` (spaces only) and Java's ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters of the browser's trim and \s: tab, line feed, U+000B,
# form feed, carriage return, space, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000 and U+FEFF (Java regex class syntax).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_ALL_WHITESPACE = rf"^{WHITESPACE_CLASS}*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (browser definition)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def clean(c: str | Column) -> Column:
    """Null becomes '', '<' and '>' are deleted, then the edges are trimmed."""
    return strip_whitespace(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[<>]", ""))


def collapse(c: str | Column) -> Column:
    """:func:`clean`, with every inner white-space run replaced by one space."""
    return F.regexp_replace(clean(c), f"{WHITESPACE_CLASS}+", " ")


def is_blank(c: str | Column) -> Column:
    """Null or the empty string; white space alone is not blank."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_blank_or_space(c: str | Column) -> Column:
    """Null, empty, or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(_ALL_WHITESPACE)


def non_blank_or(c: str | Column, fallback: Column) -> Column:
    """``c`` unless it is blank (null or ''), else ``fallback``."""
    c = _col(c)
    return F.when(is_blank(c), fallback).otherwise(c)
