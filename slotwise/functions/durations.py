"""Duration labels such as '60 min' or '1.5 h' read as a number of minutes.

Only the text before the first space counts and units are ignored. The
number must be a plain decimal; anything else, hex and exponents included,
reads as 0. ``try_cast`` alone would accept forms like '1d', so the text is
matched against a decimal pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"


def label_minutes(c: str | Column) -> Column:
    """Minutes of a duration label as a double; 0 when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring_index(c, " ", 1)
    return F.coalesce(
        F.when(head.rlike(PLAIN_DECIMAL), head.try_cast("double")),
        F.lit(0.0),
    )


def minutes_text(m: Column) -> Column:
    """Shortest plain decimal text of a minute count: 45 -> '45', 1.5 -> '1.5', never with an exponent."""
    # A fraction under one needs many places, a large number many digits before the point.
    places = F.when(F.abs(m) < 1, m.cast("decimal(38,37)").cast("string")).otherwise(m.cast("decimal(38,17)").cast("string"))
    return F.when(m == F.floor(m), F.floor(m).cast("bigint").cast("string")).otherwise(F.rtrim(places, F.lit("0")))
