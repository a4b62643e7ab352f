"""Brazilian phone masking as Column expressions.

The digits are split two, five and four: ``(dd) ddddd-dddd``. Digits past
the eleventh are dropped, which is why a ``+55`` prefix shifts the area code
into the number. A phone is usable when its mask has at least 14 characters,
that is, at least ten digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_MASK_LENGTH = 14


def phone_digits(c: str | Column) -> Column:
    """ASCII digits of the value in order; '' for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")


def mask_digits(digits: Column) -> Column:
    area = F.substring(digits, 1, 2)
    first = F.substring(digits, 3, 5)
    last = F.substring(digits, 8, 4)
    return (
        F.when(first == "", area)
        .otherwise(
            F.concat(
                F.lit("("), area, F.lit(") "), first,
                F.when(last != "", F.concat(F.lit("-"), last)).otherwise(F.lit("")),
            )
        )
    )


def mask_phone(c: str | Column) -> Column:
    """Display mask of a raw phone; '' when it has no digits."""
    return mask_digits(phone_digits(c))


def is_valid_mask(masked: Column) -> Column:
    return F.length(masked) >= VALID_MASK_LENGTH
