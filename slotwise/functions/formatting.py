"""Published text formats: Brazilian currency and URL encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brl(c: str | Column) -> Column:
    """'R$', a no-break space, then 1.234,50; a minus sign goes first; null stays null.

    The amount is rounded half-up to cents before formatting, because
    ``format_number`` alone rounds half to even.
    """
    amount = F.round(_col(c).cast("decimal(20,2)"), 2)
    digits = F.translate(F.format_number(F.abs(amount), 2), ",.", ".,")
    body = F.concat(F.lit("R$" + NO_BREAK_SPACE), digits)
    return F.when(amount.isNull(), F.lit(None).cast("string")).when(
        amount < 0, F.concat(F.lit("-"), body)
    ).otherwise(body)


def form_encode(c: str | Column) -> Column:
    """Form encoding of UTF-8: A-Z a-z 0-9 * - . _ stay, space is '+', the rest %XX."""
    return F.url_encode(_col(c))


def uri_component_encode(c: str | Column) -> Column:
    """URI-component encoding: A-Z a-z 0-9 - _ . ! ~ * ' ( ) stay, the rest %XX (UTF-8).

    Form encoding differs only on the space and on ! ~ ' ( ), so those are
    mapped back after it; a literal '+' was already encoded as %2B.
    """
    encoded = F.url_encode(_col(c))
    for form, plain in (("+", "%20"), ("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        encoded = F.replace(encoded, F.lit(form), F.lit(plain))
    return encoded
