"""Lenient typing of text fields, safe under ANSI mode and without it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlink.functions.text import ColumnLike, _col

# A plain decimal number, optionally in exponent form, with edge white space.
# Anything else (including 'nan', 'Infinity' and Java suffixes such as '1d')
# is unreadable.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse_area(c: ColumnLike) -> Column:
    """Floor area text to whole square metres.

    Read as a decimal number (edge white space ignored, exponent form allowed),
    truncated toward zero; null when the text is null, empty, not a number or
    outside the int range. '79.6' gives 79, '-0.9' gives 0, '1e20' null.
    """
    c = _col(c)
    # Spark's text-to-double cast ignores edge white space itself.
    number = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    # A double-to-int cast truncates toward zero; the bounds keep the
    # truncated value inside the int range.
    in_range = (number > INT_MIN - 1) & (number < INT_MAX + 1)
    return F.when(in_range, number.try_cast("int"))


def parse_area_or_zero(c: ColumnLike) -> Column:
    """``parse_area`` with unreadable values as 0, as the area lookup counts them."""
    return F.coalesce(parse_area(c), F.lit(0))


def transfer_date(c: ColumnLike) -> Column:
    """Date of the first ten characters ('yyyy-MM-dd'); null when not a real date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def price_number(c: ColumnLike, price_type: str = "double") -> Column:
    """Price text as a floating-point number; null unless it is a plain decimal number.

    ``price_type='float'`` reproduces a 32-bit float price,
    where 16,777,217 becomes 16,777,216.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(price_type))


def whole_price(c: ColumnLike) -> Column:
    """Price made only of ASCII digits as a bigint; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def null_token(c: ColumnLike, token: str) -> Column:
    """Replace a missing value with a text token (pandas text staging writes 'nan')."""
    return F.coalesce(_col(c).cast("string"), F.lit(token))
