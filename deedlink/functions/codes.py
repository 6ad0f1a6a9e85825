"""Decoding of published single-letter codes into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlink.domain import DURATION_CODES, OLD_NEW_CODES, PROPERTY_TYPE_CODES
from deedlink.functions.text import ColumnLike, _col


def decode(c: ColumnLike, codes: Mapping[str, str]) -> Column:
    """Replace a code by its label; unknown codes and nulls pass through unchanged.

    Comparison is exact and case-sensitive. Built as a CASE expression so it
    stays in generated code.
    """
    c = _col(c)
    expr = None
    for code, label in codes.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return c if expr is None else expr.otherwise(c)


def decode_property_type(c: ColumnLike) -> Column:
    """D, S, T, F, O as Detached, Semi-Detached, Terraced, Flats/Maisonettes, Other."""
    return decode(c, PROPERTY_TYPE_CODES)


def decode_old_new(c: ColumnLike) -> Column:
    """Y, N as newly built, old."""
    return decode(c, OLD_NEW_CODES)


def decode_duration(c: ColumnLike) -> Column:
    """F, L as Freehold, Leasehold."""
    return decode(c, DURATION_CODES)
