"""Joins against lookups: allow-lists, enrichment, anti joins and group maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unchanged, so the join falls back to a shuffle (which adaptive execution
    may still turn into a broadcast from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Largest allow-list pushed into the scan as an IN filter.
MAX_IN_VALUES = 1_000


def semi_allowlist(df: DataFrame, allowed: DataFrame, col: str, allowed_col: str,
                   max_in_values: int = MAX_IN_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a value of ``allowed_col``; null never matches.

    A short allow-list (checked by reading at most ``max_in_values + 1``
    values) becomes an IN filter that reaches the Parquet scan, where row
    group statistics can skip data; a longer one is a semi join against a
    size-checked broadcast.
    """
    keys = allowed.select(F.col(allowed_col).alias("_allowed")).distinct()
    values = [r["_allowed"] for r in keys.limit(max_in_values + 1).collect()]
    if len(values) <= max_in_values:
        return df.filter(F.col(col).isin([v for v in values if v is not None]))
    keys = checked_broadcast(keys)
    return df.join(keys, df[col] == keys["_allowed"], "left_semi")


def flag_membership(df: DataFrame, allowed: DataFrame, col: str, allowed_col: str,
                    flag: str, max_in_values: int = MAX_IN_VALUES) -> DataFrame:
    """Add boolean ``flag``: whether ``col`` is a value of ``allowed_col`` (false for null).

    A short list (checked as in ``semi_allowlist``) becomes an IN expression;
    a longer one a left join against a size-checked broadcast.
    """
    keys = allowed.select(F.col(allowed_col).alias("_allowed")).distinct()
    values = [r["_allowed"] for r in keys.limit(max_in_values + 1).collect()]
    if len(values) <= max_in_values:
        listed = F.col(col).isin([v for v in values if v is not None])
        return df.withColumn(flag, F.coalesce(listed, F.lit(False)))
    keys = checked_broadcast(keys.withColumn("_in", F.lit(True)))
    joined = df.join(keys, df[col] == keys["_allowed"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_in"), F.lit(False))).drop("_allowed", "_in")


def max_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with the largest ``value`` (numeric order); partial
    aggregation collapses repeats before the shuffle."""
    return df.groupBy(key).agg(F.max(value).alias(value))


def join_back_on_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows that reach their key's maximum ``value``, ties kept.

    The maxima come from a partial aggregation and are joined back on key and
    value, so no task has to hold all rows of a key at once.
    """
    maxima = df.groupBy(key).agg(F.max(value).alias(value))
    return df.join(maxima, [key, value], "left_semi")


def anti_unmatched(left: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no lookup row on ``on``."""
    keys = lookup.select(*([on] if isinstance(on, str) else on))
    return left.join(keys, on, "left_anti")
