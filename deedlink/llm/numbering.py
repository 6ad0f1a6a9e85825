"""Gapless numbers within groups, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: Sequence[str], cell: Column, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group``, ordered by ``cell`` and then ``order``.

    ``cell`` splits a group into consecutive stretches of its order. Rows are
    numbered inside their stretch, and each stretch starts where the ones
    before it end, known from one count per stretch. So a group that holds a
    third of all rows is still spread over as many tasks as it has stretches.
    Rows that tie on every column of ``order`` get distinct numbers in any order.
    Groups and cells must not be null.
    """
    group = list(group)
    cells = df.withColumn("_cell", cell)
    counts = cells.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_cell").orderBy(*order)
    placed = cells.withColumn("_in", F.row_number().over(inside) - 1)
    return (placed.join(starts, [*group, "_cell"])
            .withColumn(out, F.col("_start") + F.col("_in"))
            .drop("_cell", "_start", "_in"))
