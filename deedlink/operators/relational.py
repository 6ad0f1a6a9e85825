"""Conforming tables to a list of columns, and samples that do not depend on partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_missing_columns(df: DataFrame, cols: Sequence[str], fill: str | None = None) -> DataFrame:
    """Add each of ``cols`` that ``df`` lacks, as text ``fill`` (null by default)."""
    present = set(df.columns)
    missing = {c: F.lit(fill).cast("string") for c in cols if c not in present}
    return df.withColumns(missing) if missing else df


def drawn_with_replacement(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A sample in which every row appears ``fraction`` times on average, by a Poisson distribution.

    The draws follow from a row's values and the seed, so the same rows give the
    same sample however they are divided into partitions. Equal rows are drawn
    independently.
    """
    chances, chance, total = [], math.exp(-fraction), 0.0
    while total < 1 - 1e-12:
        total += chance
        chances.append(total)
        chance *= fraction / len(chances)
        if chance < 1e-18 and len(chances) > fraction:
            break
    columns = [F.col(c) for c in rows.columns]
    copies = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    each = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    even = F.pmod(F.xxhash64(F.struct(*columns), "_copy", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    times = F.size(F.filter(F.array(*[F.lit(c) for c in chances]), lambda c: c <= even))
    return (each.withColumn("_times", times).filter("_times > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_time")).drop("_time"))
