"""Skew handling for equi-joins whose keys can be very uneven.

One postcode can hold a large share of all sales (a block of flats) and many
certificates besides, so a plain shuffle join on postcode would give one task
all their pairs. The rows of such keys are spread over as many parts as their
pairs fill tasks, and the other side's rows are copied once per part. Other
keys are neither split nor copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlink.operators.lookup import checked_broadcast
from deedlink.sinks.intermediate import stored

# The pairs that one task should get.
PAIRS_PER_TASK = 4_000_000


def hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str], pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Keys with more pairs than one task should get, and the ``_parts`` to split them into.

    Null keys are never hot (they never join).
    """
    on = list(on)
    lefts = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_left"))
    rights = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_right"))
    parts = F.ceil(F.col("_left").cast("double") * F.col("_right") / pairs_per_task).cast("long")
    return lefts.join(rights, on).select(*on, F.least(parts, F.col("_left")).alias("_parts")).filter("_parts > 1")


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Equi-join of ``left`` and ``right`` on ``on`` with the rows of hot keys of ``left`` split.

    ``how`` is 'inner' or 'left'. A left row gets its part from a hash of its own
    values, so a rerun task assigns the same part. Both sides are read twice, so
    they should be stored tables.
    """
    on = list(on)
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left' joins")
    hot = checked_broadcast(stored(hot_keys(left, right, on, pairs_per_task), "hot-keys"))

    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    left_parts = left.join(hot, on, "left").withColumn(
        "_part", F.coalesce(F.pmod(row_hash, F.col("_parts")), F.lit(0))).drop("_parts")
    all_parts = F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)
    right_parts = right.join(hot, on, "left").withColumn("_part", F.explode(all_parts)).drop("_parts")
    return left_parts.join(right_parts, on + ["_part"], how).drop("_part")
