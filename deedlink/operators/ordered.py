"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned only by a group key sends every row of that group to one
task. These operators split each group by a bucket column that grows with
the ordering (for example the month of a date), do the ordered work within
(group, bucket), and carry values across bucket boundaries through a small
summary of one row per group and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlink.operators.lookup import checked_broadcast
from deedlink.session import ensure_checkpoint_dir
from deedlink.sinks.intermediate import stored


def previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                      value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same key.

    "Earlier" follows ``order`` (ascending, all non-null, unique within a key
    for a deterministic answer). ``bucket`` must be non-decreasing along
    ``order`` within a key. Rows whose ``value`` is null still receive the
    carried value, which makes this an as-of lookup when ``value`` is set only
    on the rows that supply it.
    """
    keys, order = list(keys), list(order)
    df = stored(df, "ordered-rows")  # read by both branches below
    within_w = (Window.partitionBy(*keys, bucket).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1))
    with_within = df.withColumn("_within", F.last(value, ignorenulls=True).over(within_w))

    ordering = F.struct(*order)
    summary = df.groupBy(*keys, bucket).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordering)).alias("_bucket_last"))
    carry_w = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, bucket,
                           F.last("_bucket_last", ignorenulls=True).over(carry_w).alias("_carry"))

    joined = with_within.join(carry, keys + [bucket], "left")
    return joined.withColumn(out, F.coalesce("_within", "_carry")).drop("_within", "_carry")


def lower_median_stats(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: ``n`` rows, ``mean`` and ``median`` of ``value`` (nulls skipped).

    The median is the smallest value ``p`` such that at least half of the
    group's values are at most ``p``. Values are first counted per (group,
    value), so the ordered pass runs over distinct values, not over rows.
    """
    groups = list(groups)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")))
    cum_w = (Window.partitionBy(*groups).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total_w = Window.partitionBy(*groups)
    ranked = (counts.withColumn("_cum", F.sum("_n").over(cum_w))
              .withColumn("_total", F.sum("_n").over(total_w)))
    return ranked.groupBy(*groups).agg(
        F.sum("_n").alias("n"),
        (F.sum(F.col(value).cast("double") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col(value))).alias("median"),
    )


def with_dense_ids(df: DataFrame, col: str, start: int = 0) -> DataFrame:
    """Append ``col``: ids ``start, start+1, ...`` with no gaps and no repeats.

    The frame is checkpointed to the shared checkpoint folder first, so the
    per-partition row counts and the ids are taken from identical partitions
    even when tasks are rerun after an executor loss. Only one small row per
    partition (its count) reaches the driver; ids are the partition's offset
    plus the row's position inside it. No single-partition window is used.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    stable = df.checkpoint(eager=True)
    positioned = stable.withColumns({
        "_pid": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = sorted((r["_pid"], r["count"]) for r in positioned.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset bigint")
    offset_df = checked_broadcast(offset_df, max_rows=1_000_000)
    with_offset = positioned.join(offset_df, "_pid", "inner")
    return with_offset.withColumn(col, F.col("_offset") + F.col("_pos")).drop("_pid", "_pos", "_offset")


def with_file_ids(table: DataFrame, col: str, start: int = 0) -> DataFrame:
    """Append ``col``: ids ``start, start+1, ...`` to a table as read from Parquet.

    A row's id is its position in its file plus the rows of the files before
    it, so nothing is written or shuffled. ``table`` must be unfiltered.
    """
    files = table.groupBy(F.col("_metadata.file_path").alias("_file")).count()
    offsets, running = [], start
    for file, rows in sorted((r["_file"], r["count"]) for r in files.collect()):
        offsets.append((file, running))
        running += rows
    offset_df = checked_broadcast(table.sparkSession.createDataFrame(offsets, "_file string, _offset bigint"),
                                  max_rows=1_000_000)
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(offset_df, "_file").withColumn(col, F.col("_offset") + F.col("_row")).drop(
        "_file", "_row", "_offset")


def id_bounds(df: DataFrame, col: str, min_name: str = "MIN_INDEX", max_name: str = "MAX_INDEX") -> DataFrame:
    """One row with the smallest and largest ``col``; both null on empty input."""
    return df.agg(F.min(col).alias(min_name), F.max(col).alias(max_name))
