"""Streams over update lines arriving as several files, with stops between them."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deedlink.plans import feed, linking
from deedlink.streaming import updates as streaming
from helpers import assert_matches_sql


def split_updates(data_dir: str, source: str) -> list:
    """Write the update lines as one Parquet file per release month, returned
    as a list of (path, table) to add to ``source`` one by one."""
    table = pq.read_table(os.path.join(data_dir, "price_paid_updates.parquet"))
    months = sorted(set(table.column("release_month").to_pylist()))
    out = []
    for i, month in enumerate(months):
        part = table.filter(pc.equal(table.column("release_month"), month))
        out.append((os.path.join(source, f"updates-{i:02d}.parquet"), part))
    return out


def arrive(parts) -> None:
    for path, part in parts:
        pq.write_table(part, path)


def paths_under(root: str) -> streaming.StreamPaths:
    return streaming.StreamPaths(f"{root}/out", f"{root}/ckpt", f"{root}/quarantine")


def test_incremental_refresh_restarts_without_loss_or_duplicates(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    parts = split_updates(small_dir, source)
    paths = paths_under(os.path.join(scratch, "run"))
    lookup = linking.lookup_from_tables(spark, small_dir)
    half = len(parts) // 2
    arrive(parts[:half])
    streaming.incremental_refresh(spark, streaming.read_update_stream(spark, source, max_files_per_trigger=2),
                                  lookup, paths)
    arrive(parts[half:])
    streaming.incremental_refresh(spark, streaming.read_update_stream(spark, source, max_files_per_trigger=1),
                                  lookup, paths)
    streaming.incremental_refresh(spark, streaming.read_update_stream(spark, source), lookup, paths)
    target = spark.read.parquet(paths.output)
    ids = target.select("__index__").toPandas()["__index__"]
    assert ids.is_unique
    expected = linking.enriched_sql(linking.staged_sales_sql(feed.PARSED_UPDATES_SQL), linking.STAGED_CERTIFICATES_SQL)
    assert_matches_sql(target, expected, small_dir, drop=("__index__",))
    assert spark.read.parquet(paths.quarantine).count() == feed.quarantine_update_lines_job(spark, small_dir).count()


def test_current_sales_stream_equals_batch_after_restarts(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    parts = split_updates(small_dir, source)
    paths = paths_under(os.path.join(scratch, "run"))
    history = spark.read.parquet(os.path.join(small_dir, "price_paid.parquet"))
    for k in range(0, len(parts), 3):
        arrive(parts[k:k + 3])
        streaming.log_sale_changes(spark, streaming.read_update_stream(spark, source), paths)
    streaming.log_sale_changes(spark, streaming.read_update_stream(spark, source), paths)
    assert_matches_sql(streaming.read_current_sales(spark, history, paths), feed.CURRENT_SALES_SQL, small_dir)


def test_compacted_snapshot_plus_later_changes_equals_full_resolution(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    parts = split_updates(small_dir, source)
    paths = paths_under(os.path.join(scratch, "run"))
    history = spark.read.parquet(os.path.join(small_dir, "price_paid.parquet"))
    half = len(parts) // 2
    arrive(parts[:half])
    streaming.log_sale_changes(spark, streaming.read_update_stream(spark, source), paths)
    snapshot = os.path.join(scratch, "snapshot")
    streaming.compact_current_sales(spark, history, paths, snapshot)
    arrive(parts[half:])
    streaming.log_sale_changes(spark, streaming.read_update_stream(spark, source), paths)
    assert_matches_sql(streaming.read_compacted_sales(spark, snapshot, paths), feed.CURRENT_SALES_SQL, small_dir)


def test_match_rate_stream_counts_each_record_once(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    parts = split_updates(small_dir, source)
    paths = paths_under(os.path.join(scratch, "run"))
    lookup = linking.lookup_from_tables(spark, small_dir)
    for k in range(0, len(parts), 4):
        arrive(parts[k:k + 4])
        streaming.running_match_rate(spark, streaming.read_update_stream(spark, source, max_files_per_trigger=1),
                                     lookup, paths)
    streaming.running_match_rate(spark, streaming.read_update_stream(spark, source), lookup, paths)
    assert_matches_sql(streaming.read_match_rate(spark, paths), streaming.STREAM_MATCH_RATE_SQL, small_dir)
    assert streaming.read_match_rate(spark, paths).agg(F.sum("total")).first()[0] > 0


def test_id_offset_is_fixed_at_first_start(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    parts = split_updates(small_dir, source)
    paths = paths_under(os.path.join(scratch, "run"))
    lookup = linking.lookup_from_tables(spark, small_dir)
    arrive(parts[:3])
    streaming.incremental_refresh(spark, streaming.read_update_stream(spark, source), lookup, paths, id_base=1_000_000)
    arrive(parts[3:])
    # A restart asking for another offset keeps the one fixed at first start.
    streaming.incremental_refresh(spark, streaming.read_update_stream(spark, source), lookup, paths, id_base=5)
    ids = spark.read.parquet(paths.output).select("__index__", "TRANSACTION_UNIQUE_IDENTIFIER").toPandas()
    assert ids["__index__"].min() > 1_000_000 and ids["__index__"].is_unique
