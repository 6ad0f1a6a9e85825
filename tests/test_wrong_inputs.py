"""Values and records that must not be taken for good ones."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS
from deedlink.functions import price_number
from deedlink.plans import feed
from deedlink.plans.market import repeat_sales
from deedlink.sinks.files import read_csv_folder, write_csv_files, write_parquet_chunked
from deedlink.sources.fetch import fetch_files
from deedlink.sources.manifest import manifest_file_names
from deedlink.streaming import updates as streaming


SCHEMA = ", ".join(f"{c} string" for c in SALE_COLUMNS)


def sale(ident: str, price: str, date: str) -> tuple:
    return (ident, price, f"{date} 00:00", "ZZ1 1AB", "D", "N", "F", "1", None, "MILL ROAD", None, "LONDON", "D",
            "GREATER LONDON", "A", "A")


def test_prices_are_plain_numbers(spark):
    texts = ["250000", "1d", "0x1p3", "Infinity", "NaN", "", None, "1.5e5"]
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(price_number("p").alias("v")).collect()
    assert [r.v for r in rows] == [250000.0, None, None, None, None, None, None, 150000.0]


def test_a_previous_price_of_zero_has_no_ratio(spark):
    sales = spark.createDataFrame([sale("1", "0", "2020-01-01"), sale("2", "5", "2021-01-01")], SCHEMA)
    assert [(r.previous_price, r.ratio) for r in repeat_sales(sales).collect()] == [(0, None)]


def test_only_texts_are_names_in_a_manifest(spark):
    payloads = ['{"files": ["a", null, 5, {"x": 1}, "5"]}', '{"files": {"k.zip": {"size": 1}}}', '{"files": []}', "no"]
    df = spark.createDataFrame(list(enumerate(payloads)), "manifest_id long, payload string")
    assert sorted(tuple(r) for r in manifest_file_names(df).collect()) == [(0, "5"), (0, "a"), (1, "k.zip")]


def test_csv_keeps_nulls_and_empty_texts_apart(spark, scratch):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", " ")], "k string, v string")
    write_csv_files(df, f"{scratch}/csv", 1)
    assert sorted(tuple(r) for r in read_csv_folder(spark, f"{scratch}/csv", df.schema).collect()) == [
        ("a", ""), ("b", None), ("c", " ")]


def test_no_empty_file_is_staged(spark, scratch):
    df = spark.range(0, 400, numPartitions=4).filter("id >= 300")
    write_parquet_chunked(df, f"{scratch}/staged", 1_000)
    files = glob.glob(f"{scratch}/staged/part-*.parquet")
    assert files and all(spark.read.parquet(f).count() for f in files)


def test_malformed_lines_and_broken_records_are_set_aside(spark, medium_dir, scratch):
    parsed = feed.parse_update_lines_job(spark, medium_dir, f"{scratch}/lines")
    lines = spark.read.parquet(f"{medium_dir}/price_paid_updates.parquet")
    aside = spark.read.parquet(f"{scratch}/lines")
    assert aside.count() > 0 and aside.count() + parsed.count() == lines.count()
    broken = feed.validate_sales_job(spark, medium_dir, f"{scratch}/sales")
    rejected, loadable = (spark.read.parquet(f"{scratch}/sales/{x}") for x in ("rejected", "loadable"))
    assert rejected.count() == broken.select("TRANSACTION_UNIQUE_IDENTIFIER").distinct().count() > 0
    assert rejected.count() + loadable.count() == feed.dedupe_sales_rows_job(spark, medium_dir).count()


def test_fetched_files_stay_in_their_folder(spark, scratch):
    source = os.path.join(scratch, "a.txt")
    with open(source, "w") as f:
        f.write("content")
    urls = spark.createDataFrame([(f"file://{source}", n) for n in ("ok.txt", "../out.txt", "sub/b.txt")],
                                 "url string, name string")
    rows = {r.error is None: r for r in fetch_files(urls, f"file:{scratch}/in", fail=False).collect()}
    assert sorted(os.listdir(f"{scratch}/in")) == ["ok.txt", "sub"] and not os.path.exists(f"{scratch}/out.txt")
    assert rows[True].bytes == 7 and "not a file name" in rows[False].error
    unknown = fetch_files(urls.limit(1), "nowhere://host/shared", fail=False).select(F.col("error"))
    assert not os.path.exists("nowhere:") and isinstance(unknown, type(urls))


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), os.path.join(scratch, name))
    os.unlink(os.path.join(scratch, "price_paid_updates.parquet"))
    lines = spark.read.parquet(f"{small_dir}/price_paid_updates.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/price_paid_updates.parquet")
    for job in (streaming.incremental_refresh_job, streaming.stream_current_sales_job, streaming.stream_match_rate_job):
        one, folder = job(spark, small_dir), job(spark, scratch)
        assert one.count() == folder.count() > 0
        assert one.exceptAll(folder).count() == 0
