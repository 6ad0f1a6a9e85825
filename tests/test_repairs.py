"""Repairing a warehouse table, and records that a second run leaves alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from deedlink.domain import  SALE_COLUMNS
from deedlink.plans import feed, linking, register, staging, warehouse
from deedlink.sources.tables import read_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lookup_learns_new_certificates_only(spark, small_dir, scratch):
    certificates = staging.staged_certificates_from_tables(spark, small_dir).cache()
    datasets = sorted(r.dataset for r in certificates.select("dataset").distinct().collect())
    table = linking.area_lookup_table(f"{scratch}/lookup")
    for some in (datasets[::2], datasets[1::2], datasets[:1]):
        linking.update_area_lookup(table, certificates.filter(certificates.dataset.isin(some)), some)
    assert same_rows(linking.read_area_lookup(spark, table), linking.area_lookup(certificates))
    # A dataset delivered without rows takes its areas back.
    linking.update_area_lookup(table, certificates.limit(0), datasets[:1])
    rest = certificates.filter(certificates.dataset != datasets[0])
    assert same_rows(linking.read_area_lookup(spark, table), linking.area_lookup(rest))


def test_releases_added_one_by_one_or_again(spark, small_dir, scratch):
    table = register.sale_history_table(f"{scratch}/history")
    register.start_history(table, read_table(spark, small_dir, "price_paid"))
    lines = feed.parsed_updates_from_tables(spark, small_dir).cache()
    months = [r[0] for r in lines.select("release_month").distinct().orderBy("release_month").collect()]
    for month in [*months, months[0]]:
        register.add_releases(table, lines.filter(lines.release_month == month))
    assert same_rows(register.sale_versions(table.read(spark)), register.sale_version_history_job(spark, small_dir))


def test_records_without_an_id_are_split_by_their_rules(spark, scratch):
    # Invented records.
    good = ["{A}", "100", "2020-01-01 00:00", "ZZ1 1AB", "D", "N", "F", "1", None, "LANE", None, "TOWN", "D", "KENT", "A", "A"]
    rows = [good, [None, *good[1:]], [None, "abc", *good[2:]], ["{B}", "500\n", *good[2:]], ["{A}", *good[1:]]]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALE_COLUMNS))
    feed.split_by_rules(sales, f"{scratch}/split")
    found = {k: sorted(str(r.PRICE) for r in spark.read.parquet(f"{scratch}/split/{k}").collect()) for k in ("rejected", "loadable")}
    assert found == {"rejected": ["500\n", "abc"], "loadable": ["100", "100"]}
