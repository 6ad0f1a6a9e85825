"""Properties that must hold whatever the data: counts, equivalences, settings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedlink.functions import address_key, parse_area_or_zero
from deedlink.operators.lookup import join_back_on_max
from deedlink.plans import linking, matching, staging
from helpers import canonical


def test_enrichment_keeps_every_staged_sale(spark, medium_dir):
    staged = staging.staged_sales_from_tables(spark, medium_dir)
    assert linking.enrich_sales_job(spark, medium_dir).count() == staged.count()


def test_matched_plus_unmatched_is_total(spark, medium_dir):
    rate = matching.match_rate_job(spark, medium_dir).first()
    unmatched = matching.unmatched_sales_job(spark, medium_dir).count()
    assert rate["matched"] + unmatched == rate["total"]
    assert rate["rate"] == rate["matched"] / rate["total"]


def test_lookup_equals_join_back_then_distinct(spark, medium_dir):
    certs = staging.staged_certificates_from_tables(spark, medium_dir)
    keyed = certs.select(address_key("ADDRESS", "POSTCODE").alias("key"),
                         parse_area_or_zero("TOTAL_FLOOR_AREA").alias("TOTAL_FLOOR_AREA"))
    via_join = join_back_on_max(keyed, "key", "TOTAL_FLOOR_AREA").distinct()
    assert canonical(via_join.toPandas()) == canonical(linking.area_lookup(certs).toPandas())


def test_results_do_not_depend_on_ansi_mode_or_partitions(spark, small_dir):
    baseline = canonical(linking.enrich_sales_job(spark, small_dir).toPandas())
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert canonical(linking.enrich_sales_job(spark, small_dir).toPandas()) == baseline
        areas = canonical(linking.certificate_areas_job(spark, small_dir).toPandas())
        spark.conf.set("spark.sql.ansi.enabled", "true")
        assert canonical(linking.certificate_areas_job(spark, small_dir).toPandas()) == areas
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aB ,.-'\t\u00a0é1")), max_size=12),
                min_size=1, max_size=30))
def test_key_is_idempotent_and_never_null(spark, texts):
    rows = [(t if i % 5 else None,) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "t string").select(address_key("t").alias("k"))
    keys = [r["k"] for r in df.collect()]
    assert all(k is not None and " " not in k and "," not in k for k in keys)
    again = [r["k"] for r in spark.createDataFrame([(k,) for k in keys], "t string")
             .select(address_key("t").alias("k")).collect()]
    assert again == keys


def test_applying_the_same_updates_twice_changes_nothing(spark, small_dir):
    from deedlink.plans import feed
    history = spark.read.parquet(f"{small_dir}/price_paid.parquet")
    updates = feed.parsed_updates_from_tables(spark, small_dir)
    once = canonical(feed.current_sales(history, updates).toPandas())
    twice = canonical(feed.current_sales(history, updates.unionByName(updates)).toPandas())
    assert once == twice
