"""Physical plans of the core jobs: pushdown, pruning, no Python, no funnel."""

from __future__ import annotations

from deedlink.domain import SALE_COLUMNS
from deedlink.plans import linking, market, matching, staging
from deedlink.sinks.intermediate import stored, stored_by_key


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_enrichment_plan(spark, small_dir):
    df = linking.enrich_sales_job(spark, small_dir)
    text = formatted(df)
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text
    assert "EqualTo(COUNTY,GREATER LONDON)" in text
    assert "GreaterThanOrEqual(DATE_OF_TRANSFER,2010-01-01)" in text
    joins = [line for line in text.splitlines() if "Join" in line and line.strip().startswith(("+-", ":-", "*"))]
    # One join: sales to the area lookup.
    assert len(joins) == 1 and "LeftOuter" in joins[0]
    # The short allow-list reaches the certificate scan as an IN filter.
    assert "In(LOCAL_AUTHORITY," in formatted(staging.staged_certificates_from_tables(spark, small_dir))


def test_enrichment_join_is_split_at_a_hot_address(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    number = "CAST(IF(id % 10 = 0, id, 0) AS STRING)"
    fields = {"TRANSACTION_UNIQUE_IDENTIFIER": "uuid()", "PRICE": "'1'", "DATE_OF_TRANSFER": "'2020-01-01 00:00'",
              "POSTCODE": "'ZZ1 1AB'", "PAON": number}
    sales = stored(spark.range(0, 60_000, numPartitions=8).selectExpr(
        *[f"{fields.get(c, 'CAST(NULL AS STRING)')} AS {c}" for c in SALE_COLUMNS]), "skewed-sales")
    certificates = spark.range(0, 60_000, 10).selectExpr(
        "'d' AS dataset", "CAST(id AS STRING) AS ADDRESS", "'ZZ1 1AB' AS POSTCODE", "'50' AS TOTAL_FLOOR_AREA")
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        linked = linking.enrich_sales(sales, certificates)
        assert linked.filter("TOTAL_FLOOR_AREA = 50").count() == 60_000
        rows = linked.collect()
        assert len(rows) == 60_000
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_match_rate_reads_only_key_columns(spark, small_dir):
    text = formatted(matching.match_rate_job(spark, small_dir))
    sales_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "COUNTY" in line][0]
    for unused in ("PRICE", "LOCALITY", "TOWN_CITY", "PPD_CATEGORY_TYPE"):
        assert unused not in sales_schema


def test_ordered_jobs_split_hot_keys_by_month(spark, small_dir):
    text = formatted(market.repeat_sales_job(spark, small_dir))
    assert "_bucket" in text
    assert "SinglePartition" not in text
    text = formatted(matching.asof_certificate_area_job(spark, small_dir))
    assert "_bucket" in text and "SinglePartition" not in text


def test_lookup_stored_by_key_is_not_shuffled_again(spark, small_dir):
    lookup = stored_by_key(linking.lookup_from_tables(spark, small_dir), "lookup", linking.KEY)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = staging.staged_sales_from_tables(spark, small_dir)
        linked = linking.link_sales(sales, lookup)
        assert linked.count() == sales.count()
        text = linked._jdf.queryExecution().sparkPlan().toString()
        assert "Bucketed: true" in text
        assert formatted(linked).count("hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
