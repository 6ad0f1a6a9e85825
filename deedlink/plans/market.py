"""Market figures from the sales: price trends, price per area, repeat sales,
volumes, and fast approximate counts and quantiles.

Exact medians are computed over (group, price) counts rather than over rows,
and repeat-sale pairing is split by month, so neither needs one task to hold
a whole district or address. Repeated deliveries of a sale are copies of one
record, so repeats are removed over the few columns a job uses (the
transaction id among them) rather than over whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS, SALE_ID
from deedlink.functions import address_key, transfer_date, whole_price
from deedlink.domain import SALE_KEY_PARTS
from deedlink.operators.ordered import lower_median_stats, previous_in_group
from deedlink.plans.linking import enrich_sales
from deedlink.plans.staging import staged_certificates_from_tables, staged_sales_from_tables
from deedlink.sources.tables import read_table
from deedlink.plans.linking import ENRICHED_SALES_SQL, sql_address_key

import deedlink.plans.market as _this

# The per-district solve runs on executors without needing this package there.
cloudpickle.register_pickle_by_value(_this)

# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def enriched_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales of a data folder, repeated deliveries included."""
    return enrich_sales(staged_sales_from_tables(spark, data_dir),
                        staged_certificates_from_tables(spark, data_dir))


def price_trends(enriched: DataFrame) -> DataFrame:
    """Monthly count, mean and lower median price per district and property type,
    one sale per transaction id.

    Rows of one id are copies, so removing repeats over the few columns used
    (id included) equals removing repeated rows, with a much narrower shuffle.
    """
    rows = enriched.filter(F.col("DATE_OF_TRANSFER").isNotNull() & F.col("PRICE").isNotNull()).select(
        SALE_ID, F.trunc("DATE_OF_TRANSFER", "month").alias("month"), "PARTIAL_POSTCODE", "PROPERTY_TYPE",
        "PRICE").distinct()
    stats = lower_median_stats(rows, ["month", "PARTIAL_POSTCODE", "PROPERTY_TYPE"], "PRICE")
    return stats.select("month", "PARTIAL_POSTCODE", "PROPERTY_TYPE",
                        F.col("n").alias("sales"), F.col("mean").alias("mean_price"),
                        F.col("median").cast("double").alias("median_price"))


def price_per_area(enriched: DataFrame) -> DataFrame:
    """Mean price per square metre by district and year, one sale per
    transaction id, known areas only (0 means unknown or unmatched)."""
    rows = enriched.filter((F.col("TOTAL_FLOOR_AREA") > 0) & F.col("PRICE").isNotNull()
                           & F.col("DATE_OF_TRANSFER").isNotNull()).select(
        SALE_ID, "PARTIAL_POSTCODE", "DATE_OF_TRANSFER", "PRICE", "TOTAL_FLOOR_AREA").distinct()
    return rows.groupBy("PARTIAL_POSTCODE", F.year("DATE_OF_TRANSFER").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(F.col("PRICE") / F.col("TOTAL_FLOOR_AREA")).alias("mean_price_per_sqm"),
        F.sum(F.col("TOTAL_FLOOR_AREA").cast("bigint")).alias("total_area"))


def repeat_sales(sales: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each sale paired with the previous sale of the same address key.

    Sales are ordered by date, then id, within a key. The pairing runs per
    (key, month) with a carry from earlier months, so an address sold very
    often still spreads over many tasks. Columns named in ``carry`` come
    from the later sale and follow at the end.
    """
    rows = sales.select(SALE_ID, *SALE_KEY_PARTS, "DATE_OF_TRANSFER", "PRICE", *carry).distinct().select(
        address_key(*SALE_KEY_PARTS).alias("key"), SALE_ID,
        transfer_date("DATE_OF_TRANSFER").alias("sale_date"),
        whole_price("PRICE").alias("price"), *carry)
    rows = rows.filter(F.col("sale_date").isNotNull() & F.col("price").isNotNull())
    rows = rows.withColumns({
        "_bucket": F.trunc("sale_date", "month"),
        "_sale": F.struct(F.col(SALE_ID).alias("id"), F.col("sale_date").alias("date"),
                          F.col("price").alias("price")),
    })
    paired = previous_in_group(rows, ["key"], ["sale_date", SALE_ID], "_bucket", "_sale", "_prev")
    return paired.filter(F.col("_prev").isNotNull()).select(
        "key", SALE_ID,
        F.col("_prev.id").alias("previous_id"),
        F.col("_prev.date").alias("previous_date"),
        "sale_date",
        F.col("_prev.price").alias("previous_price"),
        "price",
        F.date_diff("sale_date", F.col("_prev.date")).alias("days_held"),
        F.try_divide("price", F.col("_prev.price")).alias("ratio"),
        *carry)


def _solve_index(stats: pd.DataFrame) -> pd.DataFrame:
    """Least-squares year effects of one district from its normal equations.

    ``stats`` holds the summed entries of X'X (kind 'a', row i, column j) and
    X'y (kind 'b', row i) over that district's pairs; the earliest year is
    the base (index 100).
    """
    district = stats["DISTRICT"].iloc[0]
    years = sorted(set(stats["i"]) | set(stats.loc[stats["kind"] == "a", "j"]))
    pos = {y: k for k, y in enumerate(years)}
    a = np.zeros((len(years), len(years)))
    b = np.zeros(len(years))
    for kind, i, j, v in zip(stats["kind"], stats["i"], stats["j"], stats["v"]):
        if kind == "a":
            a[pos[i], pos[j]] += v
        else:
            b[pos[i]] += v
    beta = np.zeros(len(years))
    if len(years) > 1:
        beta[1:] = np.linalg.lstsq(a[1:, 1:], b[1:], rcond=None)[0]
    pairs = stats[(stats["kind"] == "a") & (stats["i"] == stats["j"])].groupby("i")["v"].sum()
    return pd.DataFrame({
        "DISTRICT": district,
        "year": years,
        "index": 100.0 * np.exp(beta),
        "pairs": [int(round(pairs.get(y, 0))) for y in years],
    })


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Annual repeat-sales price index per district (earliest year = 100).

    Each pair of sales of one address in different years says log(price
    ratio) = effect(later year) - effect(earlier year). The normal equations
    of that least-squares problem are sums over pairs, so Spark aggregates
    them per district (at most years x years numbers each); only those small
    sums reach the per-district solve.
    """
    usable = pairs.filter((F.col("previous_price") > 0) & (F.col("price") > 0)).select(
        "DISTRICT", F.year("previous_date").alias("t0"), F.year("sale_date").alias("t1"),
        F.log(F.col("price") / F.col("previous_price")).alias("y")).filter(F.col("t0") != F.col("t1"))
    def entry(kind, i, j, v):
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.cast("int").alias("j"),
                        v.cast("double").alias("v"))

    t0, t1, y, none = F.col("t0"), F.col("t1"), F.col("y"), F.lit(None)
    entries = F.array(
        entry("a", t0, t0, F.lit(1.0)), entry("a", t1, t1, F.lit(1.0)),
        entry("a", t0, t1, F.lit(-1.0)), entry("a", t1, t0, F.lit(-1.0)),
        entry("b", t1, none, y), entry("b", t0, none, -y),
    )
    exploded = usable.select("DISTRICT", F.explode(entries).alias("e")).select("DISTRICT", "e.*")
    sums = exploded.groupBy("DISTRICT", "kind", "i", "j").agg(F.sum("v").alias("v"))
    return sums.groupBy("DISTRICT").applyInPandas(
        _solve_index, "DISTRICT string, year int, index double, pairs bigint")


def sales_volume(sales: DataFrame) -> DataFrame:
    """Sales and total price per month of transfer and county, whole history."""
    rows = sales.select(SALE_ID, "DATE_OF_TRANSFER", "COUNTY", "PRICE").distinct().select(
        F.trunc(transfer_date("DATE_OF_TRANSFER"), "month").alias("month"),
        "COUNTY", whole_price("PRICE").alias("_price"))
    return rows.filter(F.col("month").isNotNull()).groupBy("month", "COUNTY").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("_price").alias("total_price"))


def approx_distinct_keys(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct address keys per district (HyperLogLog++ sketch,
    merged across partitions)."""
    return sales.groupBy("DISTRICT").agg(
        F.approx_count_distinct(address_key(*SALE_KEY_PARTS), rsd).alias("keys_estimate"))


def approx_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and sketched 10th, 50th and 90th price percentiles per district;
    each estimate is a price that occurs in the district."""
    rows = sales.select(SALE_ID, "DISTRICT", "PRICE").distinct().select(
        "DISTRICT", whole_price("PRICE").alias("_price"))
    rows = rows.filter(F.col("_price").isNotNull())
    q = F.percentile_approx("_price", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("DISTRICT").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q")).select(
        "DISTRICT", "sales", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"))


# --- jobs over a data folder -------------------------------------------------

def price_trends_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean and median price per district and property type."""
    return price_trends(enriched_from_tables(spark, data_dir))


def price_per_area_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre per district and year, known areas only."""
    return price_per_area(enriched_from_tables(spark, data_dir))


def repeat_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale of an address paired with its previous sale."""
    return repeat_sales(read_table(spark, data_dir, "price_paid"))


def repeat_sales_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual repeat-sales price index per district."""
    pairs = repeat_sales(read_table(spark, data_dir, "price_paid"), carry=["DISTRICT"])
    return repeat_sales_index(pairs)


def sales_volume_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and total price per month of transfer and county."""
    return sales_volume(read_table(spark, data_dir, "price_paid"))


def approx_distinct_address_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sold addresses per district."""
    return approx_distinct_keys(read_table(spark, data_dir, "price_paid"))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched 10th, 50th and 90th price percentiles per district."""
    return approx_price_quantiles(read_table(spark, data_dir, "price_paid"))


def preview_sales_job(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """First ``n`` distinct raw sales by transaction id (binary order).

    Rows of one id are copies, so the first ``n`` ids come from a top-k over
    the distinct ids alone (a one-column shuffle); their rows are then picked
    with a broadcast semi join of at most ``n`` keys and deduplicated.
    """
    sales = read_table(spark, data_dir, "price_paid").select(*SALE_COLUMNS)
    first_ids = sales.select(SALE_ID).distinct().orderBy(SALE_ID).limit(n)
    picked = sales.join(F.broadcast(first_ids), SALE_ID, "left_semi").distinct()
    return picked.orderBy(SALE_ID)


# --- expected results as DuckDB SQL, for the tests -------------------------


_DATE = "CAST(try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE)"

PRICE_TRENDS_BY_DISTRICT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_SALES_SQL})
           WHERE DATE_OF_TRANSFER IS NOT NULL AND PRICE IS NOT NULL),
g AS (SELECT date_trunc('month', DATE_OF_TRANSFER) AS month, PARTIAL_POSTCODE, PROPERTY_TYPE, PRICE FROM e)
SELECT CAST(month AS DATE) AS month, PARTIAL_POSTCODE, PROPERTY_TYPE, count(*) AS sales,
       avg(PRICE) AS mean_price, quantile_disc(PRICE, 0.5) AS median_price
FROM g GROUP BY 1, 2, 3
"""

PRICE_PER_AREA_BY_DISTRICT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_SALES_SQL})
           WHERE TOTAL_FLOOR_AREA > 0 AND PRICE IS NOT NULL AND DATE_OF_TRANSFER IS NOT NULL)
SELECT PARTIAL_POSTCODE, CAST(year(DATE_OF_TRANSFER) AS INTEGER) AS year, count(*) AS sales,
       avg(PRICE / TOTAL_FLOOR_AREA) AS mean_price_per_sqm, CAST(sum(TOTAL_FLOOR_AREA) AS BIGINT) AS total_area
FROM e GROUP BY 1, 2
"""

REPEAT_SALES_SQL = f"""
WITH r AS (SELECT {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')} AS key, TRANSACTION_UNIQUE_IDENTIFIER,
                  {_DATE} AS sale_date, CAST(PRICE AS BIGINT) AS price
           FROM (SELECT DISTINCT * FROM price_paid)
           WHERE {_DATE} IS NOT NULL AND regexp_full_match(PRICE, '[0-9]+')),
p AS (SELECT *, lag(TRANSACTION_UNIQUE_IDENTIFIER) OVER w AS previous_id,
             lag(sale_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
      FROM r WINDOW w AS (PARTITION BY key ORDER BY sale_date, TRANSACTION_UNIQUE_IDENTIFIER))
SELECT key, TRANSACTION_UNIQUE_IDENTIFIER, previous_id, previous_date, sale_date, previous_price, price,
       CAST(sale_date - previous_date AS INTEGER) AS days_held, CAST(price AS DOUBLE) / previous_price AS ratio
FROM p WHERE previous_id IS NOT NULL
"""

SALES_VOLUME_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {_DATE}) AS DATE) AS month, COUNTY, count(*) AS sales,
       CAST(sum(CASE WHEN regexp_full_match(PRICE, '[0-9]+') THEN CAST(PRICE AS BIGINT) END) AS BIGINT) AS total_price
FROM (SELECT DISTINCT * FROM price_paid) WHERE {_DATE} IS NOT NULL GROUP BY 1, 2
"""

PREVIEW_SALES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM price_paid) ORDER BY TRANSACTION_UNIQUE_IDENTIFIER LIMIT 1000
"""

# Exact values the sketches estimate; tests compare within the stated error.
EXACT_DISTINCT_ADDRESS_KEYS_SQL = f"""
SELECT DISTRICT, count(DISTINCT {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')}) AS keys_exact
FROM price_paid GROUP BY 1
"""
