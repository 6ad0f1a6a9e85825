"""What buyers pay for an energy rating, comparing only like sales.

The model is linear: the logarithm of the price is an effect of the sale's market
(district, year and property type), plus a slope times the logarithm of the area,
plus an effect of the rating. There are many markets but few ratings. So markets
are not fitted: taking each market's means off every variable leaves the same
slope and rating effects. Spark sums the squares and products of what remains,
and the driver solves a system with one row for each rating.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_ID
from deedlink.functions import parse_area_or_zero
from deedlink.operators.lookup import semi_allowlist
from deedlink.operators.ordered import previous_in_group
from deedlink.plans.linking import AREA, KEY, enrich_sales_job, with_certificate_key, with_sale_key
from deedlink.plans.staging import allowed_authorities
from deedlink.sinks.intermediate import stored
from deedlink.sources.tables import read_table

BASE_RATING = "D"
PREMIUM_SCHEMA = "energy_rating string, sales bigint, premium double, standard_error double"
# Parts of a variable smaller than this, relative to its size, are rounding errors.
TOLERANCE = 1e-9


def certified_sales(sales: DataFrame, certificates: DataFrame, allowed: DataFrame) -> DataFrame:
    """Enriched ``sales`` with ``area`` and ``rating`` of the latest certificate lodged by the sale's date.

    One row per sale id; of certificates lodged on one day, the one with the
    greatest LMK_KEY counts. Sales without a date or an earlier certificate are left out.
    """
    wanted = [SALE_ID, "PRICE", "PARTIAL_POSTCODE", "PROPERTY_TYPE"]
    keyed = with_sale_key(sales).select(KEY, F.col("DATE_OF_TRANSFER").alias("date"), *wanted).distinct()
    lodged = with_certificate_key(semi_allowlist(certificates, allowed, "LOCAL_AUTHORITY", "Code")).select(
        KEY, F.try_to_date("LODGEMENT_DATE", "yyyy-MM-dd").alias("date"), "LMK_KEY",
        F.struct(parse_area_or_zero(AREA).alias("area"), F.col("CURRENT_ENERGY_RATING").alias("rating")).alias("certificate"))
    daily = lodged.groupBy(KEY, "date").agg(F.max_by("certificate", "LMK_KEY").alias("certificate"))
    events = daily.withColumn("is_sale", F.lit(False)).unionByName(
        keyed.withColumn("is_sale", F.lit(True)), allowMissingColumns=True).filter("date IS NOT NULL")
    seen = previous_in_group(events.withColumn("month", F.trunc("date", "month")), [KEY], ["date", "is_sale", SALE_ID],
                             "month", "certificate", "latest")
    return seen.filter("is_sale AND latest IS NOT NULL").select(*wanted, "date", "latest.*")


def rating_premiums(sales: DataFrame) -> list[tuple]:
    """(rating, sales, premium, standard error) for each rating; the first is relative to ``BASE_RATING``.

    ``sales`` has PRICE, area, rating, date, PARTIAL_POSTCODE and PROPERTY_TYPE.
    What the data do not determine is None.
    """
    market = ["PARTIAL_POSTCODE", F.year("date").alias("year"), "PROPERTY_TYPE"]
    rows = stored(sales.select(F.xxhash64(F.to_json(F.struct(*market), {"ignoreNullFields": "false"})).alias("market"),
                               "rating", F.log("PRICE").alias("price"), F.log("area").alias("area")), "rated-sales")
    means = stored(rows.groupBy("market").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                                              F.avg("area").alias("mean_area")), "market-means")
    price, area = F.col("price") - F.col("mean_price"), F.col("area") - F.col("mean_area")
    apart = rows.join(means, "market").select("market", "rating", "n", price.alias("price"), area.alias("area"))
    # One row for each market and rating, with sums of what is left after the means.
    cells = stored(apart.groupBy("market", "rating").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("sales"), F.sum("price").alias("price"), F.sum("area").alias("area"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in (("price", "price"), ("area", "price"), ("area", "area"))]),
        "rated-markets")
    totals = cells.groupBy("rating").agg(*[F.sum(c).alias(c) for c in (
        "sales", "price", "area", "price_price", "area_price", "area_area")]).orderBy("rating").collect()
    if not totals:
        return []
    ratings = [r["rating"] for r in totals]
    fitted = [r for r in ratings if r != BASE_RATING]
    other = cells.select("market", F.col("rating").alias("other"), F.col("sales").alias("other_sales"))
    shared = cells.join(other, "market").groupBy("rating", "other").agg(
        F.sum(F.col("sales") * F.col("other_sales") / F.col("n")).alias("shared")).collect()

    # Variables: the area, then one for each rating but the base.
    x = np.zeros((len(fitted) + 1,) * 2)
    y = np.zeros(len(x))
    x[0, 0], y[0] = math.fsum(r["area_area"] for r in totals), math.fsum(r["area_price"] for r in totals)
    for r in totals:
        if r["rating"] in fitted:
            i = 1 + fitted.index(r["rating"])
            x[i, i], x[0, i], x[i, 0], y[i] = r["sales"], r["area"], r["area"], r["price"]
    for r in shared:
        if r["rating"] in fitted and r["other"] in fitted:
            x[1 + fitted.index(r["rating"]), 1 + fitted.index(r["other"])] -= r["shared"]

    size = np.sqrt(np.maximum(np.diag(x), 0)) + (np.diag(x) <= 0)
    values, vectors = np.linalg.eigh(x / np.outer(size, size))
    used = values > TOLERANCE
    inverse = (vectors[:, used] / values[used]) @ vectors[:, used].T
    known = 1 - (vectors[:, used] ** 2).sum(axis=1) < 1e-6
    effects = inverse @ (y / size)
    unexplained = max(math.fsum(r["price_price"] for r in totals) - effects @ (y / size), 0.0)
    freedom = sum(r["sales"] for r in totals) - means.count() - int(used.sum())
    out = []
    for r in totals:
        premium = error = 0.0
        if r["rating"] != BASE_RATING:
            i = 1 + fitted.index(r["rating"])
            premium = math.expm1(effects[i] / size[i]) if known[i] else None
            error = math.sqrt(unexplained / freedom * inverse[i, i]) / float(size[i]) if known[i] and freedom > 0 else None
        out.append((r["rating"], r["sales"], premium, error))
    return out


def energy_rating_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less buyers pay for each energy rating than for rating D."""
    sales = enrich_sales_job(spark, data_dir).filter("PRICE > 0 AND PRICE < double('Infinity')")
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"))
    rated = certified_sales(sales, read_table(spark, data_dir, "certificates"), allowed)
    return spark.createDataFrame(rating_premiums(rated.filter("area > 0 AND rating IS NOT NULL")), PREMIUM_SCHEMA)
