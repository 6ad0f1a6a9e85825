"""Price estimates on sales the model has not seen."""

from __future__ import annotations

import numpy as np

from deedlink.plans.linking import enrich_sales_job
from deedlink.plans.valuation import estimate_prices, fit_prices, price_estimates_job


def test_estimates_beat_the_median_of_the_property_type(spark, medium_dir):
    found = price_estimates_job(spark, medium_dir).toPandas()
    sales = enrich_sales_job(spark, medium_dir).dropDuplicates(["TRANSACTION_UNIQUE_IDENTIFIER"]).toPandas()
    sales = sales[sales["DATE_OF_TRANSFER"].notna() & (sales["PRICE"] > 0)]
    late = sales["DATE_OF_TRANSFER"].astype(str) >= "2026-01-01"
    assert sorted(found["TRANSACTION_UNIQUE_IDENTIFIER"]) == sorted(sales[late]["TRANSACTION_UNIQUE_IDENTIFIER"])
    assert np.isfinite(found["estimated_price"]).all() and (found["estimated_price"] > 0).all()
    tested, trained = sales[late], sales[~late]
    guess = tested["PROPERTY_TYPE"].map(trained.groupby("PROPERTY_TYPE")["PRICE"].median()).fillna(trained["PRICE"].median())
    baseline = np.abs(np.log(guess) - np.log(tested["PRICE"])).mean()
    error = np.abs(np.log(found["estimated_price"]) - np.log(found["PRICE"])).mean()
    assert error <= 0.8 * baseline, (error, baseline)


def test_unknown_values_still_get_an_estimate(spark, small_dir):
    sales = enrich_sales_job(spark, small_dir).filter("DATE_OF_TRANSFER IS NOT NULL AND PRICE > 0")
    model = fit_prices(sales)
    odd = sales.limit(3).selectExpr("* EXCEPT (POSTCODE, PARTIAL_POSTCODE, PROPERTY_TYPE, TOTAL_FLOOR_AREA)",
                                    "CAST(NULL AS STRING) AS POSTCODE", "CAST(NULL AS STRING) AS PARTIAL_POSTCODE",
                                    "'new kind' AS PROPERTY_TYPE", "0 AS TOTAL_FLOOR_AREA")
    assert all(np.isfinite(r.estimated_price) for r in estimate_prices(model, odd).collect())
