"""Price estimates learned from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_ID
from deedlink.plans.linking import AREA, enrich_sales_job
from deedlink.session import work_dir
from deedlink.sinks.intermediate import stored

# Columns that name a group of sales; each pair of the second list is a group too.
GROUPS = ["PARTIAL_POSTCODE", "PROPERTY_TYPE", "OLD_NEW", "DURATION", "DISTRICT", "POSTCODE"]
PAIRS = [("PARTIAL_POSTCODE", "PROPERTY_TYPE"), ("DISTRICT", "PROPERTY_TYPE")]
HASHED_FEATURES = 1 << 14


def price_features(sales: DataFrame) -> DataFrame:
    """The sales with what the model reads: texts for groups, and numbers for area and time."""
    area = F.greatest(F.coalesce(F.col(AREA), F.lit(0)), F.lit(0))
    pairs = {f"pair_{i}": F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in pair]) for i, pair in enumerate(PAIRS)}
    return sales.withColumns(pairs | {
        "area": F.log1p(area), "no_area": (area == 0).cast("double"),
        "years": F.date_diff("DATE_OF_TRANSFER", F.lit(dt.date(2010, 1, 1))) / 365.25})


def fit_prices(sales: DataFrame) -> PipelineModel:
    """A linear model of the logarithm of the price. Groups it has not met later count as average."""
    columns = [*GROUPS, *[f"pair_{i}" for i in range(len(PAIRS))], "area", "no_area", "years"]
    hasher = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LinearRegression(labelCol="log_price", regParam=1e-3, elasticNetParam=0.0, solver="l-bfgs", maxIter=60)
    rows = price_features(sales).withColumn("log_price", F.log("PRICE"))
    return Pipeline(stages=[hasher, model]).fit(rows)


def estimate_prices(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """``sales`` with ``estimated_price`` added."""
    found = model.transform(price_features(sales))
    return found.select(*sales.columns, F.exp("prediction").alias("estimated_price"))


def price_estimates_job(spark: SparkSession, data_dir: str, from_date: dt.date = dt.date(2026, 1, 1),
                        model_dir: str | None = None) -> DataFrame:
    """Estimates for the sales from ``from_date`` on, by a model of all earlier ones, saved at ``model_dir``."""
    sales = enrich_sales_job(spark, data_dir).filter("DATE_OF_TRANSFER IS NOT NULL AND PRICE > 0")
    sales = stored(sales.select(SALE_ID, "PRICE", "DATE_OF_TRANSFER", *GROUPS, AREA).distinct(), "priced-sales")
    model_dir = model_dir or work_dir(spark, "price-model")
    model = fit_prices(sales.filter(F.col("DATE_OF_TRANSFER") < F.lit(from_date)))
    model.write().save(model_dir)
    tested = sales.filter(F.col("DATE_OF_TRANSFER") >= F.lit(from_date))
    return estimate_prices(PipelineModel.load(model_dir), tested).select(SALE_ID, "PRICE", "estimated_price")
