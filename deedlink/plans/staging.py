"""Staging: scope raw sales and certificates and keep them as text.

Sales keep one county from a date on; certificates keep the authorities of
the allow-list and are conformed to address, postcode and area. Both stay
all-text so staging again over staged output gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import (
    DEFAULT_COUNTY,
    DEFAULT_FROM_DATE,
    DEFAULT_REGION,
    SALE_COLUMNS,
    STAGED_CERTIFICATE_COLUMNS,
)
from deedlink.operators.lookup import semi_allowlist
from deedlink.operators.relational import add_missing_columns
from deedlink.session import work_dir
from deedlink.sinks.files import write_parquet_by_dataset, write_parquet_chunked
from deedlink.sources.tables import read_table

STAGED_CERTIFICATE_SCHEMA = "ADDRESS string, POSTCODE string, TOTAL_FLOOR_AREA string, dataset string"

# Staged files hold at most this many rows each.
STAGED_FILE_ROWS = 1_000_000


def in_scope(county: str = DEFAULT_COUNTY, from_date: str = DEFAULT_FROM_DATE) -> Column:
    """True for sales of ``county`` (exact, case-sensitive) transferred on or
    after ``from_date`` (text comparison of ISO dates); nulls fail."""
    return (F.col("COUNTY") == F.lit(county)) & (F.col("DATE_OF_TRANSFER") >= F.lit(from_date))


def stage_sales(sales: DataFrame, county: str = DEFAULT_COUNTY,
                from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """In-scope sales as the 16 text columns, values unchanged."""
    text = sales.select(*[F.col(c).cast("string").alias(c) for c in SALE_COLUMNS])
    return text.filter(in_scope(county, from_date))


def allowed_authorities(authority_codes: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Codes of the in-scope region: the certificate allow-list."""
    return authority_codes.filter(F.col("region") == F.lit(region)).select("Code")


def stage_certificates(certificates: DataFrame, allowed: DataFrame) -> DataFrame:
    """Certificates of allowed authorities as dataset, ADDRESS, POSTCODE and
    TOTAL_FLOOR_AREA text; a column absent from the input is null."""
    if "LOCAL_AUTHORITY" not in certificates.columns:
        raise ValueError("certificate input lacks LOCAL_AUTHORITY; it cannot be scoped")
    kept = semi_allowlist(certificates, allowed, "LOCAL_AUTHORITY", "Code")
    kept = add_missing_columns(kept, STAGED_CERTIFICATE_COLUMNS)
    return kept.select("dataset", *[F.col(c).cast("string").alias(c) for c in STAGED_CERTIFICATE_COLUMNS])


def staged_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope sales of a data folder, as text."""
    return stage_sales(read_table(spark, data_dir, "price_paid"))


def staged_certificates_from_tables(spark: SparkSession, data_dir: str,
                                    region: str = DEFAULT_REGION) -> DataFrame:
    """In-scope certificates of a data folder, conformed to four text columns."""
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"), region)
    return stage_certificates(read_table(spark, data_dir, "certificates"), allowed)


def stage_sales_job(spark: SparkSession, data_dir: str, staged_dir: str | None = None) -> DataFrame:
    """Stage in-scope sales as text Parquet in bounded files, replacing earlier
    staged output at ``staged_dir``; returns the staged table."""
    staged_dir = staged_dir or work_dir(spark, "staged-sales")
    write_parquet_chunked(staged_sales_from_tables(spark, data_dir), staged_dir, STAGED_FILE_ROWS)
    return spark.read.parquet(staged_dir)


def stage_certificates_job(spark: SparkSession, data_dir: str, staged_dir: str | None = None) -> DataFrame:
    """Stage in-scope certificates as Parquet partitioned by source dataset."""
    staged_dir = staged_dir or work_dir(spark, "staged-certificates")
    write_parquet_by_dataset(staged_certificates_from_tables(spark, data_dir), staged_dir, STAGED_FILE_ROWS)
    return spark.read.schema(STAGED_CERTIFICATE_SCHEMA).parquet(staged_dir).select(
        "dataset", *STAGED_CERTIFICATE_COLUMNS)
