"""Linking sales to certificates on a normalized address key, then typing them.

The area lookup holds one row per certificate key with the largest certified
floor area; it is an aggregation, so repeated certificates collapse on the
map side before the shuffle. The enrichment is a single left join of the
staged sales to that lookup, followed by native decoding and casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import (
    CERTIFICATE_KEY_PARTS,
    SALE_COLUMNS,
    SALE_ID,
    SALE_KEY_PARTS,
)
from deedlink.functions import (
    address_key,
    decode_duration,
    decode_old_new,
    decode_property_type,
    parse_area,
    parse_area_or_zero,
    postcode_district,
    price_number,
    transfer_date,
)
from deedlink.functions.casting import null_token
from deedlink.plans.staging import (
    staged_certificates_from_tables,
    staged_sales_from_tables,
)
from deedlink.operators.lookup import checked_broadcast
from deedlink.sinks.datasets import DatasetTable
from deedlink.sinks.intermediate import stored
from deedlink.sources.tables import read_table

KEY = "key"
AREA = "TOTAL_FLOOR_AREA"


def with_sale_key(sales: DataFrame, name: str = KEY) -> DataFrame:
    """Add the sale address key (flat, house, street, postcode)."""
    return sales.withColumn(name, address_key(*SALE_KEY_PARTS))


def with_certificate_key(certificates: DataFrame, name: str = KEY) -> DataFrame:
    """Add the certificate address key (address, postcode)."""
    return certificates.withColumn(name, address_key(*CERTIFICATE_KEY_PARTS))


def area_lookup(staged_certificates: DataFrame) -> DataFrame:
    """One row per certificate key: the largest area (unreadable counts as 0).

    The lookup is stored, so that joins to it can be split at a key that very
    many sales share.
    """
    keyed = staged_certificates.select(
        address_key(*CERTIFICATE_KEY_PARTS).alias(KEY),
        parse_area_or_zero(F.col(AREA)).alias(AREA))
    return stored(keyed.groupBy(KEY).agg(F.max(AREA).alias(AREA)), "area-lookup")


def update_area_lookup(table: DatasetTable, staged_certificates: DataFrame, datasets: Sequence[str]) -> None:
    """Put the certificates of ``datasets``, as delivered now, into a lasting area lookup.

    The table keeps the largest area of each key and dataset, so certificates of
    other datasets are not read again. ``area_lookup_table`` makes such a table.
    """
    keyed = staged_certificates.select("dataset", address_key(*CERTIFICATE_KEY_PARTS).alias(KEY),
                                       parse_area_or_zero(F.col(AREA)).alias(AREA))
    table.deliver(keyed.groupBy("dataset", KEY).agg(F.max(AREA).alias(AREA)), datasets)


def area_lookup_table(root: str) -> DatasetTable:
    """A lasting area lookup in the folder ``root``."""
    return DatasetTable(root, f"{KEY} string, {AREA} int")


def read_area_lookup(spark: SparkSession, table: DatasetTable) -> DataFrame:
    """The lookup over all datasets in ``table``, equal to ``area_lookup`` over their certificates."""
    return stored(table.read(spark).groupBy(KEY).agg(F.max(AREA).alias(AREA)), "area-lookup")


def link_sales(staged_sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged sales with their ``key`` and ``matched_area`` (null when the key has
    no certificate; 0 when it has one with no readable area)."""
    keyed = with_sale_key(staged_sales)
    right = lookup.select(F.col(KEY), F.col(AREA).alias("matched_area"))
    return keyed.join(right, KEY, "left")


def decode_and_type(linked: DataFrame, price_type: str = "double",
                    keep: Sequence[str] = ()) -> DataFrame:
    """The enriched layout: typed price and date, decoded codes, area (0 when
    unmatched) and postcode district; other columns unchanged. Columns named
    in ``keep`` follow at the end."""
    return linked.select(
        F.col(SALE_ID),
        price_number("PRICE", price_type).alias("PRICE"),
        transfer_date("DATE_OF_TRANSFER").alias("DATE_OF_TRANSFER"),
        F.col("POSTCODE"),
        decode_property_type("PROPERTY_TYPE").alias("PROPERTY_TYPE"),
        decode_old_new("OLD_NEW").alias("OLD_NEW"),
        decode_duration("DURATION").alias("DURATION"),
        *[F.col(c) for c in SALE_COLUMNS[7:]],
        F.coalesce(F.col("matched_area"), F.lit(0)).alias(AREA),
        postcode_district("POSTCODE").alias("PARTIAL_POSTCODE"),
        *[F.col(c) for c in keep],
    )


def enrich_sales(staged_sales: DataFrame, staged_certificates: DataFrame,
                 price_type: str = "double") -> DataFrame:
    """Each staged sale (repeats kept) with the largest certified area of its address."""
    return decode_and_type(link_sales(staged_sales, area_lookup(staged_certificates)), price_type)


# --- compatibility with pandas-staged text (missing values as 'nan') --------

def sales_with_null_token(staged_sales: DataFrame, token: str = "nan") -> DataFrame:
    """Every missing sale value as the text token, as text-only pandas staging writes it."""
    return staged_sales.select(*[null_token(c, token).alias(c) for c in SALE_COLUMNS])


def certificates_with_null_token(staged_certificates: DataFrame, archive_headers: DataFrame,
                                 token: str = "nan", absent: str = "None") -> DataFrame:
    """Missing certificate values as text: an area column absent from the
    dataset's header becomes ``absent``, other missing values ``token``."""
    has_area = archive_headers.select(
        "dataset",
        F.array_contains(F.split("header", ","), AREA).alias("_has_area"))
    joined = staged_certificates.join(checked_broadcast(has_area), "dataset", "left")
    area_fill = F.when(F.col("_has_area") == F.lit(False), F.lit(absent)).otherwise(F.lit(token))
    return joined.select(
        "dataset",
        null_token("ADDRESS", token).alias("ADDRESS"),
        null_token("POSTCODE", token).alias("POSTCODE"),
        F.coalesce(F.col(AREA), area_fill).alias(AREA),
    )


def enrich_sales_compat(staged_sales: DataFrame, staged_certificates: DataFrame,
                        archive_headers: DataFrame) -> DataFrame:
    """Output of a pandas-staged load: 'nan'/'None' text for missing values
    before keying, and a 32-bit float price."""
    return enrich_sales(sales_with_null_token(staged_sales),
                        certificates_with_null_token(staged_certificates, archive_headers),
                        price_type="float")


# --- jobs over a data folder -------------------------------------------------

def lookup_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area lookup built from a data folder's in-scope certificates."""
    return area_lookup(staged_certificates_from_tables(spark, data_dir))


def linked_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales of a data folder with their key and matched area."""
    return link_sales(staged_sales_from_tables(spark, data_dir), lookup_from_tables(spark, data_dir))


def enrich_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope sales with the largest certified floor area of their address, decoded and typed."""
    return enrich_sales(staged_sales_from_tables(spark, data_dir),
                        staged_certificates_from_tables(spark, data_dir))


def enrich_sales_compat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment with pandas-style text staging ('nan', 'None') and a float price."""
    return enrich_sales_compat(staged_sales_from_tables(spark, data_dir),
                               staged_certificates_from_tables(spark, data_dir),
                               read_table(spark, data_dir, "archive_headers"))


def address_area_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest certified floor area per certificate address key."""
    return lookup_from_tables(spark, data_dir)


def sale_address_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id with its address key (repeated rows are copies)."""
    sales = read_table(spark, data_dir, "price_paid")
    return sales.select(SALE_ID, address_key(*SALE_KEY_PARTS).alias(KEY)).distinct()


def certificate_address_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address key of every certificate."""
    certs = read_table(spark, data_dir, "certificates")
    return certs.select("LMK_KEY", address_key(*CERTIFICATE_KEY_PARTS).alias(KEY)).distinct()


def certificate_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every certificate's floor-area text parsed to whole square metres."""
    certs = read_table(spark, data_dir, "certificates")
    return certs.select("LMK_KEY", AREA, parse_area(AREA).alias("area")).distinct()


# --- expected results as DuckDB SQL, for the tests---------------------------------

def sql_address_key(*cols: str) -> str:
    """DuckDB expression of the address key over the given columns."""
    parts = [f"replace(replace(lower(coalesce({c}, '')), ' ', ''), ',', '')" for c in cols]
    return " || ".join(parts)


SQL_AREA = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "AND try_cast(trim({c}, ' \t\n\r') AS DOUBLE) > -2147483649 "
    "AND try_cast(trim({c}, ' \t\n\r') AS DOUBLE) < 2147483648 "
    "THEN CAST(trunc(try_cast(trim({c}, ' \t\n\r') AS DOUBLE)) AS INTEGER) END"
)

STAGED_SALES_SQL = (
    "SELECT * FROM price_paid WHERE COUNTY = 'GREATER LONDON' AND DATE_OF_TRANSFER >= '2010-01-01'"
)

STAGED_CERTIFICATES_SQL = (
    "SELECT dataset, ADDRESS, POSTCODE, TOTAL_FLOOR_AREA FROM certificates "
    "WHERE LOCAL_AUTHORITY IN (SELECT Code FROM authority_codes WHERE region = 'London')"
)

def area_lookup_sql(certificates_sql: str) -> str:
    """Largest area per certificate key over the staged certificates query."""
    return f"""
SELECT key, max(area) AS TOTAL_FLOOR_AREA FROM (
  SELECT {sql_address_key('ADDRESS', 'POSTCODE')} AS key,
         coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS area
  FROM ({certificates_sql})
) GROUP BY key
"""


def enriched_sql(sales_sql: str, certificates_sql: str, price_type: str = "DOUBLE") -> str:
    """Enrichment of the staged sales query against the staged certificates query."""
    return f"""
WITH s AS ({sales_sql}), l AS ({area_lookup_sql(certificates_sql)})
SELECT s.TRANSACTION_UNIQUE_IDENTIFIER,
       try_cast(s.PRICE AS {price_type}) AS PRICE,
       CAST(try_strptime(substr(s.DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE) AS DATE_OF_TRANSFER,
       s.POSTCODE,
       CASE s.PROPERTY_TYPE WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached'
            WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flats/Maisonettes' WHEN 'O' THEN 'Other'
            ELSE s.PROPERTY_TYPE END AS PROPERTY_TYPE,
       CASE s.OLD_NEW WHEN 'Y' THEN 'newly built' WHEN 'N' THEN 'old' ELSE s.OLD_NEW END AS OLD_NEW,
       CASE s.DURATION WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE s.DURATION END AS DURATION,
       s.PAON, s.SAON, s.STREET, s.LOCALITY, s.TOWN_CITY, s.DISTRICT, s.COUNTY,
       s.PPD_CATEGORY_TYPE, s.RECORD_STATUS_MONTHLY_FILE_ONLY,
       coalesce(l.TOTAL_FLOOR_AREA, 0) AS TOTAL_FLOOR_AREA,
       split_part(s.POSTCODE, ' ', 1) AS PARTIAL_POSTCODE
FROM s LEFT JOIN l
  ON l.key = {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')}
"""


def staged_sales_sql(source: str) -> str:
    """In-scope rows of a query or table holding the 16 sale columns."""
    cols = ", ".join(SALE_COLUMNS)
    return (f"SELECT {cols} FROM ({source}) "
            "WHERE COUNTY = 'GREATER LONDON' AND DATE_OF_TRANSFER >= '2010-01-01'")


AREA_LOOKUP_SQL = area_lookup_sql(STAGED_CERTIFICATES_SQL)
ENRICHED_SALES_SQL = enriched_sql(STAGED_SALES_SQL, STAGED_CERTIFICATES_SQL)

# Pandas-staged text: 'nan' for missing values, 'None' for an
# area column the archive lacks, and a 32-bit float price.
COMPAT_SALES_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'nan') AS {c}" for c in SALE_COLUMNS) + f" FROM ({STAGED_SALES_SQL})"
COMPAT_CERTIFICATES_SQL = f"""
SELECT c.dataset, coalesce(c.ADDRESS, 'nan') AS ADDRESS, coalesce(c.POSTCODE, 'nan') AS POSTCODE,
       coalesce(c.TOTAL_FLOOR_AREA,
                CASE WHEN NOT list_contains(string_split(h.header, ','), 'TOTAL_FLOOR_AREA')
                     THEN 'None' ELSE 'nan' END) AS TOTAL_FLOOR_AREA
FROM ({STAGED_CERTIFICATES_SQL}) c LEFT JOIN archive_headers h ON h.dataset = c.dataset
"""
ENRICHED_SALES_COMPAT_SQL = enriched_sql(COMPAT_SALES_SQL, COMPAT_CERTIFICATES_SQL, "FLOAT")

SALE_ADDRESS_KEYS_SQL = f"""
SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')} AS key
FROM price_paid
"""

CERTIFICATE_ADDRESS_KEYS_SQL = f"""
SELECT DISTINCT LMK_KEY, {sql_address_key('ADDRESS', 'POSTCODE')} AS key FROM certificates
"""

CERTIFICATE_AREAS_SQL = f"""
SELECT DISTINCT LMK_KEY, TOTAL_FLOOR_AREA, {SQL_AREA.format(c='TOTAL_FLOOR_AREA')} AS area
FROM certificates
"""
