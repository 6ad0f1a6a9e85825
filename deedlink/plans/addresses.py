"""Matching addresses where the address key fails: wrong postcodes, and other spellings of one property."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import DEFAULT_REGION, SALE_ID
from deedlink.functions import address_key, address_numbers, parse_area_or_zero, trim_white
from deedlink.operators.components import connected_components
from deedlink.operators.lookup import checked_broadcast
from deedlink.operators.similar import join_within_one_edit
from deedlink.plans.linking import (
    AREA,
    KEY,
    SQL_AREA,
    sql_address_key,
    with_certificate_key,
)
from deedlink.plans.matching import UNMATCHED_SALES_SQL, unmatched_sales_job
from deedlink.sinks.intermediate import stored
from deedlink.sources.tables import read_table

BUILDING = "BUILDING_REFERENCE_NUMBER"


def match_beyond_postcode(unmatched: DataFrame, certificates: DataFrame, authorities: DataFrame) -> DataFrame:
    """Buildings of the sale's own authority that have nearly the sale's address, whatever their postcode.

    Both addresses must hold the same numbers, and their remaining text may
    differ by one edit. Each sale keeps its nearest buildings, with their largest
    area. ``authorities`` gives the name (Description) of each certificate's
    authority (Code). Repeated rows count once.
    """
    named = certificates.join(checked_broadcast(authorities), F.col("LOCAL_AUTHORITY") == F.col("Code"))
    buildings = named.groupBy(F.lower("Description").alias("authority"), address_numbers("ADDRESS").alias("numbers"),
                              address_key("ADDRESS").alias("text"), BUILDING).agg(
        F.max(parse_area_or_zero(AREA)).alias(AREA))
    buildings = stored(buildings, "buildings")
    parts = ["SAON", "PAON", "STREET"]
    sales = stored(unmatched.select(SALE_ID, F.lower("DISTRICT").alias("authority"), address_numbers(*parts).alias("numbers"),
                                    address_key(*parts).alias("text")).distinct(), "unmatched-addresses")
    place = ["authority", "numbers"]
    pairs = stored(join_within_one_edit(sales.select(*place, "text").distinct(), buildings.select(*place, "text").distinct(),
                                        place, "text"), "similar-addresses")
    nearest = pairs.groupBy(*place, "text").agg(F.min("distance").alias("distance"))
    kept = pairs.join(nearest, [*place, "text", "distance"])
    found = kept.join(buildings.withColumnRenamed("text", "near_text"), [*place, "near_text"]).groupBy(
        *place, "text", "distance", BUILDING).agg(F.max(AREA).alias(AREA))
    return sales.join(stored(found, "nearest-buildings"), [*place, "text"]).select(SALE_ID, BUILDING, "distance", AREA)


def resolve_properties(certificates: DataFrame) -> DataFrame:
    """Each certificate's property, named by its smallest LMK_KEY, and whether it is the property's latest.

    Certificates belong together if they share an address key with a postcode, or
    a building number and the numbers in the address, over any number of steps.
    The latest has the greatest lodgement date, then the greatest LMK_KEY.
    Certificates that agree in all of this are linked as one, so a much certified
    address adds no links.
    """
    building = F.when(F.col(BUILDING).isNotNull(), F.struct(BUILDING, address_numbers("ADDRESS").alias("numbers")))
    known = with_certificate_key(certificates).select(
        "LMK_KEY", "LODGEMENT_DATE", F.when(trim_white("POSTCODE") != "", F.col(KEY)).alias("address"),
        building.alias("building"))
    known = known.withColumn("alone", F.when(F.col("address").isNull() & F.col("building").isNull(), F.col("LMK_KEY")))
    alike = ["address", "building", "alone"]
    groups = stored(known.groupBy(*alike).agg(F.min("LMK_KEY").alias("a"),
                                              F.max(F.struct("LODGEMENT_DATE", "LMK_KEY")).alias("last")), "address-groups")
    links = None
    for shared in ("address", "building"):
        filled = groups.filter(F.col(shared).isNotNull())
        first = stored(filled.groupBy(shared).agg(F.min("a").alias("b")), "first-of-group")
        pairs = filled.join(first, shared).select("a", "b")
        links = pairs if links is None else links.unionByName(pairs)
    found = groups.join(connected_components(links), F.col("a") == F.col("id"), "left").select(
        *alike, "last", F.coalesce("component", "a").alias("property_id"))
    found = stored(found, "properties")
    latest = stored(found.groupBy("property_id").agg(F.max("last")["LMK_KEY"].alias("latest")), "latest-certificates")
    named = found.join(latest, "property_id").drop("last")
    same = [known[c].eqNullSafe(named[c]) for c in alike]
    return known.join(named, same).select(
        "LMK_KEY", "property_id", (F.col("LMK_KEY") == F.col("latest")).alias("latest")).distinct()


# --- jobs over a data folder -------------------------------------------------

def match_beyond_postcode_job(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Buildings with nearly the address of an unmatched sale, anywhere in its authority."""
    authorities = read_table(spark, data_dir, "authority_codes").filter(F.col("region") == region)
    return match_beyond_postcode(unmatched_sales_job(spark, data_dir), read_table(spark, data_dir, "certificates"),
                                 authorities)


def resolve_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property that each certificate belongs to, and the latest certificate of each."""
    return resolve_properties(read_table(spark, data_dir, "certificates"))


# --- expected results as DuckDB SQL, for the tests -------------------------

def sql_numbers(*cols: str) -> str:
    """DuckDB expression of the numbers in an address."""
    words = f"regexp_split_to_array(concat_ws(' ', {', '.join(cols)}), '[\\s\\x{{A0}},]+')"
    return f"lower(array_to_string(list_filter({words}, lambda w: regexp_matches(w, '[0-9]|^[A-Za-z]$')), ' '))"


# Every address of the authority with the same numbers is compared.
MATCH_BEYOND_POSTCODE_SQL = f"""
WITH s AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER AS id, lower(DISTRICT) AS authority,
                  {sql_numbers('SAON', 'PAON', 'STREET')} AS numbers, {sql_address_key('SAON', 'PAON', 'STREET')} AS text
           FROM ({UNMATCHED_SALES_SQL})),
c AS (SELECT lower(Description) AS authority, {sql_numbers('ADDRESS')} AS numbers, {sql_address_key('ADDRESS')} AS text,
             BUILDING_REFERENCE_NUMBER, coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS area
      FROM certificates JOIN authority_codes ON LOCAL_AUTHORITY = Code WHERE region = 'London'),
p AS (SELECT id, BUILDING_REFERENCE_NUMBER, area, CAST(s.text <> c.text AS INTEGER) AS distance
      FROM s JOIN c USING (authority, numbers)
      WHERE s.text <> '' AND c.text <> '' AND abs(length(s.text) - length(c.text)) <= 1 AND (s.text = c.text OR (
        -- One edit apart: equal but for one character between an equal beginning and an equal end.
        EXISTS (SELECT 1 FROM range(greatest(length(s.text), length(c.text))::BIGINT) r(i)
                WHERE left(s.text, i) = left(c.text, i)
                  AND substr(s.text, i + 1 + CAST(length(s.text) >= length(c.text) AS INTEGER))
                    = substr(c.text, i + 1 + CAST(length(c.text) >= length(s.text) AS INTEGER)))))),
n AS (SELECT *, min(distance) OVER (PARTITION BY id) AS nearest FROM p)
SELECT id AS TRANSACTION_UNIQUE_IDENTIFIER, BUILDING_REFERENCE_NUMBER, distance, max(area) AS TOTAL_FLOOR_AREA
FROM n WHERE distance = nearest GROUP BY ALL
"""

# The smallest id reachable over links, by repeated joins.
RESOLVE_PROPERTIES_SQL = f"""
WITH RECURSIVE c AS (
  SELECT DISTINCT LMK_KEY, LODGEMENT_DATE, CAST(BUILDING_REFERENCE_NUMBER AS VARCHAR) || '/' || {sql_numbers('ADDRESS')} AS b,
         CASE WHEN regexp_matches(POSTCODE, '[^\\s\\x{{A0}}]') THEN {sql_address_key('ADDRESS', 'POSTCODE')} END AS k
  FROM certificates),
groups AS (SELECT LMK_KEY, 'k' || k AS g FROM c WHERE k IS NOT NULL UNION SELECT LMK_KEY, 'b' || b FROM c WHERE b IS NOT NULL),
edges AS (SELECT LMK_KEY AS x, min(LMK_KEY) OVER (PARTITION BY g) AS y FROM groups),
ways AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges),
reach AS (SELECT LMK_KEY AS x, LMK_KEY AS y FROM c UNION SELECT reach.x, ways.y FROM reach JOIN ways ON reach.y = ways.x),
p AS (SELECT x AS LMK_KEY, min(y) AS property_id FROM reach GROUP BY x)
SELECT LMK_KEY, property_id,
       row_number() OVER (PARTITION BY property_id ORDER BY LODGEMENT_DATE DESC, LMK_KEY DESC) = 1 AS latest
FROM c JOIN p USING (LMK_KEY)
"""
