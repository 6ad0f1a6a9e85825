"""Match quality: how many sales found a certificate, where linking fails, and
candidate repairs for the misses.

Every job here starts from the same two inputs as the enrichment: staged
sales and the area lookup, so their counts reconcile with the run metric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS, SALE_ID
from deedlink.functions import (
    address_key,
    compact_postcode,
    decode_property_type,
    metric_line,
    parse_area_or_zero,
    postcode_district,
    transfer_date,
)
from deedlink.functions.text import trim_white
from deedlink.operators.lookup import anti_unmatched, checked_broadcast, semi_allowlist
from deedlink.operators.ordered import previous_in_group
from deedlink.operators.relational import drawn_with_replacement
from deedlink.operators.skew import salted_join
from deedlink.plans.linking import (
    AREA,
    KEY,
    area_lookup,
    decode_and_type,
    link_sales,
    lookup_from_tables,
    with_certificate_key,
    with_sale_key,
)
from deedlink.plans.staging import (
    allowed_authorities,
    staged_certificates_from_tables,
    staged_sales_from_tables,
)
from deedlink.session import work_dir
from deedlink.sinks.files import append_log_lines, read_csv_files, write_csv_files
from deedlink.sinks.intermediate import stored
from deedlink.sources.tables import read_table
from deedlink.plans.linking import (
    AREA_LOOKUP_SQL,
    SQL_AREA,
    STAGED_CERTIFICATES_SQL,
    STAGED_SALES_SQL,
    sql_address_key,
)

MATCHED = "is_match"


def with_match_flag(linked: DataFrame) -> DataFrame:
    """A sale is matched when its key is a lookup key, even if the area there is 0."""
    return linked.withColumn(MATCHED, F.col("matched_area").isNotNull())


def match_counts(linked: DataFrame) -> DataFrame:
    """Staged sales counted by whether their key found a certificate."""
    return with_match_flag(linked).groupBy(MATCHED).agg(F.count(F.lit(1)).alias("count"))


def match_rate(linked: DataFrame) -> DataFrame:
    """One row: matched, total and rate (0 with no matches, null with no sales)."""
    flagged = with_match_flag(linked)
    return flagged.agg(
        F.count_if(F.col(MATCHED)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("rate", F.try_divide(F.col("matched").cast("double"), F.col("total")))


def match_rate_by(linked: DataFrame, *groups) -> DataFrame:
    """Total, matched and rate of linked sales per group."""
    flagged = with_match_flag(linked)
    return flagged.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(MATCHED)).alias("matched"),
    ).withColumn("rate", F.col("matched") / F.col("total"))


def unmatched_sales(staged_sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged sales (repeats kept) whose key is not a lookup key, with that key."""
    keyed = with_sale_key(staged_sales)
    return anti_unmatched(keyed, lookup, KEY).select(*SALE_COLUMNS, KEY)


def sample_fraction(unmatched: DataFrame, target: int = 1000) -> DataFrame:
    """Fraction expected to draw about ``target`` rows; null when there are none."""
    counted = unmatched.agg(F.count(F.lit(1)).alias("unmatched"))
    return counted.withColumn("fraction", F.try_divide(F.lit(float(target)), F.col("unmatched")))


def postcode_candidates(staged_certificates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct certificate keys per compact postcode, with each key's lookup area."""
    keyed = with_certificate_key(staged_certificates, "candidate_key").filter(F.col("POSTCODE").isNotNull())
    pairs = keyed.select(compact_postcode("POSTCODE").alias("_pc"), "candidate_key").distinct()
    areas = lookup.select(F.col(KEY).alias("candidate_key"), F.col(AREA).alias("candidate_area"))
    return pairs.join(areas, "candidate_key", "left")


def inspect_unmatched(unmatched: DataFrame, staged_certificates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each unmatched sale beside every distinct certificate key of its postcode.

    The join is on postcode, and one postcode can hold a large share of all
    sales and certificates, so hot postcodes are split (see ``operators.skew``).
    """
    sales = stored(unmatched.select(SALE_ID, F.col(KEY).alias("sale_key"),
                                    compact_postcode("POSTCODE").alias("_pc")).distinct(), "unmatched-sales")
    candidates = stored(postcode_candidates(staged_certificates, lookup), "postcode-candidates")
    joined = salted_join(sales, candidates, ["_pc"], "left")
    return joined.select(SALE_ID, "sale_key", "candidate_key", F.col("candidate_area").cast("int"))


# Distance up to which candidates are first measured with the bounded
# (early-stopping) Levenshtein form.
NEAR_DISTANCE = 4


def nearest_keys(pairs: DataFrame, near: int = NEAR_DISTANCE) -> DataFrame:
    """Per address (``sale_key``, ``_pc``), the candidate keys at the smallest Levenshtein distance, ties kept.

    Distances are first computed with a bound: an address with any candidate
    within ``near`` has its exact minimum among those, so only addresses with no
    candidate that close get full distances. The result is exact either way.
    """
    measured = pairs.withColumn("_bounded", F.levenshtein("sale_key", "candidate_key", near))
    per_address = Window.partitionBy("sale_key", "_pc")
    close = F.min(F.when(F.col("_bounded") >= 0, F.col("_bounded"))).over(per_address)
    distance = (F.when(F.col("_close").isNotNull(), F.when(F.col("_bounded") >= 0, F.col("_bounded")))
                .otherwise(F.levenshtein("sale_key", "candidate_key")))
    measured = measured.withColumn("_close", close).withColumn("distance", distance)
    # rank() keeps every candidate tied at the minimum; filtering on the rank
    # (not on distance equality) keeps the optimizer from recomputing the
    # distance inside the filter.
    ranked = measured.withColumn("_rank", F.rank().over(per_address.orderBy(F.col("distance").asc_nulls_last())))
    return (ranked.filter((F.col("_rank") == 1) & F.col("distance").isNotNull())
            .select("sale_key", "_pc", "candidate_key", "distance"))


def nearest_certificate_keys(unmatched: DataFrame, staged_certificates: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each unmatched sale, the same-postcode certificate keys closest to its key.

    The distance depends only on the address, so it is computed once for each
    distinct address, however often that was sold.
    """
    sales = stored(unmatched.select(SALE_ID, F.col(KEY).alias("sale_key"),
                                    compact_postcode("POSTCODE").alias("_pc")).distinct(), "unmatched-sales")
    addresses = stored(sales.select("sale_key", "_pc").filter("_pc IS NOT NULL").distinct(), "unmatched-addresses")
    candidates = stored(postcode_candidates(staged_certificates, lookup).select("_pc", "candidate_key"),
                        "postcode-candidates")
    nearest = stored(nearest_keys(salted_join(addresses, candidates, ["_pc"])), "nearest-keys")
    return sales.join(nearest, ["sale_key", "_pc"]).select(SALE_ID, "sale_key", "candidate_key", "distance")


def town_suffix_lookup(staged_sales: DataFrame, staged_certificates: DataFrame) -> DataFrame:
    """Second-pass lookup: certificate addresses whose text after the last comma
    is a sale town, keyed without that trailing part; largest area per key."""
    towns = stored(staged_sales.select(F.lower(trim_white("TOWN_CITY")).alias("_town")).distinct(), "sale-towns")
    with_comma = staged_certificates.filter(F.col("ADDRESS").contains(","))
    tail = F.lower(trim_white(F.substring_index("ADDRESS", ",", -1)))
    tagged = with_comma.withColumn("_town", tail).join(checked_broadcast(towns), "_town", "left_semi")
    trimmed = F.regexp_replace("ADDRESS", ",[^,]*$", "")
    return stored(tagged.select(address_key(trimmed, "POSTCODE").alias(KEY), parse_area_or_zero(AREA).alias(AREA))
                  .groupBy(KEY).agg(F.max(AREA).alias("_second_area")), "town-suffix-lookup")


def second_pass_match(staged_sales: DataFrame, staged_certificates: DataFrame) -> DataFrame:
    """Per sale, which pass matched it (1, 2 or none) and the area it got."""
    sales = with_sale_key(staged_sales).select(SALE_ID, KEY).distinct()
    first = area_lookup(staged_certificates).withColumnRenamed(AREA, "_first_area")
    second = town_suffix_lookup(staged_sales, staged_certificates)
    joined = sales.join(first, KEY, "left").join(second, KEY, "left")
    match_pass = (F.when(F.col("_first_area").isNotNull(), F.lit(1))
                  .when(F.col("_second_area").isNotNull(), F.lit(2)))
    area = F.coalesce(F.when(F.col("_first_area").isNotNull(), F.col("_first_area"))
                      .otherwise(F.col("_second_area")), F.lit(0))
    return joined.select(SALE_ID, match_pass.cast("int").alias("match_pass"), area.cast("int").alias(AREA))


def asof_area(staged_sales: DataFrame, certificates: DataFrame, allowed: DataFrame) -> DataFrame:
    """Each sale's area from the latest certificate lodged on or before its
    transfer date (largest area on that date); nulls when there is none.

    Sales and per-(key, day) certificate maxima are stacked and scanned in
    date order per key; the scan is split by month so a key with very many
    rows still spreads over many tasks.
    """
    sales = (with_sale_key(staged_sales)
             .select(SALE_ID, KEY, transfer_date("DATE_OF_TRANSFER").alias("_date")).distinct())
    in_scope = semi_allowlist(certificates, allowed, "LOCAL_AUTHORITY", "Code")
    daily = (with_certificate_key(in_scope)
             .select(KEY, F.try_to_date("LODGEMENT_DATE", "yyyy-MM-dd").alias("_date"),
                     parse_area_or_zero(AREA).alias("_area"))
             .filter(F.col("_date").isNotNull())
             .groupBy(KEY, "_date").agg(F.max("_area").alias("_area")))
    stacked = (daily.select(KEY, "_date", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias(SALE_ID),
                            F.struct(F.col("_date").alias("lodged"), F.col("_area").alias("area")).alias("_cert"))
               .unionByName(sales.filter(F.col("_date").isNotNull()).select(
                   KEY, "_date", F.lit(1).alias("_kind"), SALE_ID,
                   F.lit(None).cast("struct<lodged:date,area:int>").alias("_cert")))
               .withColumn("_bucket", F.trunc("_date", "month")))
    scanned = previous_in_group(stacked, [KEY], ["_date", "_kind", SALE_ID], "_bucket", "_cert", "_asof")
    dated = scanned.filter(F.col("_kind") == 1).select(
        SALE_ID, F.col("_date").alias("DATE_OF_TRANSFER"),
        F.col("_asof.lodged").alias("lodged"), F.col("_asof.area").alias(AREA))
    undated = sales.filter(F.col("_date").isNull()).select(
        SALE_ID, F.col("_date").alias("DATE_OF_TRANSFER"),
        F.lit(None).cast("date").alias("lodged"), F.lit(None).cast("int").alias(AREA))
    return dated.unionByName(undated)


def address_key_collisions(sales: DataFrame) -> DataFrame:
    """Keys produced by two or more distinct (SAON, PAON, STREET, POSTCODE) tuples,
    with the number of distinct sales per key (repeats of a sale count once)."""
    parts = ["SAON", "PAON", "STREET", "POSTCODE"]
    rows = with_sale_key(sales).select(KEY, SALE_ID, F.struct(*parts).alias("_address")).distinct()
    return (rows.groupBy(KEY).agg(F.count_distinct("_address").alias("addresses"),
                                  F.count(F.lit(1)).alias("sales"))
            .filter(F.col("addresses") >= 2))


def certificate_area_conflicts(staged_certificates: DataFrame) -> DataFrame:
    """Certificate keys whose certificates disagree on floor area."""
    keyed = staged_certificates.select(address_key("ADDRESS", "POSTCODE").alias(KEY),
                                       parse_area_or_zero(AREA).alias("_area"))
    return (keyed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("certificates"),
        F.count_distinct("_area").alias("distinct_areas"),
        F.min("_area").alias("min_area"),
        F.max("_area").alias("max_area"))
        .filter(F.col("distinct_areas") >= 2))


def second_pass_enrich(staged_sales: DataFrame, staged_certificates: DataFrame,
                       price_type: str = "double") -> DataFrame:
    """The enriched layout with the town-suffix second pass applied: a sale the
    first lookup misses takes the second lookup's area. ``match_pass`` is 1, 2
    or null. Repeated sales are kept."""
    first = area_lookup(staged_certificates)
    second = town_suffix_lookup(staged_sales, staged_certificates)
    linked = link_sales(staged_sales, first).join(second, KEY, "left")
    match_pass = (F.when(F.col("matched_area").isNotNull(), F.lit(1))
                  .when(F.col("_second_area").isNotNull(), F.lit(2)))
    merged = linked.withColumns({
        "match_pass": match_pass.cast("int"),
        "matched_area": F.coalesce("matched_area", "_second_area"),
    })
    return decode_and_type(merged, price_type, keep=["match_pass"])


def rating_at_sale(staged_sales: DataFrame, certificates: DataFrame, allowed: DataFrame) -> DataFrame:
    """Each sale (one per id, valid date) with the energy rating of the latest
    in-scope certificate of its address lodged on or before the transfer date;
    among certificates lodged that day, the one with the largest LMK_KEY."""
    sales = (with_sale_key(staged_sales)
             .select(SALE_ID, KEY, "POSTCODE", transfer_date("DATE_OF_TRANSFER").alias("_date")).distinct()
             .filter(F.col("_date").isNotNull()))
    in_scope = semi_allowlist(certificates, allowed, "LOCAL_AUTHORITY", "Code")
    daily = (with_certificate_key(in_scope)
             .select(KEY, F.try_to_date("LODGEMENT_DATE", "yyyy-MM-dd").alias("_date"),
                     "LMK_KEY", "CURRENT_ENERGY_RATING")
             .filter(F.col("_date").isNotNull())
             .groupBy(KEY, "_date").agg(F.max_by("CURRENT_ENERGY_RATING", "LMK_KEY").alias("_rating")))
    stacked = (daily.select(KEY, "_date", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias(SALE_ID),
                            F.lit(None).cast("string").alias("POSTCODE"),
                            F.struct(F.col("_rating").alias("rating")).alias("_cert"))
               .unionByName(sales.select(KEY, "_date", F.lit(1).alias("_kind"), SALE_ID, "POSTCODE",
                                         F.lit(None).cast("struct<rating:string>").alias("_cert")))
               .withColumn("_bucket", F.trunc("_date", "month")))
    scanned = previous_in_group(stacked, [KEY], ["_date", "_kind", SALE_ID], "_bucket", "_cert", "_asof")
    return scanned.filter(F.col("_kind") == 1).select(
        SALE_ID, "POSTCODE", F.col("_date").alias("DATE_OF_TRANSFER"), F.col("_asof.rating").alias("rating"))


def rating_mix(rated: DataFrame) -> DataFrame:
    """Sales per district, year and rating, with each rating's share of the
    district-year (a null rating means no certificate by the sale date)."""
    groups = rated.groupBy(postcode_district("POSTCODE").alias("PARTIAL_POSTCODE"),
                           F.year("DATE_OF_TRANSFER").alias("year"), "rating").agg(
        F.count(F.lit(1)).alias("sales"))
    # After the aggregation a district-year holds at most one row per rating,
    # so the window over it is small.
    total = F.sum("sales").over(Window.partitionBy("PARTIAL_POSTCODE", "year"))
    return groups.withColumn("share", F.col("sales") / total)


def unmatched_reasons(staged_sales: DataFrame, staged_certificates: DataFrame, near: int = 2) -> DataFrame:
    """Why each unmatched sale (one per id) found no certificate, first match
    wins: 'no_postcode'; 'town_suffix' (the second pass recovers it);
    'no_certificate_in_postcode'; 'near_key' (a same-postcode key within
    ``near`` edits); else 'other'. ``nearest_distance`` is the smallest edit
    distance to a same-postcode key, null when there is none.
    """
    lookup = area_lookup(staged_certificates)
    unmatched = unmatched_sales(staged_sales, lookup)
    sales = unmatched.select(SALE_ID, KEY, "POSTCODE").distinct()
    second = town_suffix_lookup(staged_sales, staged_certificates).select(KEY, F.lit(True).alias("_second"))
    nearest = (nearest_certificate_keys(unmatched, staged_certificates, lookup)
               .groupBy(SALE_ID).agg(F.min("distance").alias("nearest_distance")))
    joined = sales.join(second, KEY, "left").join(nearest, SALE_ID, "left")
    reason = (F.when(F.col("POSTCODE").isNull(), F.lit("no_postcode"))
              .when(F.col("_second"), F.lit("town_suffix"))
              .when(F.col("nearest_distance").isNull(), F.lit("no_certificate_in_postcode"))
              .when(F.col("nearest_distance") <= near, F.lit("near_key"))
              .otherwise(F.lit("other")))
    return joined.select(SALE_ID, "POSTCODE", reason.alias("reason"), "nearest_distance")


# --- jobs over a data folder -------------------------------------------------

def _linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_sales(staged_sales_from_tables(spark, data_dir), lookup_from_tables(spark, data_dir))


def _unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_sales(staged_sales_from_tables(spark, data_dir), lookup_from_tables(spark, data_dir))


def match_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope sales counted by whether their address found a certificate."""
    return match_counts(_linked(spark, data_dir))


def match_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of in-scope sales whose address found a certificate."""
    return match_rate(_linked(spark, data_dir))


def match_rate_log_job(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None,
                       log_dir: str | None = None) -> DataFrame:
    """The run-log line for this load; appended to ``log_dir`` (earlier lines kept)."""
    run_at = run_at or dt.datetime.now()
    log_dir = log_dir or work_dir(spark, "run-log")
    rate = match_rate(_linked(spark, data_dir)).first()["rate"]
    row = spark.range(1).select(F.date_trunc("second", F.lit(run_at)).alias("run_at"),
                                F.lit(rate).cast("double").alias("rate"))
    row = row.withColumn("line", metric_line("run_at", "rate"))
    append_log_lines(spark, row.select("line"), log_dir)
    return row


def match_rate_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rate per postcode district and property type."""
    return match_rate_by(_linked(spark, data_dir),
                         postcode_district("POSTCODE").alias("PARTIAL_POSTCODE"),
                         decode_property_type("PROPERTY_TYPE").alias("PROPERTY_TYPE"))


def match_rate_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rate per year of transfer."""
    return match_rate_by(_linked(spark, data_dir),
                         F.year(transfer_date("DATE_OF_TRANSFER")).alias("year"))


def unmatched_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope sales whose address key has no in-scope certificate."""
    return _unmatched(spark, data_dir)


def unmatched_sample_fraction_job(spark: SparkSession, data_dir: str, target: int = 1000) -> DataFrame:
    """Sampling fraction expected to draw about a thousand unmatched sales."""
    return sample_fraction(_unmatched(spark, data_dir), target)


def sample_unmatched_job(spark: SparkSession, data_dir: str, target: int = 1000, seed: int = 3) -> DataFrame:
    """A seeded sample with replacement sized to draw about ``target`` misses."""
    population = stored(_unmatched(spark, data_dir), "unmatched-sales")
    fraction = sample_fraction(population, target).first()["fraction"]
    return drawn_with_replacement(population, float(fraction or 0), seed)


def inspect_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unmatched sale beside the certificate keys of its postcode."""
    certs = staged_certificates_from_tables(spark, data_dir)
    lookup = area_lookup(certs)
    unmatched = unmatched_sales(staged_sales_from_tables(spark, data_dir), lookup)
    return inspect_unmatched(unmatched, certs, lookup)


def nearest_certificate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched sale, the same-postcode certificate keys closest by edit distance."""
    certs = staged_certificates_from_tables(spark, data_dir)
    lookup = area_lookup(certs)
    unmatched = unmatched_sales(staged_sales_from_tables(spark, data_dir), lookup)
    return nearest_certificate_keys(unmatched, certs, lookup)


def second_pass_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recovered by matching again without a trailing town name."""
    return second_pass_match(staged_sales_from_tables(spark, data_dir),
                             staged_certificates_from_tables(spark, data_dir))


def asof_certificate_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's area from the latest certificate lodged by its transfer date."""
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"))
    return asof_area(staged_sales_from_tables(spark, data_dir),
                     read_table(spark, data_dir, "certificates"), allowed)


def address_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address keys shared by more than one distinct address."""
    return address_key_collisions(read_table(spark, data_dir, "price_paid"))


def certificate_area_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificate keys whose in-scope certificates disagree on area."""
    return certificate_area_conflicts(staged_certificates_from_tables(spark, data_dir))


def certificates_for_address_job(spark: SparkSession, data_dir: str,
                                 key: str = "flat1aldertowerkestrelwharfqa11aa") -> DataFrame:
    """Every certificate row (repeats kept) whose address key equals ``key``."""
    certs = read_table(spark, data_dir, "certificates")
    cols = ["LMK_KEY", "dataset", "LOCAL_AUTHORITY", "ADDRESS", "POSTCODE", AREA, "LODGEMENT_DATE"]
    return with_certificate_key(certs.select(*cols)).filter(F.col(KEY) == F.lit(key))


def postcode_sales_snapshot_job(spark: SparkSession, data_dir: str, postcode: str = "QA1 1AA",
                                out_dir: str | None = None) -> DataFrame:
    """Joined sales of one postcode before decoding, saved as one CSV file.

    Only certificate keys ending in the sale postcode's compact form can equal
    a sale key of that postcode, so the lookup is pruned to those before the
    aggregation.
    """
    out_dir = out_dir or work_dir(spark, "postcode-sales")
    sales = staged_sales_from_tables(spark, data_dir).filter(F.col("POSTCODE") == F.lit(postcode))
    suffix = postcode.lower().replace(" ", "").replace(",", "")
    certs = staged_certificates_from_tables(spark, data_dir)
    certs = with_certificate_key(certs).filter(F.col(KEY).endswith(suffix)).drop(KEY)
    linked = link_sales(sales, area_lookup(certs))
    snapshot = linked.select(KEY, *SALE_COLUMNS, F.col("matched_area").alias(AREA))
    write_csv_files(snapshot, out_dir, 1)
    return read_csv_files(spark, out_dir, snapshot.schema)


def postcode_certificate_snapshot_job(spark: SparkSession, data_dir: str, text: str = "QA1 1AA",
                                      out_dir: str | None = None) -> DataFrame:
    """Staged certificates whose POSTCODE contains ``text``, with parsed area and
    key, saved as one CSV file."""
    out_dir = out_dir or work_dir(spark, "postcode-certificates")
    certs = staged_certificates_from_tables(spark, data_dir).filter(F.col("POSTCODE").contains(text))
    snapshot = certs.select("ADDRESS", "POSTCODE", parse_area_or_zero(AREA).alias(AREA),
                            address_key("ADDRESS", "POSTCODE").alias(KEY))
    write_csv_files(snapshot, out_dir, 1)
    return read_csv_files(spark, out_dir, snapshot.schema)


def second_pass_enrich_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales with the second matching pass applied."""
    return second_pass_enrich(staged_sales_from_tables(spark, data_dir),
                              staged_certificates_from_tables(spark, data_dir))


def energy_rating_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per district, year and energy rating at the time of sale."""
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"))
    rated = rating_at_sale(staged_sales_from_tables(spark, data_dir),
                           read_table(spark, data_dir, "certificates"), allowed)
    return rating_mix(rated)


def unmatched_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each in-scope unmatched sale found no certificate."""
    return unmatched_reasons(staged_sales_from_tables(spark, data_dir),
                             staged_certificates_from_tables(spark, data_dir))


# --- expected results as DuckDB SQL, for the tests -------------------------


_SALE_KEY_SQL = sql_address_key("SAON", "PAON", "STREET", "POSTCODE")
_CERT_KEY_SQL = sql_address_key("ADDRESS", "POSTCODE")

LINKED_SALES_SQL = f"""
SELECT s.*, {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')} AS key,
       l.TOTAL_FLOOR_AREA AS matched_area, l.key IS NOT NULL AS is_match
FROM ({STAGED_SALES_SQL}) s
LEFT JOIN ({AREA_LOOKUP_SQL}) l ON l.key = {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')}
"""

MATCH_COUNTS_SQL = f"SELECT is_match, count(*) AS count FROM ({LINKED_SALES_SQL}) GROUP BY is_match"

MATCH_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE is_match) AS matched, count(*) AS total,
       CAST(count(*) FILTER (WHERE is_match) AS DOUBLE) / nullif(count(*), 0) AS rate
FROM ({LINKED_SALES_SQL})
"""

MATCH_RATE_BY_DISTRICT_SQL = f"""
SELECT split_part(POSTCODE, ' ', 1) AS PARTIAL_POSTCODE,
       CASE PROPERTY_TYPE WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached'
            WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flats/Maisonettes' WHEN 'O' THEN 'Other'
            ELSE PROPERTY_TYPE END AS PROPERTY_TYPE,
       count(*) AS total, count(*) FILTER (WHERE is_match) AS matched,
       CAST(count(*) FILTER (WHERE is_match) AS DOUBLE) / count(*) AS rate
FROM ({LINKED_SALES_SQL}) GROUP BY 1, 2
"""

MATCH_RATE_BY_YEAR_SQL = f"""
SELECT CAST(year(CAST(try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
       count(*) AS total, count(*) FILTER (WHERE is_match) AS matched,
       CAST(count(*) FILTER (WHERE is_match) AS DOUBLE) / count(*) AS rate
FROM ({LINKED_SALES_SQL}) GROUP BY 1
"""

UNMATCHED_SALES_SQL = f"""
SELECT TRANSACTION_UNIQUE_IDENTIFIER, PRICE, DATE_OF_TRANSFER, POSTCODE, PROPERTY_TYPE, OLD_NEW,
       DURATION, PAON, SAON, STREET, LOCALITY, TOWN_CITY, DISTRICT, COUNTY, PPD_CATEGORY_TYPE,
       RECORD_STATUS_MONTHLY_FILE_ONLY, key
FROM ({LINKED_SALES_SQL}) WHERE NOT is_match
"""

UNMATCHED_SAMPLE_FRACTION_SQL = f"""
SELECT count(*) AS unmatched, 1000.0 / nullif(count(*), 0) AS fraction FROM ({UNMATCHED_SALES_SQL})
"""

INSPECT_UNMATCHED_SQL = f"""
WITH u AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, key AS sale_key,
                  replace(lower(POSTCODE), ' ', '') AS pc FROM ({UNMATCHED_SALES_SQL})),
     c AS (SELECT DISTINCT replace(lower(POSTCODE), ' ', '') AS pc, {_CERT_KEY_SQL} AS candidate_key
           FROM ({STAGED_CERTIFICATES_SQL}) WHERE POSTCODE IS NOT NULL),
     l AS ({AREA_LOOKUP_SQL})
SELECT u.TRANSACTION_UNIQUE_IDENTIFIER, u.sale_key, c.candidate_key, l.TOTAL_FLOOR_AREA AS candidate_area
FROM u LEFT JOIN c ON u.pc = c.pc LEFT JOIN l ON l.key = c.candidate_key
"""

NEAREST_CERTIFICATE_KEY_SQL = f"""
WITH p AS (SELECT TRANSACTION_UNIQUE_IDENTIFIER, sale_key, candidate_key,
                  CAST(levenshtein(replace(sale_key, chr(160), chr(1)),
                                   replace(candidate_key, chr(160), chr(1))) AS INTEGER) AS distance
           FROM ({INSPECT_UNMATCHED_SQL}) WHERE candidate_key IS NOT NULL)
SELECT * FROM p
WHERE distance = (SELECT min(distance) FROM p q
                  WHERE q.TRANSACTION_UNIQUE_IDENTIFIER = p.TRANSACTION_UNIQUE_IDENTIFIER)
"""

SECOND_PASS_MATCH_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
     c AS ({STAGED_CERTIFICATES_SQL}),
     towns AS (SELECT DISTINCT lower(trim(TOWN_CITY)) AS town FROM s),
     second AS (
       SELECT {sql_address_key("regexp_replace(ADDRESS, ',[^,]*$', '')", 'POSTCODE')} AS key,
              max(coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0)) AS area
       FROM c WHERE ADDRESS LIKE '%,%'
         AND lower(trim(regexp_extract(ADDRESS, ',([^,]*)$', 1))) IN (SELECT town FROM towns)
       GROUP BY 1),
     first AS ({AREA_LOOKUP_SQL}),
     sk AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, {_SALE_KEY_SQL} AS key FROM s)
SELECT sk.TRANSACTION_UNIQUE_IDENTIFIER,
       CASE WHEN f.key IS NOT NULL THEN 1 WHEN x.key IS NOT NULL THEN 2 END AS match_pass,
       coalesce(CASE WHEN f.key IS NOT NULL THEN f.TOTAL_FLOOR_AREA ELSE x.area END, 0) AS TOTAL_FLOOR_AREA
FROM sk LEFT JOIN first f ON f.key = sk.key LEFT JOIN second x ON x.key = sk.key
"""

ASOF_CERTIFICATE_AREA_SQL = f"""
WITH s AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, {_SALE_KEY_SQL} AS key,
                  CAST(try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE) AS d
           FROM ({STAGED_SALES_SQL})),
     c AS (SELECT {_CERT_KEY_SQL} AS key,
                  CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE) AS lodged,
                  coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS area
           FROM certificates
           WHERE LOCAL_AUTHORITY IN (SELECT Code FROM authority_codes WHERE region = 'London')),
     best AS (SELECT s.TRANSACTION_UNIQUE_IDENTIFIER, max(c.lodged) AS lodged
              FROM s JOIN c ON c.key = s.key AND c.lodged <= s.d GROUP BY 1)
SELECT s.TRANSACTION_UNIQUE_IDENTIFIER, s.d AS DATE_OF_TRANSFER, b.lodged,
       (SELECT max(c.area) FROM c WHERE c.key = s.key AND c.lodged = b.lodged) AS TOTAL_FLOOR_AREA
FROM s LEFT JOIN best b ON b.TRANSACTION_UNIQUE_IDENTIFIER = s.TRANSACTION_UNIQUE_IDENTIFIER
"""

ADDRESS_KEY_COLLISIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM price_paid)
SELECT {_SALE_KEY_SQL} AS key,
       count(DISTINCT (SAON, PAON, STREET, POSTCODE)) AS addresses,
       count(DISTINCT TRANSACTION_UNIQUE_IDENTIFIER) AS sales
FROM r GROUP BY 1 HAVING count(DISTINCT (SAON, PAON, STREET, POSTCODE)) >= 2
"""

CERTIFICATE_AREA_CONFLICTS_SQL = f"""
WITH k AS (SELECT {_CERT_KEY_SQL} AS key, coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS area
           FROM ({STAGED_CERTIFICATES_SQL}))
SELECT key, count(*) AS certificates, count(DISTINCT area) AS distinct_areas,
       min(area) AS min_area, max(area) AS max_area
FROM k GROUP BY key HAVING count(DISTINCT area) >= 2
"""

CERTIFICATES_FOR_ADDRESS_SQL = f"""
SELECT LMK_KEY, dataset, LOCAL_AUTHORITY, ADDRESS, POSTCODE, TOTAL_FLOOR_AREA, LODGEMENT_DATE,
       {_CERT_KEY_SQL} AS key
FROM certificates WHERE {_CERT_KEY_SQL} = 'flat1aldertowerkestrelwharfqa11aa'
"""

POSTCODE_SALES_SNAPSHOT_SQL = f"""
SELECT key, TRANSACTION_UNIQUE_IDENTIFIER, PRICE, DATE_OF_TRANSFER, POSTCODE, PROPERTY_TYPE, OLD_NEW,
       DURATION, PAON, SAON, STREET, LOCALITY, TOWN_CITY, DISTRICT, COUNTY, PPD_CATEGORY_TYPE,
       RECORD_STATUS_MONTHLY_FILE_ONLY, matched_area AS TOTAL_FLOOR_AREA
FROM ({LINKED_SALES_SQL}) WHERE POSTCODE = 'QA1 1AA'
"""

POSTCODE_CERTIFICATE_SNAPSHOT_SQL = f"""
SELECT ADDRESS, POSTCODE, coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS TOTAL_FLOOR_AREA,
       {_CERT_KEY_SQL} AS key
FROM ({STAGED_CERTIFICATES_SQL}) WHERE POSTCODE LIKE '%QA1 1AA%'
"""

SECOND_PASS_ENRICH_SALES_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
     c AS ({STAGED_CERTIFICATES_SQL}),
     towns AS (SELECT DISTINCT lower(trim(TOWN_CITY)) AS town FROM s),
     second AS (
       SELECT {sql_address_key("regexp_replace(ADDRESS, ',[^,]*$', '')", 'POSTCODE')} AS key,
              max(coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0)) AS area
       FROM c WHERE ADDRESS LIKE '%,%'
         AND lower(trim(regexp_extract(ADDRESS, ',([^,]*)$', 1))) IN (SELECT town FROM towns)
       GROUP BY 1),
     first AS ({AREA_LOOKUP_SQL})
SELECT s.TRANSACTION_UNIQUE_IDENTIFIER,
       try_cast(s.PRICE AS DOUBLE) AS PRICE,
       CAST(try_strptime(substr(s.DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE) AS DATE_OF_TRANSFER,
       s.POSTCODE,
       CASE s.PROPERTY_TYPE WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached'
            WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flats/Maisonettes' WHEN 'O' THEN 'Other'
            ELSE s.PROPERTY_TYPE END AS PROPERTY_TYPE,
       CASE s.OLD_NEW WHEN 'Y' THEN 'newly built' WHEN 'N' THEN 'old' ELSE s.OLD_NEW END AS OLD_NEW,
       CASE s.DURATION WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE s.DURATION END AS DURATION,
       s.PAON, s.SAON, s.STREET, s.LOCALITY, s.TOWN_CITY, s.DISTRICT, s.COUNTY,
       s.PPD_CATEGORY_TYPE, s.RECORD_STATUS_MONTHLY_FILE_ONLY,
       coalesce(f.TOTAL_FLOOR_AREA, x.area, 0) AS TOTAL_FLOOR_AREA,
       split_part(s.POSTCODE, ' ', 1) AS PARTIAL_POSTCODE,
       CASE WHEN f.key IS NOT NULL THEN 1 WHEN x.key IS NOT NULL THEN 2 END AS match_pass
FROM s LEFT JOIN first f ON f.key = {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')}
       LEFT JOIN second x ON x.key = {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')}
"""

ENERGY_RATING_BY_DISTRICT_SQL = f"""
WITH s AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, POSTCODE, {_SALE_KEY_SQL} AS key,
                  CAST(try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE) AS d
           FROM ({STAGED_SALES_SQL})),
     c AS (SELECT {_CERT_KEY_SQL} AS key, CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE) AS lodged,
                  LMK_KEY, CURRENT_ENERGY_RATING
           FROM certificates
           WHERE LOCAL_AUTHORITY IN (SELECT Code FROM authority_codes WHERE region = 'London')),
     best AS (SELECT s.TRANSACTION_UNIQUE_IDENTIFIER, max(c.lodged) AS lodged
              FROM s JOIN c ON c.key = s.key AND c.lodged <= s.d GROUP BY 1),
     rated AS (
       SELECT s.POSTCODE, s.d,
              (SELECT c.CURRENT_ENERGY_RATING FROM c WHERE c.key = s.key AND c.lodged = b.lodged
               ORDER BY c.LMK_KEY DESC LIMIT 1) AS rating
       FROM s LEFT JOIN best b ON b.TRANSACTION_UNIQUE_IDENTIFIER = s.TRANSACTION_UNIQUE_IDENTIFIER
       WHERE s.d IS NOT NULL),
     g AS (SELECT split_part(POSTCODE, ' ', 1) AS PARTIAL_POSTCODE, CAST(year(d) AS INTEGER) AS year, rating,
                  count(*) AS sales FROM rated GROUP BY 1, 2, 3)
SELECT PARTIAL_POSTCODE, year, rating, sales,
       CAST(sales AS DOUBLE) / sum(sales) OVER (PARTITION BY PARTIAL_POSTCODE, year) AS share
FROM g
"""

UNMATCHED_REASONS_SQL = f"""
WITH u AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, key, POSTCODE FROM ({UNMATCHED_SALES_SQL})),
     sp AS (SELECT TRANSACTION_UNIQUE_IDENTIFIER, match_pass FROM ({SECOND_PASS_MATCH_SQL})),
     nk AS (SELECT TRANSACTION_UNIQUE_IDENTIFIER, min(distance) AS nearest_distance
            FROM ({NEAREST_CERTIFICATE_KEY_SQL}) GROUP BY 1)
SELECT u.TRANSACTION_UNIQUE_IDENTIFIER, u.POSTCODE,
       CASE WHEN u.POSTCODE IS NULL THEN 'no_postcode'
            WHEN sp.match_pass = 2 THEN 'town_suffix'
            WHEN nk.nearest_distance IS NULL THEN 'no_certificate_in_postcode'
            WHEN nk.nearest_distance <= 2 THEN 'near_key'
            ELSE 'other' END AS reason,
       nk.nearest_distance
FROM u LEFT JOIN sp ON sp.TRANSACTION_UNIQUE_IDENTIFIER = u.TRANSACTION_UNIQUE_IDENTIFIER
       LEFT JOIN nk ON nk.TRANSACTION_UNIQUE_IDENTIFIER = u.TRANSACTION_UNIQUE_IDENTIFIER
"""
