"""Preparing the inputs of a load: which archives to fetch, which columns they
carry, which authorities are in scope, and what the staging store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import CERTIFICATE_FAMILIES, REQUIRED_CERTIFICATE_COLUMNS
from deedlink.functions import address_key, archive_year, clean_label, dataset_family, dataset_year, parse_area, path_segment, top_folder
from deedlink.operators.lookup import checked_broadcast, flag_membership
from deedlink.operators.ordered import with_dense_ids
from deedlink.plans.staging import allowed_authorities, staged_certificates_from_tables
from deedlink.sources.html import html_table_rows
from deedlink.sources.manifest import manifest_file_names
from deedlink.sources.tables import read_table
from deedlink.plans.linking import SQL_AREA, STAGED_CERTIFICATES_SQL, sql_address_key

BOROUGH_PAGE_URL = "https://wiki.example.test/borough-list"
STAGING_FOLDER = "epc-staging"


def select_archives(names: DataFrame, min_year: int = 2010) -> DataFrame:
    """Dated archive names ('-20' in the name) with a year from ``min_year`` on."""
    dated = names.filter(F.col("file").contains("-20")).withColumn("year", archive_year("file"))
    return dated.filter(F.col("year") >= min_year)


def scraped_names(table_rows: DataFrame) -> DataFrame:
    """First data cell of each scraped row, raw and cleaned."""
    rows = table_rows.filter(F.size("cells") > 0)
    return rows.select("row_no", F.col("cells")[0].alias("raw_name")).withColumn(
        "cleaned_name", clean_label("raw_name"))


def build_allowlist(table_rows: DataFrame, authority_codes: DataFrame) -> DataFrame:
    """Codes whose description equals a cleaned scraped name exactly."""
    codes = checked_broadcast(authority_codes.select("Code", "Description"))
    names = scraped_names(table_rows)
    return names.join(codes, names["cleaned_name"] == codes["Description"], "inner").select("Code", "Description")


def dropped_names(table_rows: DataFrame, authority_codes: DataFrame) -> DataFrame:
    """Scraped names that match no description and would silently drop out."""
    codes = checked_broadcast(authority_codes.select("Description"))
    names = scraped_names(table_rows)
    return names.join(codes, names["cleaned_name"] == codes["Description"], "left_anti")


def columns_by_file(headers: DataFrame) -> DataFrame:
    """One row per column position of each archive's header line (1-based)."""
    return headers.select("dataset", F.posexplode(F.split("header", ",", -1)).alias("_pos", "col")).select(
        "dataset", (F.col("_pos") + 1).cast("int").alias("position"), "col")


def missing_columns(headers: DataFrame, required: list[str] = REQUIRED_CERTIFICATE_COLUMNS) -> DataFrame:
    """Required columns each archive lacks (exact, case-sensitive names)."""
    wanted = headers.select("dataset", F.explode(F.array(*[F.lit(c) for c in required])).alias("col"))
    present = columns_by_file(headers).select("dataset", "col")
    return wanted.join(present, ["dataset", "col"], "left_anti")


def presence_matrix(headers: DataFrame) -> DataFrame:
    """Per column name, true for each family carrying it, otherwise null."""
    cols = columns_by_file(headers).withColumn("_family", dataset_family("dataset"))
    names = ["in_domestic", "in_non_domestic", "in_display"]
    aggs = [F.max(F.when(F.col("_family") == fam, F.lit(True))).alias(n)
            for fam, n in zip(CERTIFICATE_FAMILIES, names)]
    return cols.groupBy("col").agg(*aggs)


def column_union(headers: DataFrame) -> DataFrame:
    """Distinct column names numbered by first appearance, families in order
    domestic, non-domestic, display, then by year, then header position.

    Numbering uses a distributed sort plus the dense-id operator, never a
    single-partition window.
    """
    family_rank = F.coalesce(*[F.when(dataset_family("dataset") == f, F.lit(i))
                               for i, f in enumerate(CERTIFICATE_FAMILIES)], F.lit(len(CERTIFICATE_FAMILIES)))
    cols = columns_by_file(headers).select(
        "col", F.struct(family_rank.alias("f"), dataset_year("dataset").alias("y"),
                        F.col("dataset").alias("d"), F.col("position").alias("p")).alias("_at"))
    firsts = cols.groupBy("col").agg(F.min("_at").alias("_first")).orderBy("_first")
    numbered = with_dense_ids(firsts, "_n", 1)
    return numbered.select("col", F.col("_n").cast("int").alias("ordinal"))


def objects_under(objects: DataFrame, folder: str = STAGING_FOLDER) -> DataFrame:
    """Objects whose path contains ``folder`` (case-sensitive), empty ones included."""
    return objects.filter(F.col("object_name").contains(folder)).select("object_name", "size_bytes", "modified_at")


def discover_datasets(objects: DataFrame, folder: str = STAGING_FOLDER) -> DataFrame:
    """Distinct second path segments of the staged certificate objects."""
    seg = path_segment("object_name", 2)
    return objects_under(objects, folder).select(seg.alias("dataset")).filter(F.col("dataset") != "").distinct()


def object_summary(objects: DataFrame) -> DataFrame:
    """Objects, empty objects, bytes and latest change per top-level folder."""
    return objects.groupBy(top_folder("object_name").alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"))


def counts_by_dataset(certificates: DataFrame, allowed: DataFrame) -> DataFrame:
    """Rows, distinct certificates, kept rows and kept rows with a readable area per dataset."""
    flagged = flag_membership(certificates, allowed, "LOCAL_AUTHORITY", "Code", "_kept")
    return flagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("LMK_KEY").alias("certificates"),
        F.count_if(F.col("_kept")).alias("kept"),
        F.count_if(F.col("_kept") & parse_area("TOTAL_FLOOR_AREA").isNotNull()).alias("readable_area"))


def authority_coverage(certificates: DataFrame, authority_codes: DataFrame, region: str = "London") -> DataFrame:
    """Certificates per authority code, its description and whether staging keeps it.
    Counting happens before the (small) join to the code table."""
    counts = certificates.groupBy("LOCAL_AUTHORITY").agg(F.count(F.lit(1)).alias("certificates"))
    codes = checked_broadcast(authority_codes.select(
        F.col("Code").alias("LOCAL_AUTHORITY"), "Description", (F.col("region") == region).alias("_kept")))
    joined = counts.join(codes, "LOCAL_AUTHORITY", "left")
    return joined.select("LOCAL_AUTHORITY", "Description",
                         F.coalesce(F.col("_kept"), F.lit(False)).alias("kept"), "certificates")


def lodgement_volume(certificates: DataFrame, authority_codes: DataFrame) -> DataFrame:
    """Distinct certificates lodged per month, family and authority region (null
    for codes not in the table), with the number of distinct address keys."""
    codes = checked_broadcast(authority_codes.select(F.col("Code").alias("LOCAL_AUTHORITY"), "region"))
    # Rows of one LMK_KEY are copies, so repeats are removed over the used columns.
    used = certificates.select("LMK_KEY", "LODGEMENT_DATE", "dataset", "LOCAL_AUTHORITY", "ADDRESS", "POSTCODE")
    rows = (used.distinct()
            .select(F.trunc(F.try_to_date("LODGEMENT_DATE", "yyyy-MM-dd"), "month").alias("month"),
                    dataset_family("dataset").alias("family"), "LOCAL_AUTHORITY",
                    address_key("ADDRESS", "POSTCODE").alias("_key"))
            .filter(F.col("month").isNotNull()))
    joined = rows.join(codes, "LOCAL_AUTHORITY", "left")
    return joined.groupBy("month", "family", "region").agg(
        F.count(F.lit(1)).alias("certificates"), F.count_distinct("_key").alias("addresses"))


# --- jobs over a data folder -------------------------------------------------

def manifest_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file name each archive manifest lists."""
    return manifest_file_names(read_table(spark, data_dir, "archive_manifest"))


def select_archives_job(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Dated archives from 2010 on that a full load fetches, with their year."""
    return select_archives(manifest_files_job(spark, data_dir), min_year)


def page_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first table of every stored page, with the header texts."""
    return html_table_rows(read_table(spark, data_dir, "web_pages")).drop("row_headers")


def field_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, definition) from rows holding a heading cell: the first th and the
    first td ('' when empty, null when the row has none)."""
    rows = html_table_rows(read_table(spark, data_dir, "web_pages"))
    with_term = rows.filter(F.size("row_headers") > 0)
    return with_term.select("page_id", "row_no", F.col("row_headers")[0].alias("term"),
                            F.get(F.col("cells"), 0).alias("definition"))


def _borough_rows(spark: SparkSession, data_dir: str, url: str) -> DataFrame:
    pages = read_table(spark, data_dir, "web_pages").filter(F.col("url") == url)
    return html_table_rows(pages)


def build_allowlist_job(spark: SparkSession, data_dir: str, url: str = BOROUGH_PAGE_URL) -> DataFrame:
    """Authority codes whose names appear, cleaned, on the borough page."""
    return build_allowlist(_borough_rows(spark, data_dir, url), read_table(spark, data_dir, "authority_codes"))


def dropped_boroughs_job(spark: SparkSession, data_dir: str, url: str = BOROUGH_PAGE_URL) -> DataFrame:
    """Borough names on the page that match no authority and would drop out."""
    return dropped_names(_borough_rows(spark, data_dir, url), read_table(spark, data_dir, "authority_codes"))


def certificate_columns_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of every certificate archive, by position."""
    return columns_by_file(read_table(spark, data_dir, "archive_headers"))


def missing_required_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns each certificate archive lacks."""
    return missing_columns(read_table(spark, data_dir, "archive_headers"))


def schema_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which certificate families carry each column name."""
    return presence_matrix(read_table(spark, data_dir, "archive_headers"))


def certificate_column_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every certificate column name once, numbered by first appearance."""
    return column_union(read_table(spark, data_dir, "archive_headers"))


def list_objects_job(spark: SparkSession, data_dir: str, folder: str = STAGING_FOLDER) -> DataFrame:
    """Staged objects whose path contains the certificate staging folder name."""
    return objects_under(read_table(spark, data_dir, "bucket_objects"), folder)


def discover_datasets_job(spark: SparkSession, data_dir: str, folder: str = STAGING_FOLDER) -> DataFrame:
    """Certificate dataset folders present in the staging store."""
    return discover_datasets(read_table(spark, data_dir, "bucket_objects"), folder)


def staged_object_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging store summarised by top-level folder."""
    return object_summary(read_table(spark, data_dir, "bucket_objects"))


def certificate_counts_by_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificate counts per source dataset, kept and readable."""
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"))
    return counts_by_dataset(read_table(spark, data_dir, "certificates"), allowed)


def authority_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates per authority code and whether staging keeps them."""
    return authority_coverage(read_table(spark, data_dir, "certificates"),
                              read_table(spark, data_dir, "authority_codes"))


def complete_certificates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged certificates with address, postcode and area all present."""
    return staged_certificates_from_tables(spark, data_dir).na.drop(
        "any", subset=["ADDRESS", "POSTCODE", "TOTAL_FLOOR_AREA"])


def dedupe_certificate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificate rows with exact repeats removed."""
    return read_table(spark, data_dir, "certificates").distinct()


def certificate_lodgement_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates and addresses lodged per month, family and region."""
    return lodgement_volume(read_table(spark, data_dir, "certificates"),
                            read_table(spark, data_dir, "authority_codes"))


# --- expected results as DuckDB SQL, for the tests -------------------------


MANIFEST_FILES_SQL = """
WITH f AS (SELECT manifest_id, json_extract(payload, '$.files') AS files FROM archive_manifest)
SELECT manifest_id, unnest(json_keys(files)) AS file FROM f WHERE json_type(files) = 'OBJECT'
UNION ALL
SELECT manifest_id, unnest(CAST(files AS VARCHAR[])) AS file FROM f WHERE json_type(files) = 'ARRAY'
"""

SELECT_ARCHIVES_SQL = f"""
SELECT * FROM (
  SELECT manifest_id, file,
         try_cast(split_part(left(replace(file, 'non-', 'non'), length(replace(file, 'non-', 'non')) - 4), '-', 2)
                  AS INTEGER) AS year
  FROM ({MANIFEST_FILES_SQL}) WHERE contains(file, '-20')) WHERE year >= 2010
"""

CERTIFICATE_COLUMNS_BY_FILE_SQL = """
SELECT dataset, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
       unnest(string_split(header, ',')) AS col
FROM archive_headers
"""

MISSING_REQUIRED_COLUMNS_SQL = f"""
SELECT h.dataset, r.col FROM archive_headers h,
  (VALUES ('LOCAL_AUTHORITY'), ('ADDRESS'), ('POSTCODE'), ('TOTAL_FLOOR_AREA')) r(col)
WHERE NOT EXISTS (SELECT 1 FROM ({CERTIFICATE_COLUMNS_BY_FILE_SQL}) c WHERE c.dataset = h.dataset AND c.col = r.col)
"""

SCHEMA_PRESENCE_SQL = f"""
WITH c AS (SELECT col, regexp_replace(dataset, '-[0-9]+$', '') AS fam FROM ({CERTIFICATE_COLUMNS_BY_FILE_SQL}))
SELECT col, bool_or(fam = 'domestic') FILTER (WHERE fam = 'domestic') AS in_domestic,
       bool_or(fam = 'non-domestic') FILTER (WHERE fam = 'non-domestic') AS in_non_domestic,
       bool_or(fam = 'display') FILTER (WHERE fam = 'display') AS in_display
FROM c GROUP BY col
"""

CERTIFICATE_COLUMN_UNION_SQL = f"""
WITH c AS (SELECT col, CASE regexp_replace(dataset, '-[0-9]+$', '') WHEN 'domestic' THEN 0
                  WHEN 'non-domestic' THEN 1 WHEN 'display' THEN 2 ELSE 3 END AS f,
                  CAST(regexp_extract(dataset, '-([0-9]+)$', 1) AS INTEGER) AS y, dataset, position
           FROM ({CERTIFICATE_COLUMNS_BY_FILE_SQL})),
firsts AS (SELECT col, min((f, y, dataset, position)) AS first FROM c GROUP BY col)
SELECT col, CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS ordinal FROM firsts
"""

LIST_OBJECTS_SQL = "SELECT object_name, size_bytes, modified_at FROM bucket_objects WHERE contains(object_name, 'epc-staging')"

DISCOVER_DATASETS_SQL = f"""
SELECT DISTINCT split_part(object_name, '/', 2) AS dataset FROM ({LIST_OBJECTS_SQL})
WHERE split_part(object_name, '/', 2) <> ''
"""

STAGED_OBJECT_SUMMARY_SQL = """
SELECT split_part(object_name, '/', 1) AS folder, count(*) AS objects,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, sum(size_bytes) AS total_bytes,
       max(modified_at) AS last_modified
FROM bucket_objects GROUP BY 1
"""

CERTIFICATE_COUNTS_BY_DATASET_SQL = f"""
WITH c AS (SELECT *, LOCAL_AUTHORITY IN (SELECT Code FROM authority_codes WHERE region = 'London') AS kept
           FROM certificates)
SELECT dataset, count(*) AS rows, count(DISTINCT LMK_KEY) AS certificates,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE kept AND ({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}) IS NOT NULL) AS readable_area
FROM c GROUP BY dataset
"""

AUTHORITY_COVERAGE_SQL = """
SELECT c.LOCAL_AUTHORITY, a.Description, coalesce(a.region = 'London', false) AS kept, count(*) AS certificates
FROM certificates c LEFT JOIN authority_codes a ON a.Code = c.LOCAL_AUTHORITY
GROUP BY 1, 2, 3
"""

COMPLETE_CERTIFICATES_SQL = f"""
SELECT * FROM ({STAGED_CERTIFICATES_SQL})
WHERE ADDRESS IS NOT NULL AND POSTCODE IS NOT NULL AND TOTAL_FLOOR_AREA IS NOT NULL
"""

DEDUPE_CERTIFICATE_ROWS_SQL = "SELECT DISTINCT * FROM certificates"

CERTIFICATE_LODGEMENT_VOLUME_SQL = """
WITH c AS (SELECT DISTINCT * FROM certificates),
r AS (SELECT CAST(date_trunc('month', CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE)) AS DATE) AS month,
             regexp_replace(dataset, '-[0-9]+$', '') AS family, a.region,
             """ + sql_address_key("c.ADDRESS", "c.POSTCODE") + """ AS key
      FROM c LEFT JOIN authority_codes a ON a.Code = c.LOCAL_AUTHORITY)
SELECT month, family, region, count(*) AS certificates, count(DISTINCT key) AS addresses
FROM r WHERE month IS NOT NULL GROUP BY 1, 2, 3
"""
