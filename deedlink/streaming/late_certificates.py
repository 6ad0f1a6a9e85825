"""Floor areas of monthly sales while sales and certificates both arrive as streams.

A certificate may come before or after the sale of its address. Both streams are
therefore gathered by address key in Spark's aggregation state: the sale lines,
the certificates' ids and their largest area. Whenever a batch brings either for
an address, its sales are written again with the batch's number, and readers take
each line's last version. A batch that is run again after a stop writes the same
rows, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import CERTIFICATE_KEY_PARTS, SALE_ID
from deedlink.functions import address_key, parse_area_or_zero
from deedlink.operators.lookup import semi_allowlist
from deedlink.plans.feed import PARSED_UPDATES_SQL
from deedlink.plans.linking import AREA, KEY, SQL_AREA, sql_address_key, with_sale_key
from deedlink.plans.staging import allowed_authorities, in_scope
from deedlink.sources.tables import read_table, table_path
from deedlink.sources.updates import parse_update_lines
from deedlink.streaming.updates import StreamPaths, read_update_stream, run_to_end

CERTIFICATE_STREAM_SCHEMA = "LMK_KEY string, LOCAL_AUTHORITY string, ADDRESS string, POSTCODE string, TOTAL_FLOOR_AREA string"


def read_certificate_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Certificate files arriving in ``source_dir`` (Parquet)."""
    reader = spark.readStream.schema(CERTIFICATE_STREAM_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def follow_areas(lines: DataFrame, certificates: DataFrame, allowed: DataFrame, paths: StreamPaths) -> None:
    """Process what has arrived of both streams, keeping every in-scope sale line's area up to date.

    Progress and state live in ``paths.checkpoint``, so the next call goes on
    where this one stopped. Read the result with ``read_followed_areas``.
    """
    no_id, no_area = F.lit(None).cast("string"), F.lit(None).cast("int")
    sales = with_sale_key(parse_update_lines(lines).filter(in_scope())).select(
        KEY, F.struct("line_id", SALE_ID).alias("sale"), no_id.alias("certificate"), no_area.alias("area"))
    lodged = semi_allowlist(certificates, allowed, "LOCAL_AUTHORITY", "Code").select(
        address_key(*CERTIFICATE_KEY_PARTS).alias(KEY), F.lit(None).cast(f"struct<line_id:bigint,{SALE_ID}:string>").alias("sale"),
        F.col("LMK_KEY").alias("certificate"), parse_area_or_zero(AREA).alias("area"))
    # Lines have distinct ids, so a set of them is as good as a list.
    state = sales.unionByName(lodged).groupBy(KEY).agg(
        F.collect_set("sale").alias("sales"), F.size(F.collect_set("certificate")).cast("bigint").alias("certificates"),
        F.coalesce(F.max("area"), F.lit(0)).alias(AREA))
    changed = state.select(F.explode("sales").alias("sale"), "certificates", AREA).select("sale.*", "certificates", AREA)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(paths.output)

    run_to_end(changed.writeStream.outputMode("update").foreachBatch(append)
               .option("checkpointLocation", f"{paths.checkpoint}/areas").trigger(availableNow=True).start())


def read_followed_areas(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each sale line with the number of its address's certificates and their largest area, as last written."""
    versions = spark.read.parquet(paths.output)
    last = versions.groupBy("line_id").agg(F.max_by(F.struct(SALE_ID, "certificates", AREA), "batch_id").alias("last"))
    return last.select("line_id", "last.*")


def stream_late_certificates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the monthly sale lines, with lines and certificates read as streams."""
    paths = StreamPaths.fresh(spark, "late-certificates")
    follow_areas(read_update_stream(spark, table_path(data_dir, "price_paid_updates") + "*"),
                 read_certificate_stream(spark, table_path(data_dir, "certificates") + "*"),
                 allowed_authorities(read_table(spark, data_dir, "authority_codes")), paths)
    return read_followed_areas(spark, paths)


# --- expected results as DuckDB SQL, for the tests -------------------------

LATE_CERTIFICATES_SQL = f"""
WITH s AS (SELECT line_id, {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')} AS key, TRANSACTION_UNIQUE_IDENTIFIER
           FROM ({PARSED_UPDATES_SQL}) WHERE COUNTY = 'GREATER LONDON' AND DATE_OF_TRANSFER >= '2010-01-01'),
c AS (SELECT {sql_address_key('ADDRESS', 'POSTCODE')} AS key, count(DISTINCT LMK_KEY) AS certificates,
             max(coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0)) AS area
      FROM certificates WHERE LOCAL_AUTHORITY IN (SELECT Code FROM authority_codes WHERE region = 'London') GROUP BY 1)
SELECT line_id, TRANSACTION_UNIQUE_IDENTIFIER, coalesce(certificates, 0) AS certificates,
       coalesce(area, 0) AS TOTAL_FLOOR_AREA
FROM s LEFT JOIN c USING (key)
"""
