"""Monthly update lines as a stream: appends, the current sale table and a
running match rate, each surviving stops and restarts.

Progress lives in Structured Streaming checkpoints. Outputs go to sinks whose
result does not depend on batch boundaries or on a batch being replayed:

* the file sink commits each batch's files through its own log, so an
  appended row is written exactly once;
* the current sale table is a log of A, C and D lines (file sink) resolved
  per transaction id by the highest line id, which also makes replays
  harmless;
* running counts are Spark's aggregation state; each batch appends the
  changed totals tagged with its batch id, and the latest tag wins on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedlink.domain import ROW_ID, SALE_STATUS
from deedlink.plans.feed import current_sales
from deedlink.plans.linking import KEY, decode_and_type, link_sales, lookup_from_tables, with_sale_key
from deedlink.plans.staging import in_scope
from deedlink.session import path_exists, work_dir
from deedlink.sources.tables import read_table, table_path
from deedlink.sources.updates import parse_update_lines, quarantine_update_lines
from deedlink.plans.feed import PARSED_UPDATES_SQL
from deedlink.plans.linking import AREA_LOOKUP_SQL, sql_address_key

UPDATE_LINES_SCHEMA = "line_id bigint, release_month date, line string"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming pipeline: its output and its checkpoints."""
    output: str
    checkpoint: str
    quarantine: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = work_dir(spark, name)
        return cls(f"{root}/output", f"{root}/checkpoint", f"{root}/quarantine")


def read_update_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Update-line files arriving in ``source_dir`` (Parquet with line_id,
    release_month, line), optionally only names matching ``glob``."""
    reader = spark.readStream.schema(UPDATE_LINES_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has processed what had arrived; its failure is raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _quarantine(lines: DataFrame, paths: StreamPaths, name: str) -> StreamingQuery:
    return (quarantine_update_lines(lines).writeStream.format("parquet")
            .option("checkpointLocation", f"{paths.checkpoint}/{name}-quarantine")
            .trigger(availableNow=True).start(paths.quarantine))


def stored_id_base(spark: SparkSession, paths: StreamPaths, id_base: int) -> int:
    """The id offset of a pipeline, fixed when it first starts so a restart
    numbers rows exactly as the first run did."""
    marker = f"{paths.checkpoint}/id-base"
    if path_exists(spark, marker):
        return int(spark.read.json(marker).first()["id_base"])
    spark.createDataFrame([(id_base,)], "id_base bigint").write.mode("errorifexists").json(marker)
    return id_base


def incremental_refresh(spark: SparkSession, lines: DataFrame, lookup: DataFrame,
                        paths: StreamPaths, id_base: int = 0) -> None:
    """Append each newly arrived well-formed, in-scope line's enriched record
    to ``paths.output`` once; malformed lines go to ``paths.quarantine``.

    ``__index__`` is ``id_base + line_id``: distinct because line ids are, and
    stable across restarts. The lookup is a static frame joined to every
    batch.
    """
    base = stored_id_base(spark, paths, id_base)
    parsed = parse_update_lines(lines).filter(in_scope())
    linked = link_sales(parsed, lookup)
    rows = decode_and_type(linked.withColumn(ROW_ID, F.col("line_id") + F.lit(base)), keep=[ROW_ID])
    appends = (rows.writeStream.format("parquet")
               .option("checkpointLocation", f"{paths.checkpoint}/appends")
               .trigger(availableNow=True).start(paths.output))
    quarantine = _quarantine(lines, paths, "appends")
    run_to_end(appends)
    run_to_end(quarantine)


def log_sale_changes(spark: SparkSession, lines: DataFrame, paths: StreamPaths) -> None:
    """Append the A, C and D records of newly arrived lines to the change log."""
    parsed = parse_update_lines(lines).filter(F.col(SALE_STATUS).isin("A", "C", "D"))
    changes = (parsed.writeStream.format("parquet")
               .option("checkpointLocation", f"{paths.checkpoint}/changes")
               .trigger(availableNow=True).start(paths.output))
    quarantine = _quarantine(lines, paths, "changes")
    run_to_end(changes)
    run_to_end(quarantine)


def read_current_sales(spark: SparkSession, history: DataFrame, paths: StreamPaths) -> DataFrame:
    """The current sale table: the history with the logged changes applied."""
    if not path_exists(spark, paths.output):
        return current_sales(history, history.limit(0).withColumn("line_id", F.lit(0).cast("bigint")))
    return current_sales(history, spark.read.parquet(paths.output))


def compact_current_sales(spark: SparkSession, history: DataFrame, paths: StreamPaths,
                          snapshot_dir: str) -> DataFrame:
    """Fold the change log into a snapshot of the current sale table.

    The snapshot is written once to ``snapshot_dir`` together with the highest
    line id it includes; ``read_compacted_sales`` then applies only log rows
    after that id, so reads stop growing with the whole log's history.
    """
    # The id comes first and limits the snapshot, so changes that arrive
    # meanwhile are left for the next reading of the log.
    log = spark.read.parquet(paths.output)
    folded = log.agg(F.max("line_id")).first()[0]
    current = current_sales(history, log.filter(F.col("line_id") <= F.lit(folded)))
    current.write.mode("errorifexists").parquet(f"{snapshot_dir}/sales")
    spark.createDataFrame([(folded,)], "line_id bigint").write.mode("errorifexists").parquet(f"{snapshot_dir}/folded")
    return spark.read.parquet(f"{snapshot_dir}/sales")


def read_compacted_sales(spark: SparkSession, snapshot_dir: str, paths: StreamPaths) -> DataFrame:
    """The current sale table from a snapshot plus the log rows logged after it."""
    snapshot = spark.read.parquet(f"{snapshot_dir}/sales")
    folded = spark.read.parquet(f"{snapshot_dir}/folded").first()["line_id"]
    changes = spark.read.parquet(paths.output)
    if folded is not None:
        changes = changes.filter(F.col("line_id") > F.lit(folded))
    return current_sales(snapshot, changes)


def running_match_rate(spark: SparkSession, lines: DataFrame, lookup: DataFrame, paths: StreamPaths) -> None:
    """Keep matched and total counts of in-scope records per release month."""
    keys = lookup.select(KEY).withColumn("_hit", F.lit(True))
    parsed = parse_update_lines(lines).filter(in_scope())
    flagged = with_sale_key(parsed).join(keys, KEY, "left")
    counts = flagged.groupBy("release_month").agg(
        F.count_if(F.col("_hit").isNotNull()).alias("matched"),
        F.count(F.lit(1)).alias("total"))

    def append_totals(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(paths.output)

    query = (counts.writeStream.outputMode("update").foreachBatch(append_totals)
             .option("checkpointLocation", f"{paths.checkpoint}/rate")
             .trigger(availableNow=True).start())
    run_to_end(query)


def read_match_rate(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Latest totals per release month, with the rate."""
    totals = spark.read.parquet(paths.output)
    latest = totals.groupBy("release_month").agg(
        F.max_by(F.struct("matched", "total"), F.col("batch_id")).alias("_t"))
    return latest.select("release_month", F.col("_t.matched").alias("matched"),
                         F.col("_t.total").alias("total"),
                         (F.col("_t.matched") / F.col("_t.total")).alias("rate"))


# --- jobs over a data folder -------------------------------------------------

def _update_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update lines of a data folder as a stream; the table may be one file or a folder of files."""
    return read_update_stream(spark, table_path(data_dir, "price_paid_updates") + "*")


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update lines of ``data_dir`` into an empty target."""
    paths = StreamPaths.fresh(spark, "incremental")
    lines = _update_lines(spark, data_dir)
    lookup = lookup_from_tables(spark, data_dir)
    incremental_refresh(spark, lines, lookup, paths)
    return spark.read.parquet(paths.output)


def stream_current_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sale table kept from the update lines read as a stream."""
    paths = StreamPaths.fresh(spark, "current-sales")
    log_sale_changes(spark, _update_lines(spark, data_dir), paths)
    snapshot = f"{paths.checkpoint}/snapshot"
    compact_current_sales(spark, read_table(spark, data_dir, "price_paid"), paths, snapshot)
    return read_compacted_sales(spark, snapshot, paths)


def stream_match_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running match rate per release month of the streamed update lines."""
    paths = StreamPaths.fresh(spark, "match-rate")
    lookup = lookup_from_tables(spark, data_dir)
    running_match_rate(spark, _update_lines(spark, data_dir), lookup, paths)
    return read_match_rate(spark, paths)


# --- expected results as DuckDB SQL, for the tests -------------------------


STREAM_MATCH_RATE_SQL = f"""
WITH s AS (SELECT * FROM ({PARSED_UPDATES_SQL})
           WHERE COUNTY = 'GREATER LONDON' AND DATE_OF_TRANSFER >= '2010-01-01'),
l AS ({AREA_LOOKUP_SQL})
SELECT s.release_month, count(l.key) AS matched, count(*) AS total,
       CAST(count(l.key) AS DOUBLE) / count(*) AS rate
FROM s LEFT JOIN l ON l.key = {sql_address_key('s.SAON', 's.PAON', 's.STREET', 's.POSTCODE')}
GROUP BY 1
"""
