"""Loading the warehouse: full rebuilds, monthly appends, upserts and exports.

A load stages its inputs, enriches the staged sales, gives every row a dense
id, and writes the table in one action. The match metrics are observed
during that write instead of by extra passes over the joined data; the rate
is then appended to the run log and the table's id bounds (observed in the
same write) are recorded for range reads.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedlink.domain import ENRICHED_COLUMNS, ROW_ID, SALE_ID
from deedlink.functions import metric_line
from deedlink.operators.ordered import id_bounds, with_dense_ids, with_file_ids
from deedlink.plans.feed import accepted_updates, sale_changes
from deedlink.plans.linking import area_lookup, decode_and_type, enrich_sales, link_sales
from deedlink.plans.staging import (
    STAGED_CERTIFICATE_SCHEMA,
    STAGED_FILE_ROWS,
    in_scope,
    stage_sales,
    staged_certificates_from_tables,
    staged_sales_from_tables,
)
from deedlink.session import work_dir
from deedlink.sinks.files import (
    append_log_lines,
    read_csv_files,
    read_csv_folder,
    write_csv_files,
    write_csv_parts,
    write_parquet_by_dataset,
    write_parquet_chunked,
)
from deedlink.sinks.merged import DELETED, RELEASE, MergedTable
from deedlink.sinks.warehouse import (
    Warehouse,
    fresh_bounds,
    read_ranges,
    read_table,
    table_exists,
    write_table,
)
from deedlink.sources.tables import read_table as read_input
from deedlink.plans.feed import CURRENT_SALES_SQL
from deedlink.plans.linking import ENRICHED_SALES_SQL, STAGED_CERTIFICATES_SQL, enriched_sql, staged_sales_sql

# Every exported column is text.
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ENRICHED_COLUMNS + [ROW_ID]])
RANGE_PARTITIONS = 100
METRICS_SCHEMA = "run_at timestamp, matched bigint, total bigint, rate double, seconds double"


@dataclass
class LoadResult:
    matched: int
    total: int
    rate: float | None
    min_index: int | None
    max_index: int | None
    log_line: str


@dataclass
class LoadPaths:
    """Folders one load writes besides the warehouse table."""
    staging: str
    run_log: str
    bounds: str
    metrics: str
    export: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, export: bool = True) -> "LoadPaths":
        root = work_dir(spark, "load")
        return cls(f"{root}/staging", f"{root}/run-log", f"{root}/bounds", f"{root}/metrics",
                   f"{root}/export" if export else None)


def stage_inputs(spark: SparkSession, sales: DataFrame, certificates: DataFrame,
                 staging: str) -> tuple[DataFrame, DataFrame]:
    """Write staged sales and certificates under ``staging`` and read them back."""
    write_parquet_chunked(sales, f"{staging}/sales", STAGED_FILE_ROWS)
    write_parquet_by_dataset(certificates, f"{staging}/certificates", STAGED_FILE_ROWS)
    staged_sales = spark.read.parquet(f"{staging}/sales")
    staged_certs = spark.read.schema(STAGED_CERTIFICATE_SCHEMA).parquet(f"{staging}/certificates")
    return staged_sales, staged_certs


def load_sales(spark: SparkSession, staged_sales: DataFrame, lookup: DataFrame,
               warehouse: Warehouse, mode: str, paths: LoadPaths,
               run_at: dt.datetime | None = None) -> LoadResult:
    """Enrich from the area ``lookup``, number and write the sales to ``warehouse`` with ``mode``
    'overwrite' (replace) or 'append'; then log the match rate, add a row to
    the run metrics, record the table's id bounds and, when ``paths.export`` is
    set, export the table. ``staged_sales`` must be read from Parquet as it is,
    since its rows are numbered by their places in the files."""
    run_at = run_at or dt.datetime.now()
    started = time.monotonic()
    existing_min, start = None, 0
    if mode == "append" and table_exists(spark, warehouse):
        existing_min, existing_max = fresh_bounds(spark, warehouse, ROW_ID)
        start = 0 if existing_max is None else int(existing_max) + 1

    linked = link_sales(with_file_ids(staged_sales, ROW_ID, start), lookup)
    numbered = linked.withColumn("_is_match", F.col("matched_area").isNotNull())
    observation = Observation(f"load-{uuid.uuid4().hex[:8]}")
    observed = numbered.observe(
        observation,
        F.count_if(F.col("_is_match")).alias("matched"),
        F.count(F.lit(1)).alias("total"),
        F.min(ROW_ID).alias("min_index"),
        F.max(ROW_ID).alias("max_index"))
    write_table(decode_and_type(observed, keep=[ROW_ID]), warehouse, mode)

    metrics = observation.get
    matched, total = int(metrics["matched"] or 0), int(metrics["total"] or 0)
    lows = [v for v in (existing_min, metrics["min_index"]) if v is not None]
    min_index = min(lows) if lows else None
    max_index = metrics["max_index"] if metrics["max_index"] is not None else (
        start - 1 if existing_min is not None else None)
    rate = matched / total if total else None
    line_row = spark.range(1).select(
        metric_line(F.date_trunc("second", F.lit(run_at)), F.lit(rate).cast("double")).alias("line"))
    append_log_lines(spark, line_row, paths.run_log)
    spark.createDataFrame([(run_at, matched, total, rate, time.monotonic() - started)], METRICS_SCHEMA).coalesce(
        1).write.mode("append").parquet(paths.metrics)

    spark.createDataFrame([(min_index, max_index)], "MIN_INDEX bigint, MAX_INDEX bigint").write.mode(
        "overwrite").parquet(paths.bounds)
    if paths.export:
        export_table(spark, warehouse, paths.export)
    return LoadResult(matched, total, rate, min_index, max_index, line_row.first()["line"])


def export_table(spark: SparkSession, warehouse: Warehouse, out_dir: str,
                 partitions: int = RANGE_PARTITIONS) -> DataFrame:
    """Export the whole table as CSV parts with a header, replacing ``out_dir``.

    A database table is read in ``partitions`` id ranges planned from bounds
    taken now, not from a saved file, so every row is exported once.
    """
    lower, upper = fresh_bounds(spark, warehouse, ROW_ID)
    if lower is None:
        table = read_table(spark, warehouse)
    else:
        table = read_ranges(spark, warehouse, ROW_ID, int(lower), int(upper), partitions)
    write_csv_parts(export_text(table), out_dir)
    return read_csv_folder(spark, out_dir, EXPORT_SCHEMA)


def export_text(table: DataFrame) -> DataFrame:
    """Every exported column as text: dates as yyyy-MM-dd and numbers in plain
    positional notation (a large double would otherwise print as 1.6E7)."""
    price, whole = F.col("PRICE"), F.floor("PRICE")
    price_text = F.when(price == whole, F.concat(whole.cast("string"), F.lit(".0"))).otherwise(price.cast("string"))
    return table.select(*[(price_text if c == "PRICE" else F.col(c).cast("string")).alias(c)
                          for c in ENRICHED_COLUMNS + [ROW_ID]])


def compact_export(spark: SparkSession, export_dir: str, out_dir: str, n: int = 1) -> DataFrame:
    """Rewrite an export folder's 'part-' files as exactly ``n`` CSV files."""
    parts = read_csv_folder(spark, export_dir, EXPORT_SCHEMA)
    write_csv_files(parts, out_dir, n)
    return read_csv_files(spark, out_dir, EXPORT_SCHEMA)


# --- jobs over a data folder -------------------------------------------------

def _derby_warehouse(name: str) -> Warehouse:
    """An in-process Derby database: visible to this JVM's tasks only, which
    suits local runs; deployments pass their own JDBC URL."""
    return Warehouse(url=f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true",
                     table="ENRICHED_SALES",
                     properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def full_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                 paths: LoadPaths, lookup: DataFrame | None = None) -> LoadResult:
    """Stage the complete inputs and rebuild the warehouse table from them.

    ``lookup`` is the area lookup of these inputs, if the caller has it already.
    """
    sales, certs = stage_inputs(spark, stage_sales(read_input(spark, data_dir, "price_paid")),
                                staged_certificates_from_tables(spark, data_dir), paths.staging)
    return load_sales(spark, sales, area_lookup(certs) if lookup is None else lookup, warehouse, "overwrite", paths)


def monthly_append(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                   paths: LoadPaths) -> LoadResult:
    """Append every in-scope record of the monthly lines, status not read."""
    monthly = stage_sales(accepted_updates(spark, data_dir))
    sales, certs = stage_inputs(spark, monthly, staged_certificates_from_tables(spark, data_dir),
                                paths.staging)
    return load_sales(spark, sales, area_lookup(certs), warehouse, "append", paths)


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a Parquet warehouse table; returns its rows."""
    root = work_dir(spark, "warehouse")
    warehouse = Warehouse(path=f"{root}/enriched_sales")
    full_refresh(spark, data_dir, warehouse, LoadPaths.fresh(spark))
    return read_table(spark, warehouse)


def monthly_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh, then the monthly append; returns only the appended rows."""
    root = work_dir(spark, "warehouse")
    warehouse = Warehouse(path=f"{root}/enriched_sales")
    first = full_refresh(spark, data_dir, warehouse, LoadPaths.fresh(spark, export=False))
    monthly_append(spark, data_dir, warehouse, LoadPaths.fresh(spark))
    table = read_table(spark, warehouse)
    if first.max_index is None:
        return table
    return table.filter(F.col(ROW_ID) > F.lit(first.max_index))


def export_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table in a database, then export it through 100 range reads."""
    warehouse = _derby_warehouse("export")
    paths = LoadPaths.fresh(spark, export=False)
    full_refresh(spark, data_dir, warehouse, paths)
    return export_table(spark, warehouse, work_dir(spark, "export"))


def compact_export_job(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """A full rebuild's CSV export rewritten as ``n`` files."""
    root = work_dir(spark, "warehouse")
    warehouse = Warehouse(path=f"{root}/enriched_sales")
    paths = LoadPaths.fresh(spark)
    full_refresh(spark, data_dir, warehouse, paths)
    return compact_export(spark, paths.export, work_dir(spark, "compact"), n)


def read_warehouse_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table read over JDBC in 100 parallel id ranges."""
    warehouse = _derby_warehouse("ranges")
    full_refresh(spark, data_dir, warehouse, LoadPaths.fresh(spark, export=False))
    lower, upper = fresh_bounds(spark, warehouse, ROW_ID)
    return read_ranges(spark, warehouse, ROW_ID, int(lower or 0), int(upper or 0), RANGE_PARTITIONS)


def assign_row_ids_job(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Each enriched sale with a dense id from ``start``."""
    enriched = enrich_sales(staged_sales_from_tables(spark, data_dir),
                            staged_certificates_from_tables(spark, data_dir))
    return with_dense_ids(enriched.select(SALE_ID), "row_id", start)


def row_id_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest dense row id of the enriched sales."""
    return id_bounds(assign_row_ids_job(spark, data_dir), "row_id")


def enriched_changes(parsed_updates: DataFrame, lookup: DataFrame) -> DataFrame:
    """The last change of each sale in each release, enriched from the area ``lookup`` as the warehouse table is.

    A sale that left the staged scope counts as deleted there.
    """
    changes = sale_changes(parsed_updates)
    gone = F.col(DELETED) | ~F.coalesce(in_scope(), F.lit(False))
    linked = link_sales(changes.withColumn(DELETED, gone), lookup)
    return decode_and_type(linked, keep=[RELEASE, DELETED])


def monthly_upsert_enriched_job(spark: SparkSession, data_dir: str, table: MergedTable | None = None) -> DataFrame:
    """The enriched table after merging the monthly changes by transaction id.

    A new ``table`` starts from the enriched history. Only changed sales are
    enriched and written; releases that the table has merged already are
    skipped, so running a month again changes nothing.
    """
    lookup = area_lookup(staged_certificates_from_tables(spark, data_dir))
    if table is None:
        table = MergedTable(work_dir(spark, "upserted"), SALE_ID)
        history = stage_sales(read_input(spark, data_dir, "price_paid")).distinct()
        table.create(decode_and_type(link_sales(history, lookup)))
    table.merge(enriched_changes(accepted_updates(spark, data_dir), lookup))
    return table.read(spark)


# --- expected results as DuckDB SQL, for the tests -------------------------


ROW_ID_BOUNDS_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN 0 END AS MIN_INDEX,
       CASE WHEN count(*) > 0 THEN count(*) - 1 END AS MAX_INDEX
FROM ({ENRICHED_SALES_SQL})
"""

MONTHLY_UPSERT_ENRICHED_SQL = enriched_sql(staged_sales_sql(CURRENT_SALES_SQL), STAGED_CERTIFICATES_SQL)
