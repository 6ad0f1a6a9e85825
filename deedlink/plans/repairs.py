"""Repairing a warehouse table that plain monthly appends have filled with outdated and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import ENRICHED_COLUMNS, ROW_ID, SALE_ID
from deedlink.operators.lookup import checked_broadcast
from deedlink.plans.feed import PARSED_UPDATES_SQL
from deedlink.plans.linking import ENRICHED_SALES_SQL, STAGED_CERTIFICATES_SQL, enriched_sql, staged_sales_sql
from deedlink.plans.warehouse import (
    MONTHLY_UPSERT_ENRICHED_SQL,
    LoadPaths,
    full_refresh,
    monthly_append,
    monthly_upsert_enriched_job,
)
from deedlink.session import work_dir
from deedlink.sinks.intermediate import stored
from deedlink.sinks.warehouse import Warehouse, read_table, write_table

# Sales with rows to remove that are sent to every task; more are joined by a shuffle.
BROADCAST_SALES = 1_000_000


def repair_table(spark: SparkSession, warehouse: Warehouse, right_rows: DataFrame) -> DataFrame:
    """Make the warehouse table equal to ``right_rows`` (one per sale) by removing rows; returns what went.

    A row is stale if it differs from its sale's right row in any column but the
    row id, or if there is none. Of several equal to it, the one with the smallest
    row id stays. The report has a row for each sale that loses rows; ``deleted``
    says that none is left. Rows that stay keep their ids. If nothing has to go,
    the table is not written.
    """
    # Rows are compared by the SHA-256 of all their other columns, so that the join moves 32 bytes a row instead of its text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[c for c in ENRICHED_COLUMNS if c != SALE_ID])), 256))
    table = read_table(spark, warehouse)
    judged = table.select(SALE_ID, ROW_ID, digest.alias("row")).join(
        right_rows.select(SALE_ID, digest.alias("right")), SALE_ID, "left").select(
        SALE_ID, ROW_ID, F.col("row").eqNullSafe(F.col("right")).alias("is_right"))
    losing = stored(judged.groupBy(SALE_ID).agg(
        F.count_if(~F.col("is_right")).alias("stale"), F.greatest(F.count_if("is_right") - 1, F.lit(0)).alias("repeated"),
        F.min(F.when(F.col("is_right"), F.col(ROW_ID))).alias("kept")).filter("stale + repeated > 0"), "sales-losing-rows")
    if not losing.isEmpty():
        # Few sales lose rows, so the table is read past them, not shuffled. The rest is stored before it takes the
        # place of the table it comes from.
        gone = checked_broadcast(losing.select(F.col(SALE_ID).alias("sale"), "kept"), BROADCAST_SALES)
        rest = table.join(gone, F.col(SALE_ID).eqNullSafe(F.col("sale")) & ~F.col(ROW_ID).eqNullSafe(F.col("kept")), "left_anti")
        write_table(stored(rest, "kept-rows"), warehouse, "overwrite")
    return losing.select(SALE_ID, "stale", "repeated", F.col("kept").isNull().alias("deleted"))


def appended_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse table after a full refresh and the plain append of all monthly files."""
    warehouse = Warehouse(path=f"{work_dir(spark, 'warehouse')}/enriched_sales")
    full_refresh(spark, data_dir, warehouse, LoadPaths.fresh(spark, export=False))
    monthly_append(spark, data_dir, warehouse, LoadPaths.fresh(spark, export=False))
    return warehouse


def repair_warehouse_table_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The sales that lost rows when ``warehouse`` (new: loaded and appended to first) was repaired."""
    warehouse = warehouse or appended_warehouse(spark, data_dir)
    return repair_table(spark, warehouse, monthly_upsert_enriched_job(spark, data_dir))


# --- expected results as DuckDB SQL, for the tests -------------------------

_APPENDED_SQL = enriched_sql(staged_sales_sql(PARSED_UPDATES_SQL), STAGED_CERTIFICATES_SQL)
REPAIRED_ROWS_SQL = f"""
WITH t AS (SELECT t AS r, t.TRANSACTION_UNIQUE_IDENTIFIER AS id FROM
           (SELECT * FROM ({ENRICHED_SALES_SQL}) UNION ALL SELECT * FROM ({_APPENDED_SQL})) t),
u AS (SELECT u AS r, u.TRANSACTION_UNIQUE_IDENTIFIER AS id FROM ({MONTHLY_UPSERT_ENRICHED_SQL}) u),
j AS (SELECT t.id, u.r IS NOT NULL AND t.r IS NOT DISTINCT FROM u.r AS is_right FROM t LEFT JOIN u USING (id)),
g AS (SELECT id, count(*) FILTER (NOT is_right) AS stale, greatest(count(*) FILTER (is_right) - 1, 0) AS repeated,
             count(*) FILTER (is_right) = 0 AS deleted FROM j GROUP BY id)
SELECT id AS TRANSACTION_UNIQUE_IDENTIFIER, stale, repeated, deleted FROM g WHERE stale + repeated > 0
"""
