"""The sales feed: raw record checks, monthly updates and the current sale table.

Updates are additions (A), changes (C) and deletions (D) keyed by transaction
id. The current table keeps, per id, the record of its last A or C line unless
a later D removed it; that is a per-id aggregation (``max_by`` on the line
id), so it needs no ordering pass and no single task ever holds a whole file.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS, SALE_ID, SALE_STATUS
from deedlink.functions import malformed_reason, quoted_fields, transfer_date
from deedlink.plans.staging import STAGED_FILE_ROWS, stage_sales
from deedlink.session import work_dir
from deedlink.sinks.files import write_parquet_chunked
from deedlink.sinks.intermediate import stored
from deedlink.sinks.merged import DELETED, MergedTable
from deedlink.sources.tables import read_table
from deedlink.sources.updates import parse_update_lines, quarantine_update_lines

VERSION_COLUMNS = [c for c in SALE_COLUMNS if c not in (SALE_ID, SALE_STATUS)]


def sale_rules() -> dict:
    """Field rules of the published sales data, by name: each condition is true
    when a record breaks the rule."""
    return {
        "price": ~(F.col("PRICE").rlike(r"^[0-9]{1,9}\z") & (F.col("PRICE").try_cast("int") != 0)),
        "date": ~(F.col("DATE_OF_TRANSFER").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00\z")
                  & transfer_date("DATE_OF_TRANSFER").isNotNull()),
        "postcode": F.col("POSTCODE").isNull(),
        "property_type": ~F.col("PROPERTY_TYPE").isin("D", "S", "T", "F", "O"),
        "old_new": ~F.col("OLD_NEW").isin("Y", "N"),
        "duration": ~F.col("DURATION").isin("F", "L"),
        "category": ~F.col("PPD_CATEGORY_TYPE").isin("A", "B"),
    }


def broken_rules(sales: DataFrame) -> DataFrame:
    """One row per distinct record and rule it breaks (a null breaks every rule
    but 'postcode', which is exactly the null test)."""
    checks = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in sale_rules().items()]
    # Rows of one id are copies, so repeats are removed over the checked columns.
    checked = sales.select(SALE_ID, "PRICE", "DATE_OF_TRANSFER", "POSTCODE", "PROPERTY_TYPE", "OLD_NEW",
                           "DURATION", "PPD_CATEGORY_TYPE").distinct()
    flagged = checked.select(SALE_ID, F.array_compact(F.array(*checks)).alias("_rules"))
    return flagged.select(SALE_ID, F.explode("_rules").alias("rule"))


def current_sales(history: DataFrame, parsed_updates: DataFrame) -> DataFrame:
    """The history with the update lines applied in line order, by transaction id."""
    events = parsed_updates.filter(F.col(SALE_STATUS).isin("A", "C", "D"))
    last = events.groupBy(SALE_ID).agg(
        F.max_by(F.struct(*SALE_COLUMNS), F.col("line_id")).alias("_r"))
    upserts = last.filter(F.col("_r").getField(SALE_STATUS).isin("A", "C")).select("_r.*")
    untouched = history.select(*SALE_COLUMNS).distinct().join(last.select(SALE_ID), SALE_ID, "left_anti")
    return untouched.unionByName(upserts)


def conflicting_ids(history: DataFrame, parsed_updates: DataFrame) -> DataFrame:
    """Ids delivered with two or more distinct versions of their record."""
    records = history.select(*SALE_COLUMNS).unionByName(parsed_updates.select(*SALE_COLUMNS))
    # One scan: deliveries per (id, version) first (grouping treats nulls as
    # equal, and copies collapse before the shuffle), then per id.
    per_version = records.groupBy(SALE_ID, *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.bool_or(F.coalesce(F.col(SALE_STATUS) == "D", F.lit(False))).alias("_deleted"))
    per_id = per_version.groupBy(SALE_ID).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_deliveries").alias("deliveries"),
        F.bool_or("_deleted").alias("deleted"))
    return per_id.filter(F.col("versions") >= 2)


def status_counts(lines: DataFrame) -> DataFrame:
    """Per release month and status: lines and distinct ids; malformed lines
    count under 'malformed' with 0 ids."""
    # One pass over the lines: classify each, then read status and id from
    # the well-formed ones.
    n = len(SALE_COLUMNS)
    reason = malformed_reason("line", n)
    fields = quoted_fields("line")
    classified = lines.select(
        "release_month",
        F.when(reason.isNull(), F.get(fields, n - 1)).otherwise(F.lit("malformed")).alias("status"),
        F.when(reason.isNull(), F.get(fields, 0)).alias(SALE_ID))
    return (classified.groupBy("release_month", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(SALE_ID).alias("ids")))


def lateness(parsed_updates: DataFrame) -> DataFrame:
    """Days from transfer to the first release carrying each addition."""
    additions = parsed_updates.filter(F.col(SALE_STATUS) == "A")
    first = additions.groupBy(SALE_ID).agg(
        F.min_by(F.struct("release_month", "DATE_OF_TRANSFER"), F.struct("release_month", "line_id")).alias("_f"))
    lagged = first.select(
        F.col("_f.release_month").alias("release_month"),
        F.date_diff(F.col("_f.release_month"), transfer_date(F.col("_f.DATE_OF_TRANSFER"))).alias("_lag"))
    return lagged.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("additions"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.avg("_lag").alias("mean_lag_days"),
        F.count_if(F.col("_lag") > 90).alias("over_90_days"))


# --- jobs over a data folder -------------------------------------------------

def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_paid_updates")


def parsed_updates_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed update lines of a data folder as sale fields."""
    return parse_update_lines(_updates(spark, data_dir))


def accepted_updates(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Well-formed update lines as sale fields; the others go to the side table ``side_dir`` with their reason."""
    quarantine_update_lines_job(spark, data_dir, side_dir)
    return parsed_updates_from_tables(spark, data_dir)


def parse_update_lines_job(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Monthly update lines parsed into the 16 sale fields; malformed lines are set aside."""
    return accepted_updates(spark, data_dir, side_dir)


def quarantine_update_lines_job(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Malformed lines with their reason, written to a side table and returned."""
    side_dir = side_dir or work_dir(spark, "quarantine")
    quarantine_update_lines(_updates(spark, data_dir)).write.mode("overwrite").parquet(side_dir)
    return spark.read.parquet(side_dir)


def validate_sales_job(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Every published field rule each distinct sale record breaks.

    The records themselves go to ``side_dir``/rejected, all others to
    ``side_dir``/loadable, repeated deliveries once.
    """
    side_dir = side_dir or work_dir(spark, "validated-sales")
    sales = read_table(spark, data_dir, "price_paid").select(*SALE_COLUMNS)
    split_by_rules(sales, side_dir)
    return stored(broken_rules(sales), "broken-rules")


def split_by_rules(sales: DataFrame, side_dir: str) -> None:
    """Write the distinct records that break a rule to ``side_dir``/rejected and all others to ``side_dir``/loadable."""
    breaks = functools.reduce(operator.or_, [F.coalesce(rule, F.lit(True)) for rule in sale_rules().values()])
    judged = stored(sales.distinct().withColumn("_breaks", breaks), "judged-sales")
    judged.filter("_breaks").drop("_breaks").write.parquet(f"{side_dir}/rejected")
    judged.filter("NOT _breaks").drop("_breaks").write.parquet(f"{side_dir}/loadable")


def dedupe_sales_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales with exact repeated deliveries removed."""
    return read_table(spark, data_dir, "price_paid").select(*SALE_COLUMNS).distinct()


def sale_changes(parsed_updates: DataFrame) -> DataFrame:
    """The last change of each sale in each release, as ``MergedTable.merge`` takes it."""
    events = parsed_updates.filter(F.col(SALE_STATUS).isin("A", "C", "D"))
    last = events.groupBy("release_month", SALE_ID).agg(
        F.max_by(F.struct(*SALE_COLUMNS), F.col("line_id")).alias("_r"))
    return last.select("release_month", "_r.*", (F.col("_r")[SALE_STATUS] == "D").alias(DELETED))


def current_sales_job(spark: SparkSession, data_dir: str, table: MergedTable | None = None,
                      side_dir: str | None = None) -> DataFrame:
    """The sale table after merging the monthly additions, changes and deletions by transaction id.

    A new ``table`` starts from the sale history; releases that it has merged
    already are skipped. Malformed lines go to ``side_dir``.
    """
    if table is None:
        table = MergedTable(work_dir(spark, "current-sales"), SALE_ID)
        table.create(read_table(spark, data_dir, "price_paid").select(*SALE_COLUMNS).distinct())
    table.merge(sale_changes(accepted_updates(spark, data_dir, side_dir)))
    return table.read(spark)


def conflicting_transaction_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered with more than one version of their record."""
    return conflicting_ids(read_table(spark, data_dir, "price_paid"), parsed_updates_from_tables(spark, data_dir))


def update_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct ids per release month and record status."""
    return status_counts(_updates(spark, data_dir))


def update_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after transfer each release first carried its additions."""
    return lateness(parsed_updates_from_tables(spark, data_dir))


def stage_monthly_sales_job(spark: SparkSession, data_dir: str, staged_dir: str | None = None) -> DataFrame:
    """Parse the monthly lines, keep the in-scope sales and stage them as text
    Parquet, replacing the previous monthly staging at ``staged_dir``."""
    staged_dir = staged_dir or work_dir(spark, "staged-monthly")
    staged = stage_sales(accepted_updates(spark, data_dir))
    write_parquet_chunked(staged, staged_dir, STAGED_FILE_ROWS)
    return spark.read.parquet(staged_dir)


# --- expected results as DuckDB SQL, for the tests---------------------------------

_FIELD_RE = '"([^"]*(?:""[^"]*)*)"'
_LINE_RE = f'{_FIELD_RE}' + ''.join(f',{_FIELD_RE}' for _ in range(15))


def _field_sql(i: int) -> str:
    return (f"nullif(replace(list_element(regexp_extract_all(line, '{_FIELD_RE}', 1), {i + 1}), "
            f"'\"\"', '\"'), '')")


PARSED_UPDATES_SQL = (
    "SELECT line_id, release_month, "
    + ", ".join(f"{_field_sql(i)} AS {c}" for i, c in enumerate(SALE_COLUMNS))
    + f" FROM price_paid_updates WHERE regexp_full_match(line, '{_LINE_RE}')"
)

QUARANTINED_UPDATES_SQL = f"""
SELECT line_id, release_month, line,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
            WHEN regexp_full_match(line, '"[^"]*(?:""[^"]*)*"(?:,"[^"]*(?:""[^"]*)*")*') THEN 'field_count'
            ELSE 'unparseable' END AS reason
FROM price_paid_updates WHERE NOT regexp_full_match(line, '{_LINE_RE}')
"""

DEDUPED_SALES_SQL = "SELECT DISTINCT * FROM price_paid"

VALIDATE_SALES_SQL = """
WITH r AS (SELECT DISTINCT * FROM price_paid),
rules AS (
  SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'price' AS rule FROM r
   WHERE NOT coalesce(regexp_full_match(PRICE, '[0-9]{1,9}') AND CAST(PRICE AS BIGINT) <> 0, false)
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'date' FROM r
   WHERE NOT coalesce(regexp_full_match(DATE_OF_TRANSFER, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00')
                      AND try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'postcode' FROM r WHERE POSTCODE IS NULL
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'property_type' FROM r
   WHERE NOT coalesce(PROPERTY_TYPE IN ('D','S','T','F','O'), false)
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'old_new' FROM r WHERE NOT coalesce(OLD_NEW IN ('Y','N'), false)
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'duration' FROM r WHERE NOT coalesce(DURATION IN ('F','L'), false)
  UNION ALL SELECT TRANSACTION_UNIQUE_IDENTIFIER, 'category' FROM r
   WHERE NOT coalesce(PPD_CATEGORY_TYPE IN ('A','B'), false))
SELECT * FROM rules
"""

_COLS = ", ".join(SALE_COLUMNS)

CURRENT_SALES_SQL = f"""
WITH u AS ({PARSED_UPDATES_SQL}),
ev AS (SELECT * FROM u WHERE RECORD_STATUS_MONTHLY_FILE_ONLY IN ('A','C','D')),
last AS (SELECT * FROM ev WHERE line_id = (SELECT max(line_id) FROM ev e2
         WHERE e2.TRANSACTION_UNIQUE_IDENTIFIER = ev.TRANSACTION_UNIQUE_IDENTIFIER))
SELECT {_COLS} FROM (SELECT DISTINCT * FROM price_paid) p
WHERE TRANSACTION_UNIQUE_IDENTIFIER NOT IN (SELECT TRANSACTION_UNIQUE_IDENTIFIER FROM ev)
UNION ALL
SELECT {_COLS} FROM last WHERE RECORD_STATUS_MONTHLY_FILE_ONLY IN ('A','C')
"""

_VERSION = ", ".join(VERSION_COLUMNS)

CONFLICTING_TRANSACTION_IDS_SQL = f"""
WITH rec AS (SELECT {_COLS} FROM price_paid UNION ALL SELECT {_COLS} FROM ({PARSED_UPDATES_SQL}))
SELECT TRANSACTION_UNIQUE_IDENTIFIER, count(DISTINCT ({_VERSION})) AS versions, count(*) AS deliveries,
       bool_or(coalesce(RECORD_STATUS_MONTHLY_FILE_ONLY = 'D', false)) AS deleted
FROM rec GROUP BY 1 HAVING count(DISTINCT ({_VERSION})) >= 2
"""

UPDATE_STATUS_COUNTS_SQL = f"""
SELECT release_month, RECORD_STATUS_MONTHLY_FILE_ONLY AS status, count(*) AS lines,
       count(DISTINCT TRANSACTION_UNIQUE_IDENTIFIER) AS ids
FROM ({PARSED_UPDATES_SQL}) GROUP BY 1, 2
UNION ALL
SELECT release_month, 'malformed', count(*), 0 FROM ({QUARANTINED_UPDATES_SQL}) GROUP BY 1
"""

UPDATE_LATENESS_SQL = f"""
WITH a AS (SELECT * FROM ({PARSED_UPDATES_SQL}) WHERE RECORD_STATUS_MONTHLY_FILE_ONLY = 'A'),
f AS (SELECT * FROM a WHERE (release_month, line_id) = (SELECT (release_month, line_id) FROM a a2
      WHERE a2.TRANSACTION_UNIQUE_IDENTIFIER = a.TRANSACTION_UNIQUE_IDENTIFIER
      ORDER BY release_month, line_id LIMIT 1)),
l AS (SELECT release_month,
             date_diff('day', CAST(try_strptime(substr(DATE_OF_TRANSFER, 1, 10), '%Y-%m-%d') AS DATE),
                       release_month) AS lag FROM f)
SELECT release_month, count(*) AS additions, CAST(max(lag) AS INTEGER) AS max_lag_days,
       avg(lag) AS mean_lag_days, count(*) FILTER (WHERE lag > 90) AS over_90_days
FROM l GROUP BY 1
"""

STAGE_MONTHLY_SALES_SQL = f"""
SELECT {_COLS} FROM ({PARSED_UPDATES_SQL})
WHERE COUNTY = 'GREATER LONDON' AND DATE_OF_TRANSFER >= '2010-01-01'
"""
