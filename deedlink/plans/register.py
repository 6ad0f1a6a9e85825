"""Records that outlast a single load: properties, sale versions, and areas of new certificates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedlink.domain import ROW_ID, SALE_COLUMNS, SALE_ID
from deedlink.functions import parse_area_or_zero, price_number, transfer_date
from deedlink.operators.ordered import with_dense_ids
from deedlink.plans.feed import (
    CURRENT_SALES_SQL,
    PARSED_UPDATES_SQL,
    VERSION_COLUMNS,
    accepted_updates,
    current_sales,
    sale_changes,
)
from deedlink.plans.linking import (
    AREA,
    KEY,
    SQL_AREA,
    STAGED_CERTIFICATES_SQL,
    STAGED_SALES_SQL,
    area_lookup_table,
    decode_and_type,
    link_sales,
    read_area_lookup,
    sql_address_key,
    update_area_lookup,
    with_certificate_key,
    with_sale_key,
)
from deedlink.plans.staging import allowed_authorities, stage_certificates, stage_sales
from deedlink.session import work_dir
from deedlink.sinks.datasets import DatasetTable
from deedlink.sinks.intermediate import stored
from deedlink.sinks.merged import DELETED, RELEASE, MergedTable
from deedlink.sources.tables import read_table


# What a history table calls the state before its first release.
BEFORE_RELEASES = "start"


def property_register(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """One row per address key of any sale or certificate: its last sale, largest area and last energy rating.

    ``sales`` has one row per sale; repeated certificates count once. Missing
    dates count as earliest, and ties go to the greatest id.
    """
    date, lodged = transfer_date("DATE_OF_TRANSFER"), F.try_to_date("LODGEMENT_DATE", "yyyy-MM-dd")
    sold = with_sale_key(sales).select(KEY, SALE_ID, date.alias("date"), price_number("PRICE").alias("price"))
    sold = sold.groupBy(KEY).agg(F.count(F.lit(1)).alias("sales"),
                                 F.max_by(F.struct("date", "price"), F.struct("date", SALE_ID)).alias("last"))
    rated = with_certificate_key(certificates).select(
        KEY, "LMK_KEY", parse_area_or_zero(AREA).alias("area"), lodged.alias("lodged"),
        F.col("CURRENT_ENERGY_RATING").alias("rating")).distinct()
    rated = rated.groupBy(KEY).agg(F.count(F.lit(1)).alias("certificates"), F.max("area").alias(AREA),
                                   F.max_by(F.struct("lodged", "rating"), F.struct("lodged", "LMK_KEY")).alias("_last"))
    return sold.join(rated, KEY, "full").select(
        KEY, F.coalesce("sales", F.lit(0)).alias("sales"), F.col("last.date").alias("last_sold"),
        F.col("last.price").alias("last_price"), F.coalesce("certificates", F.lit(0)).alias("certificates"), AREA,
        F.col("_last.lodged").alias("last_lodged"), F.col("_last.rating").alias("energy_rating"))


def sale_history_table(root: str) -> DatasetTable:
    """The table in the folder ``root`` that keeps what each release did to each sale."""
    return DatasetTable(root, ", ".join([f"{c} string" for c in [SALE_ID, *VERSION_COLUMNS]] + [f"{DELETED} boolean"]),
                        column="release")


def start_history(table: DatasetTable, history: DataFrame) -> None:
    """Record the sales as they were before the first release."""
    rows = history.select(SALE_ID, *VERSION_COLUMNS).distinct()
    table.deliver(rows.select("*", F.lit(False).alias(DELETED), F.lit(BEFORE_RELEASES).alias("release")), [BEFORE_RELEASES])


def add_releases(table: DatasetTable, parsed_updates: DataFrame) -> None:
    """Record the releases in ``parsed_updates``. One that is recorded already is replaced, so repeating it changes nothing."""
    changes = stored(sale_changes(parsed_updates).select(
        SALE_ID, *VERSION_COLUMNS, DELETED, F.col(RELEASE).cast("string").alias("release")), "release-changes")
    table.deliver(changes, [r["release"] for r in changes.select("release").distinct().collect()])


def sale_versions(recorded: DataFrame) -> DataFrame:
    """Every version of every sale in a history table's rows, with the releases that brought it and ended it.

    ``valid_from`` is null for versions older than the first release and
    ``valid_to`` for current ones. Only the state after a whole release counts.
    """
    states = recorded.select(SALE_ID, F.col("release").try_cast("date").alias(RELEASE), DELETED,
                             F.struct(*VERSION_COLUMNS).alias("values"))
    state = F.struct(DELETED, F.when(~F.col(DELETED), F.col("values")))
    # A sale has at most one state for each release, so its window is small.
    by_sale = Window.partitionBy(SALE_ID).orderBy(F.col(RELEASE).asc_nulls_first())
    changes = (states.withColumn("_state", state).withColumn("_before", F.lag("_state").over(by_sale))
               .filter(~F.col("_state").eqNullSafe(F.col("_before"))))
    ended = changes.withColumn("valid_to", F.lead(RELEASE).over(by_sale)).filter(~F.col(DELETED))
    columns = [F.col(c) if c == SALE_ID else F.col("values")[c].alias(c) for c in SALE_COLUMNS[:-1]]
    return ended.select(*columns, F.col(RELEASE).alias("valid_from"), "valid_to")


def sales_as_of(versions: DataFrame, release: dt.date) -> DataFrame:
    """The sales table as it was after ``release``."""
    return versions.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(release)))
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(release)))).drop(
        "valid_from", "valid_to")


def area_changes(staged_sales: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Sales whose area or match changes when ``new_lookup`` takes the place of ``old_lookup``.

    Only addresses that differ between the lookups are looked for in the sales.
    """
    old = old_lookup.select(KEY, F.col(AREA).alias("old"))
    changed = new_lookup.join(old, KEY, "left").filter(~F.col("old").eqNullSafe(F.col(AREA)))
    changed = stored(changed.select(KEY, F.coalesce("old", F.lit(0)).alias("old_area"), F.col(AREA).alias("new_area"),
                                    F.col("old").isNull().alias("newly_matched")), "changed-areas")
    return with_sale_key(staged_sales).select(SALE_ID, KEY).distinct().join(changed, KEY).drop(KEY)


# --- jobs over a data folder -------------------------------------------------

def property_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per property from the current sales and all certificates."""
    sales = current_sales(read_table(spark, data_dir, "price_paid"), accepted_updates(spark, data_dir))
    return property_register(sales, read_table(spark, data_dir, "certificates"))


def sale_version_history_job(spark: SparkSession, data_dir: str, table: DatasetTable | None = None) -> DataFrame:
    """Every version of every sale after adding all releases to ``table`` (by default a new one)."""
    if table is None:
        table = sale_history_table(work_dir(spark, "sale-history"))
        start_history(table, read_table(spark, data_dir, "price_paid"))
    add_releases(table, accepted_updates(spark, data_dir))
    return sale_versions(table.read(spark))


def rematch_new_certificates_job(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """The sales that the certificates of ``year`` give another area, updated in a table loaded without them.

    The new certificates join the lookup of the older ones, which are not read
    again, and changed rows keep their row ids.
    """
    sales = stage_sales(read_table(spark, data_dir, "price_paid"))
    allowed = allowed_authorities(read_table(spark, data_dir, "authority_codes"))
    certificates = stage_certificates(read_table(spark, data_dir, "certificates"), allowed)
    is_new = F.col("dataset").endswith(f"-{year}")
    known, lookups = area_lookup_table(work_dir(spark, "area-lookup")), []
    for delivered in (certificates.filter(~is_new), certificates.filter(is_new)):
        update_area_lookup(known, delivered, [r["dataset"] for r in delivered.select("dataset").distinct().collect()])
        lookups.append(read_area_lookup(spark, known))
    table = MergedTable(work_dir(spark, "rematched"), SALE_ID)
    table.create(with_dense_ids(decode_and_type(link_sales(sales.distinct(), lookups[0])), ROW_ID))
    changes = stored(area_changes(sales, *lookups), "area-changes")
    rows = table.read(spark)
    updated = rows.join(changes.select(SALE_ID, "new_area"), SALE_ID).select(
        *[F.col("new_area").alias(c) if c == AREA else F.col(c) for c in rows.columns],
        F.lit(dt.date(year, 1, 1)).alias(RELEASE), F.lit(False).alias(DELETED))
    table.merge(updated)
    return changes


# --- expected results as DuckDB SQL, for the tests -------------------------

_DAY = "CAST(try_strptime({}, '%Y-%m-%d') AS DATE)"
_SOLD, _LODGED = _DAY.format("substr(DATE_OF_TRANSFER, 1, 10)"), _DAY.format("LODGEMENT_DATE")

PROPERTY_REGISTER_SQL = f"""
WITH s AS (SELECT {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')} AS key, {_SOLD} AS day,
                  CAST(PRICE AS DOUBLE) AS price, TRANSACTION_UNIQUE_IDENTIFIER AS id FROM ({CURRENT_SALES_SQL})),
c AS (SELECT DISTINCT {sql_address_key('ADDRESS', 'POSTCODE')} AS key, {_LODGED} AS day, LMK_KEY AS id,
             coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0) AS area, CURRENT_ENERGY_RATING AS rating
      FROM certificates),
sr AS (SELECT *, count(*) OVER (PARTITION BY key) AS n,
              row_number() OVER (PARTITION BY key ORDER BY day DESC NULLS LAST, id DESC) AS r FROM s),
cr AS (SELECT *, count(*) OVER (PARTITION BY key) AS n, max(area) OVER (PARTITION BY key) AS largest,
              row_number() OVER (PARTITION BY key ORDER BY day DESC NULLS LAST, id DESC) AS r FROM c)
SELECT coalesce(a.key, b.key) AS key, coalesce(a.n, 0) AS sales, a.day AS last_sold, a.price AS last_price,
       coalesce(b.n, 0) AS certificates, b.largest AS TOTAL_FLOOR_AREA, b.day AS last_lodged, b.rating AS energy_rating
FROM (SELECT * FROM sr WHERE r = 1) a FULL JOIN (SELECT * FROM cr WHERE r = 1) b ON a.key = b.key
"""

_VALUES = ", ".join(VERSION_COLUMNS)
# The table after each release, compared row by row with the one before it.
SALE_VERSION_HISTORY_SQL = f"""
WITH u AS (SELECT * FROM ({PARSED_UPDATES_SQL}) WHERE RECORD_STATUS_MONTHLY_FILE_ONLY IN ('A', 'C', 'D')),
months AS (SELECT NULL::DATE AS m UNION SELECT DISTINCT release_month FROM price_paid_updates),
events AS (SELECT NULL::DATE AS m, -1 AS line_id, TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES}, 'A' AS status
           FROM (SELECT DISTINCT * FROM price_paid)
           UNION ALL SELECT release_month, line_id, TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES},
                            RECORD_STATUS_MONTHLY_FILE_ONLY FROM u),
state AS (SELECT months.m AS at, e.*, row_number() OVER (PARTITION BY months.m, TRANSACTION_UNIQUE_IDENTIFIER
                 ORDER BY e.m DESC NULLS LAST, line_id DESC) AS r
          FROM months JOIN events e ON e.m IS NULL OR e.m <= months.m),
ranked AS (SELECT m, row_number() OVER (ORDER BY m NULLS FIRST) AS n FROM months),
runs AS (SELECT TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES}, k.n,
                k.n - row_number() OVER (PARTITION BY TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES} ORDER BY k.n) AS run
         FROM state JOIN ranked k ON k.m IS NOT DISTINCT FROM state.at WHERE r = 1 AND status <> 'D'),
spans AS (SELECT TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES}, run, min(n) AS a, max(n) AS b
          FROM runs GROUP BY TRANSACTION_UNIQUE_IDENTIFIER, {_VALUES}, run)
SELECT {', '.join(SALE_COLUMNS[:-1])}, f.m AS valid_from, t.m AS valid_to
FROM spans JOIN ranked f ON f.n = a LEFT JOIN ranked t ON t.n = b + 1
"""

_AREAS = f"""SELECT {sql_address_key('ADDRESS', 'POSTCODE')} AS key,
       max(coalesce({SQL_AREA.format(c='TOTAL_FLOOR_AREA')}, 0)) AS area FROM ({STAGED_CERTIFICATES_SQL})"""
REMATCH_NEW_CERTIFICATES_SQL = f"""
WITH o AS ({_AREAS} WHERE dataset NOT LIKE '%-2026' GROUP BY 1), n AS ({_AREAS} GROUP BY 1),
s AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER, {sql_address_key('SAON', 'PAON', 'STREET', 'POSTCODE')} AS key
      FROM ({STAGED_SALES_SQL}))
SELECT TRANSACTION_UNIQUE_IDENTIFIER, coalesce(o.area, 0) AS old_area, n.area AS new_area,
       o.key IS NULL AS newly_matched
FROM s JOIN n USING (key) LEFT JOIN o USING (key) WHERE o.area IS DISTINCT FROM n.area
"""
