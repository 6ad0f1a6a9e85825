"""Loads that start from the files as publishers deliver them.

The complete load reads the sales CSV and the certificate archives; each month
adds one more sales file. Both end in the same warehouse table as the loads
from prepared tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS, STAGED_CERTIFICATE_COLUMNS
from deedlink.functions.quoted import is_well_formed
from deedlink.plans.linking import area_lookup
from deedlink.plans.staging import STAGED_FILE_ROWS, allowed_authorities, stage_certificates, stage_sales
from deedlink.plans.warehouse import LoadPaths, LoadResult, load_sales, stage_inputs
from deedlink.sinks.datasets import DatasetTable
from deedlink.sinks.files import write_parquet_chunked
from deedlink.sinks.warehouse import Warehouse
from deedlink.sources.archives import unpack_archives
from deedlink.sources.csv import read_csv_datasets, read_headerless_sales
from deedlink.sources.fetch import file_addresses
from deedlink.sources.updates import parse_update_lines, quarantine_update_lines, read_update_file


def delivered_certificates(spark: SparkSession, folder: str, archives: bool = True) -> DataFrame:
    """Certificates of a folder of ZIP archives, or of unpacked ones: a folder with a CSV file for each dataset."""
    columns = ["LOCAL_AUTHORITY", *STAGED_CERTIFICATE_COLUMNS]
    return unpack_archives(spark, folder, columns) if archives else read_csv_datasets(spark, folder, columns)


def load_published_files(spark: SparkSession, sales_file: str, certificates: DataFrame, authority_codes: DataFrame,
                         warehouse: Warehouse, paths: LoadPaths) -> LoadResult:
    """Rebuild the warehouse table from a headerless sales CSV and ``delivered_certificates``."""
    sales = stage_sales(read_headerless_sales(spark, sales_file, multi_line=True))
    staged = stage_certificates(certificates, allowed_authorities(authority_codes))
    staged_sales, staged_certificates = stage_inputs(spark, sales, staged, paths.staging)
    return load_sales(spark, staged_sales, area_lookup(staged_certificates), warehouse, "overwrite", paths)


def staged_certificate_table(root: str) -> DatasetTable:
    """The table of staged certificates below ``root``, which deliveries of folders keep up to date."""
    return DatasetTable(root, ", ".join(f"{c} string" for c in STAGED_CERTIFICATE_COLUMNS), max_file_rows=STAGED_FILE_ROWS)


def restage_certificate_folders(spark: SparkSession, folder: str, authority_codes: DataFrame,
                                table: DatasetTable) -> None:
    """Stage the certificates of unpacked archives: ``<dataset>/certificates.csv`` for each dataset in ``folder``.

    Only the datasets found there are replaced, with what their files now hold.
    A file without LOCAL_AUTHORITY is an error, after which the table is as it was.
    """
    rows = read_csv_datasets(spark, folder, ["LOCAL_AUTHORITY", *STAGED_CERTIFICATE_COLUMNS])
    datasets = sorted({file.rsplit("/", 2)[-2] for file in file_addresses(spark, folder, "*.csv")})
    table.deliver(stage_certificates(rows, allowed_authorities(authority_codes)), datasets)


@dataclass(frozen=True)
class MonthlyReport:
    """What one monthly file held and what became of it."""
    release_month: dt.date
    lines: int
    rejected: int
    out_of_scope: int
    appended: int
    matched: int
    rate: float | None
    table_rows: int


REPORT_SCHEMA = ("release_month date, lines bigint, rejected bigint, out_of_scope bigint, appended bigint, "
                 "matched bigint, rate double, table_rows bigint")


def load_monthly_file(spark: SparkSession, path: str, release_month: dt.date, lookup: DataFrame,
                      warehouse: Warehouse, paths: LoadPaths, rejected_dir: str) -> MonthlyReport:
    """Append the in-scope records of one monthly file, with areas from ``lookup``, to the warehouse table.

    Status is not read, so changes and deletions are appended like additions.
    Lines that are no records are added to ``rejected_dir`` with their reason.
    """
    lines = read_update_file(spark, path, release_month.isoformat())
    quarantine_update_lines(lines).write.mode("append").parquet(rejected_dir)
    total, good = lines.agg(F.count(F.lit(1)), F.count_if(is_well_formed("line", len(SALE_COLUMNS)))).first()
    rejected = total - good
    write_parquet_chunked(stage_sales(parse_update_lines(lines)), f"{paths.staging}/sales", STAGED_FILE_ROWS)
    staged = spark.read.parquet(f"{paths.staging}/sales")
    result = load_sales(spark, staged, lookup, warehouse, "append", paths)
    rows = 0 if result.max_index is None else result.max_index - result.min_index + 1  # ids have no gaps
    return MonthlyReport(release_month, total, rejected, total - rejected - result.total, result.total,
                         result.matched, result.rate, rows)


def monthly_reports(spark: SparkSession, reports: list[MonthlyReport]) -> DataFrame:
    """The reports as a table."""
    return spark.createDataFrame([tuple(vars(r).values()) for r in reports], REPORT_SCHEMA).orderBy(F.col("release_month"))
