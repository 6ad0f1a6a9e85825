"""CSV sources: the headerless sales file, header files and per-dataset folders.

Quotes inside fields are doubled in these files, so the escape character is
the quote itself. Every column is read as text; typing happens later with
lenient casts.

A field may hold line breaks inside its quotes. Spark reads such a file in one
task, because a split cannot know whether it begins inside quotes. Here the
lines are read in many tasks instead, and the quotes counted up to each split
tell how it begins.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import deedlink.sources.csv as _this
from deedlink.domain import SALE_COLUMNS, SALE_SCHEMA
from deedlink.operators.lookup import checked_broadcast
from deedlink.operators.ordered import previous_in_group
from deedlink.sinks.intermediate import stored
from deedlink.sources.fetch import file_addresses, open_file, spread

# Worker functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_this)

QUOTING = {"quote": '"', "escape": '"'}
# Splits whose state is sent to every task; more are joined by a shuffle.
MOST_BLOCKS = 1_000_000


def csv_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every record of CSV files as text: ``file`` (its address), ``first`` (whether it is the file's first) and ``record``.

    A line break inside quotes belongs to its record. All files are read in
    splits. Lines are stored once with their place, so that every later step sees
    the same splits. Where no quotes stay open over a line's end, lines are
    records as they stand; only the others are put in order and joined. Empty
    lines between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    # Spark's path of a file as an address, as a listing gives it.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = stored(text.select(
        F.regexp_replace(address, "^file:/+", "file:///").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))), F.lit(2)).alias("odd")),
        "csv-lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odds"), F.min("place").alias("start"))
    blocks = stored(blocks.select("file", "block", "odds", F.when(F.col("block") == 0, F.col("start")).alias("start"),
                                  (F.coalesce(F.sum("odds").over(before), F.lit(0)) % 2).alias("open")), "csv-blocks")
    placed = lines.join(checked_broadcast(blocks, MOST_BLOCKS), ["file", "block"]).withColumn(
        "first", F.coalesce(F.col("place") == F.col("start"), F.lit(False)))
    record = F.regexp_replace("line", r"\r\z", "").alias("record")
    whole = placed.filter("odds = 0 AND open = 0").select("file", "first", record)

    earlier = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = (F.col("open") + F.coalesce(F.sum("odd").over(earlier), F.lit(0))) % 2
    mixed = stored(placed.filter("odds > 0 OR open = 1").withColumn("inside", inside), "csv-open-blocks")
    single = mixed.filter("inside = 0 AND odd = 0").select("file", "first", record)
    opener = F.when(F.col("inside") == 0, F.struct("place", "first"))
    parts = previous_in_group(mixed.filter("inside = 1 OR odd = 1").withColumn("opener", opener),
                              ["file"], ["block", "place"], "block", "opener", "before")
    ordered = F.sort_array(F.collect_list(F.struct("block", "place", "line")))
    joined = parts.groupBy("file", F.coalesce("opener", "before").alias("opener")).agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("line")).select(
        "file", F.col("opener.first").alias("first"), record)
    return whole.unionByName(single).unionByName(joined).filter("record <> ''")


def parsed_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file`` and the given ``columns`` of CSV records, by position and all text.

    Missing last fields are null, and fields beyond ``columns`` are ignored.
    """
    fields = [f"c{i}" for i in range(len(columns))]
    parsed = F.from_csv("record", ", ".join(f"{c} string" for c in fields),
                        QUOTING | {"maxColumns": str(max(len(fields), 20_000) + 1_000)})
    return records.select("file", parsed.alias("r")).select(
        "file", *[F.col("r")[f].alias(c) for f, c in zip(fields, columns)])


def read_headerless_sales(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The 16 positional sale fields of a headerless file, all text; ``multi_line`` allows line breaks in fields."""
    if multi_line:
        return parsed_records(csv_records(spark, path), SALE_COLUMNS).drop("file")
    return spark.read.schema(SALE_SCHEMA).options(**QUOTING).csv(path)


def read_csv_with_header(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file or folder with a header line; every column is text."""
    return (spark.read.options(header="true", **QUOTING)
            .option("multiLine", str(multi_line).lower()).csv(path))


def read_csv_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Only the files of ``folder`` whose names start with 'part-'."""
    return spark.read.options(header="true", **QUOTING).option("pathGlobFilter", "part-*").csv(folder)


def read_csv_datasets(spark: SparkSession, root: str, columns: Sequence[str],
                      required: Sequence[str] = ("LOCAL_AUTHORITY",), glob: str = "*.csv") -> DataFrame:
    """Rows of the CSV files below ``root``, one folder per dataset: ``dataset`` and ``columns``, all text.

    Columns are found by the names in each file's own header, so their number
    and order may differ; those a file lacks are null. Files with equal headers
    are parsed together. A file without a ``required`` column, or without a header,
    is an error.
    """
    files = file_addresses(spark, root, glob)
    kinds = stored(file_headers(spark, files), "csv-headers").groupBy("header").agg(F.collect_list("file").alias("files"))
    kinds = [(r["header"], r["files"]) for r in kinds.collect()]
    for header, found in kinds:
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{min(found)}: required columns missing: {missing}")
    rows = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["dataset", *columns]))
    records = csv_records(spark, files).filter("NOT first") if files else None
    for header, found in kinds:
        places = [f"c{i}" for i in range(len(header))]
        rows = rows.unionByName(parsed_records(records.filter(F.col("file").isin(found)), places).select(
            F.element_at(F.split("file", "/"), -2).alias("dataset"),
            *[(F.col(places[header.index(c)]) if c in header else F.lit(None).cast("string")).alias(c) for c in columns]))
    return rows


def file_headers(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """(file, header) for each file: the names in its first record. Only the start of a file is read."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            headers = []
            for file in frame["file"]:
                with open_file(file) as stream:
                    headers.append(next(csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")), []))
            yield pd.DataFrame({"file": frame["file"], "header": headers})

    return spread(spark, files).mapInPandas(read, "file string, header array<string>")
