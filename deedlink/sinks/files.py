"""File sinks: staged Parquet, CSV exports and the append-only run log.

CSV writes keep leading and trailing spaces (Spark trims them on write by
default), quote fields holding commas, quotes or newlines, double inner
quotes, and write a null as an empty unquoted field.
"""

from __future__ import annotations

import csv
import io
import itertools
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import deedlink.sinks.files as _this
from deedlink.session import work_dir
from deedlink.sinks.intermediate import remove_folder
from deedlink.sources.archives import list_files
from deedlink.sources.csv import csv_records
from deedlink.sources.fetch import CHUNK_BYTES, open_file, open_folder

# Worker functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_this)

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A text no file holds: unquoted nothing is then null, and quoted nothing an empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}

# One task appends about this much to a file before the next task goes on with it.
TURN_BYTES = 256_000_000


def write_parquet_chunked(df: DataFrame, path: str, max_rows: int, mode: str = "overwrite") -> None:
    """Write Parquet files of at most ``max_rows`` rows each; ``mode='overwrite'``
    replaces what an earlier run staged at ``path``.

    Rows are rebalanced first, so that no task without rows writes an empty file.
    """
    df.hint("rebalance").write.mode(mode).option("maxRecordsPerFile", max_rows).parquet(path)


def write_parquet_by_dataset(df: DataFrame, path: str, max_rows: int, mode: str = "overwrite",
                             column: str = "dataset") -> None:
    """Write Parquet with one folder per source dataset, so later reads can
    prune whole archives.

    Rows are rebalanced by dataset first: each task then writes few datasets
    instead of one small file per dataset, and adaptive execution splits a
    dataset too large for one task.
    """
    (df.hint("rebalance", column).write.mode(mode).option("maxRecordsPerFile", max_rows)
     .partitionBy(column).parquet(path))


def write_csv_parts(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A folder of CSV part files, each with its own header line."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def can_append(path: str) -> bool:
    """Whether files of the store that holds ``path`` can be written in several turns."""
    try:
        return isinstance(open_folder(path)[0], (pyarrow.fs.LocalFileSystem, pyarrow.fs.HadoopFileSystem))
    except (ValueError, OSError, NotImplementedError):  # a store that only Spark knows
        return False


def write_csv_files(df: DataFrame, path: str, n: int, mode: str = "overwrite", header: bool = True) -> None:
    """Exactly ``n`` CSV data files (for ``n=1``, a single hand-off file).

    Rows are written as parts in parallel, and tasks then append the parts to the
    files in turn, so that none of them handles more than a bounded piece of a
    file. Stores without appending, such as object stores, get each file from one task.
    """
    spark, options = df.sparkSession, CSV_WRITE_OPTIONS | {"header": str(header).lower()}
    if not can_append(path):
        df.repartition(n).write.mode(mode).options(**options).csv(path)
        return
    parts = work_dir(spark, "csv-parts")
    df.write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).csv(parts)
    sizes = [tuple(r) for r in list_files(spark, parts, "part-*").select("path", "length").orderBy("path").collect()]
    # A partitioned write without rows only prepares the folder, as ``mode`` asks.
    spark.createDataFrame([], "a string, b string").write.mode(mode).partitionBy("a").csv(path)
    first = io.StringIO()
    csv.writer(first, lineterminator="\n").writerow(df.columns if header else [])
    first = first.getvalue().encode() if header else b""
    store, folder = open_folder(path)
    name = uuid.uuid4().hex[:12]
    turns = []
    for i in range(n):
        file, start = f"{folder}/part-{i:05d}-{name}.csv", len(first)
        with store.open_output_stream(file) as stream:
            stream.write(first)
        pieces = []
        for part, size in sizes[i::n]:
            for offset in range(0, size, TURN_BYTES):
                length = min(TURN_BYTES, size - offset)
                pieces.append((file, start, part, offset, length))
                start += length
        turns.append(pieces)
    columns = "file string, start long, part string, offset long, length long"
    for turn in itertools.zip_longest(*[turns_of(pieces) for pieces in turns], fillvalue=[]):
        given = spark.createDataFrame([p for pieces in turn for p in pieces], columns)
        given.repartition(n, "file").sortWithinPartitions("file", "start").mapInPandas(
            appender(path), "bytes long").agg(F.sum("bytes")).collect()
    remove_folder(spark, parts)


def turns_of(pieces: list[tuple]) -> list[list[tuple]]:
    """The pieces of one file, which end in their length, in groups of about ``TURN_BYTES``."""
    turns, room = [], 0
    for piece in pieces:
        if room < piece[-1]:
            turns.append([])
            room = TURN_BYTES
        turns[-1].append(piece)
        room -= piece[-1]
    return turns


def appender(path: str):
    """Appends pieces of parts to the files in ``path``. A repeated attempt goes on where the one before it ended."""
    def append(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_folder(path)
        for frame in frames:
            for file, start, part, offset, length in frame.itertuples(index=False):
                done = store.get_file_info(file).size - start
                if done < length:
                    with open_file(part) as source, store.open_append_stream(file) as target:
                        source.seek(offset + done)
                        left = length - done
                        while left:
                            chunk = source.read(min(left, CHUNK_BYTES))
                            target.write(chunk)
                            left -= len(chunk)
            yield pd.DataFrame({"bytes": [int(frame["length"].sum())]})

    return append


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_csv_folder``, but reads each file in splits, for files with a header too large for one task."""
    records = csv_records(spark, f"{path}/part-*").filter("NOT first")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv("record", columns, CSV_READ_OPTIONS).alias("r")).select("r.*")


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str,
                    parts_only: bool = True) -> DataFrame:
    """Read a CSV folder written by these sinks; with ``parts_only`` files whose
    names do not start with 'part-' are ignored."""
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(schema)
    if parts_only:
        reader = reader.option("pathGlobFilter", "part-*")
    return reader.csv(path)


def append_log_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Append text lines (one string column) to an append-only log folder."""
    lines.coalesce(1).write.mode("append").text(path)
