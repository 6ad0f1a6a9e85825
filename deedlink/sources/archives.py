"""Certificate archives: ZIP files holding one CSV member with a header row.

A ZIP cannot be split, so each archive is one task, many of them at a time. The
task streams the member straight from shared storage, unpacking as it reads, and
passes rows on in bounded batches. So its memory stays the same however large
the archive is. Columns are aligned by header name, so archives whose column
order differs stack correctly; the requested columns a file lacks come back null.
"""

from __future__ import annotations

import contextlib
import csv
import io
import itertools
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import deedlink.sources.archives as _this
from deedlink.sources.fetch import file_addresses, open_file, spread

# Worker functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_this)

BATCH_ROWS = 10_000


@contextlib.contextmanager
def open_member(archive: str, member: str) -> Iterator[io.TextIOWrapper]:
    """The text of the archive's file named ``member``, in whatever folder it lies."""
    with open_file(archive) as stored_file, zipfile.ZipFile(stored_file) as zf:
        names = [n for n in zf.namelist() if n.rsplit("/", 1)[-1] == member]
        if not names:
            raise ValueError(f"{archive}: no member named {member}")
        with zf.open(names[0]) as raw:
            yield io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")


def _member_rows(archive: str, member: str, columns: Sequence[str],
                 required: Sequence[str]) -> Iterator[list[list[str | None]]]:
    with open_member(archive, member) as text:
        reader = csv.reader(text)
        header = next(reader, [])
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{archive}: required columns missing: {missing}")
        positions = [header.index(c) if c in header else None for c in columns]
        records = ([record[p] or None if p is not None and p < len(record) else None for p in positions] for record in reader)
        yield from iter(lambda: list(itertools.islice(records, BATCH_ROWS)), [])


def unpack_archives(spark: SparkSession, archive_dir: str, columns: Sequence[str],
                    member: str = "certificates.csv", required: Sequence[str] = ("LOCAL_AUTHORITY",),
                    glob: str = "*.zip") -> DataFrame:
    """Rows of the ``member`` CSV of every archive under ``archive_dir``:
    ``archive`` (file name), ``dataset`` (name without extension) and the
    requested ``columns`` as text, empty fields as null. An archive lacking a
    ``required`` column fails the job."""
    columns = list(columns)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for file in files["file"]:
                for rows in _member_rows(file, member, columns, required):
                    frame = pd.DataFrame(rows, columns=columns, dtype=object)
                    frame.insert(0, "archive", file.rsplit("/", 1)[-1])
                    yield frame

    schema = ", ".join(["archive string"] + [f"`{c}` string" for c in columns])
    rows = spread(spark, file_addresses(spark, archive_dir, glob)).mapInPandas(unpack, schema)
    return rows.withColumn("dataset", F.left("archive", F.length("archive") - 4))


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Inventory of the files under ``root``: path, length and modification time.

    The content column is never selected, so no file is read. Spark's
    listing skips empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "length", "modificationTime")


def header_columns(spark: SparkSession, archive_dir: str, member: str = "certificates.csv",
                   glob: str = "*.zip") -> DataFrame:
    """(archive, position, col) from the header record of each archive's member."""
    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            found = []
            for file in files["file"]:
                with open_member(file, member) as text:
                    found.append(next(csv.reader(text), []))
            yield pd.DataFrame({"archive": [f.rsplit("/", 1)[-1] for f in files["file"]], "header": found})

    files = spread(spark, file_addresses(spark, archive_dir, glob))
    lines = files.mapInPandas(headers, "archive string, header array<string>")
    return lines.select("archive", F.posexplode("header").alias("_pos", "col")).select(
        "archive", (F.col("_pos") + 1).cast("int").alias("position"), "col")
