"""Single CSV files that many tasks write and read in pieces."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from deedlink.plans.warehouse import EXPORT_SCHEMA, compact_export
from deedlink.sinks import files
from deedlink.sinks.files import CSV_READ_OPTIONS, read_csv_files, read_csv_folder, write_csv_files, write_csv_parts

# Invented records with text that needs quotes.
ROWS = [(f"{i}", [None, "", 'a "b", c', "two\nlines", " edge ", "end\r", "é", "\\"][i % 8], i) for i in range(400)]


@pytest.mark.parametrize("n", [1, 3])
def test_files_written_in_turns(spark, scratch, monkeypatch, n):
    monkeypatch.setattr(files, "TURN_BYTES", 1_000)
    df = spark.createDataFrame(ROWS, "id string, text string, n int").repartition(7)
    for _ in range(2):  # the second write replaces the first
        write_csv_files(df, f"{scratch}/out", n)
    written = glob.glob(f"{scratch}/out/part-*")
    assert len(written) == n
    for file in written:
        with open(file, newline="") as f:
            text = f.read()
        assert text.startswith("id,text,n\n") and text.count("id,text,n") == 1
    whole = spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(f"{scratch}/out")
    assert sorted(map(tuple, whole.collect())) == sorted(ROWS, key=lambda r: r[0])


def test_one_large_file_is_written_and_read_by_many_tasks(spark, scratch):
    df = spark.createDataFrame(ROWS, "id string, text string, n int").repartition(5)
    write_csv_files(df, f"{scratch}/out", 1)
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_csv_files(spark, f"{scratch}/out", df.schema)
        assert found.rdd.getNumPartitions() > read_csv_folder(spark, f"{scratch}/out", df.schema).rdd.getNumPartitions()
        assert found.schema == df.schema
        assert sorted(map(tuple, found.collect())) == sorted(ROWS, key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)


def test_an_interrupted_turn_is_continued(scratch):
    import pandas as pd

    with open(f"{scratch}/part", "wb") as f:
        f.write(b"0123456789")
    with open(f"{scratch}/file", "wb") as f:
        f.write(b"head\n012")  # an earlier attempt ended here
    pieces = pd.DataFrame([(f"{scratch}/file", 5, f"{scratch}/part", 0, 6), (f"{scratch}/file", 11, f"{scratch}/part", 6, 4)],
                          columns=["file", "start", "part", "offset", "length"])
    list(files.appender(scratch)(iter([pieces])))
    with open(f"{scratch}/file", "rb") as f:
        assert f.read() == b"head\n0123456789"


def test_no_rows_give_files_with_headers_only(spark, scratch):
    df = spark.createDataFrame([], "id string, text string")
    write_csv_files(df, f"{scratch}/out", 2)
    assert len(glob.glob(f"{scratch}/out/part-*")) == 2
    assert read_csv_files(spark, f"{scratch}/out", df.schema).count() == 0


def test_compacted_export_is_read_by_many_tasks(spark, scratch):
    names = EXPORT_SCHEMA.names
    rows = spark.range(300).select(*[F.concat_ws("\n", F.lit(c), "id").alias(c) for c in names])
    write_csv_parts(rows, f"{scratch}/export")
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = compact_export(spark, f"{scratch}/export", f"{scratch}/compact")
        assert found.rdd.getNumPartitions() > len(glob.glob(f"{scratch}/compact/part-*")) == 1
        assert found.exceptAll(rows).count() == 0 and found.count() == 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)


def test_a_file_without_header_holds_the_rows_of_all_parts(spark, scratch):
    df = spark.createDataFrame(ROWS, "id string, text string, n int").repartition(5)
    write_csv_files(df, f"{scratch}/out", 1, header=False)
    assert len(glob.glob(f"{scratch}/out/part-*")) == 1
    # Without a header line, the reader could take the "\r" of a first record for the end of a line.
    options = CSV_READ_OPTIONS | {"header": "false", "lineSep": "\n"}
    found = spark.read.schema(df.schema).options(**options).csv(f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == sorted(ROWS, key=lambda r: r[0])
