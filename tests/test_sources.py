"""Sources on files the tests write: CSV, ZIP archives, manifests and fetches."""

from __future__ import annotations

import csv
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from deedlink.domain import SALE_COLUMNS
from deedlink.sources.archives import header_columns, list_files, unpack_archives
from deedlink.sources.csv import csv_records, read_csv_datasets, read_csv_parts, read_csv_with_header, read_headerless_sales
from deedlink.sources.fetch import basic_auth_header, fetch_files
from deedlink.sources.manifest import manifest_file_names


def write_zip(path, header, rows, member="certificates.csv"):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(member, buf.getvalue())


def test_headerless_sales_keep_quotes_commas_and_nulls(spark, scratch):
    # Invented records.
    record = ["{A}", "100", "2020-01-01 00:00", "ZZ1 1AB", "F", "N", "L", 'ROSE "COURT", EAST', "", "MILL ROAD",
              "", "LONDON", "D", "GREATER LONDON", "A", "A"]
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", newline="") as fh:
        csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC).writerow(record)
        fh.write("{B},5,2009-12-31 00:00,,S,Y,F,7,,LANE,,TOWN,D,KENT,B,A\n")
    rows = read_headerless_sales(spark, path).orderBy("TRANSACTION_UNIQUE_IDENTIFIER").collect()
    assert rows[0]["PAON"] == 'ROSE "COURT", EAST'
    assert rows[1]["POSTCODE"] is None and rows[1]["COUNTY"] == "KENT"
    assert list(rows[0].asDict()) == SALE_COLUMNS


def test_one_file_with_line_breaks_is_read_in_splits(spark, scratch):
    # Invented records.
    rng = random.Random(8)
    pieces = ["MILL", " ", "\n", "\n\n", '"', ",", "é", "'", ""]
    rows = [[f"{{{i}}}", *["".join(rng.choices(pieces, k=rng.choice([0, 1, 3]))) for _ in range(15)]] for i in range(400)]
    rows[200][7] = "\n".join("x" * 40 for _ in range(300))  # over several splits
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh, lineterminator=end).writerows(rows)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        try:
            records = csv_records(spark, os.path.join(scratch, f"{name}.csv"))
            found = read_headerless_sales(spark, os.path.join(scratch, f"{name}.csv"), multi_line=True).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert records.filter("first").select("record").first()["record"].startswith("{0}")
        assert sorted(map(tuple, found)) == sorted(tuple(v or None for v in row) for row in rows)


def test_csv_datasets_keep_every_column_and_file(spark, scratch):
    wide = [f"C{i}" for i in range(300)]
    files = {"wide-2020": [[*wide, "POSTCODE", "LOCAL_AUTHORITY"], [*map(str, range(300)), "ZZ1 1AB", "L1"]],
             "late 2021": [["LOCAL_AUTHORITY", "C299"], ["L2", 'a "b"\nc, '], ["L3", ""]], "empty-2020": [["LOCAL_AUTHORITY"]]}
    for name, rows in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "certificates.csv"), "w", newline="") as fh:
            csv.writer(fh).writerows(rows)
    columns = ["LOCAL_AUTHORITY", "POSTCODE", "C299"]
    found = read_csv_datasets(spark, scratch, columns).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("late 2021", "L2", None, 'a "b"\nc, '), ("late 2021", "L3", None, None), ("wide-2020", "L1", "ZZ1 1AB", "299")]
    for name, text in (("other", "POSTCODE\nZZ1 1AB\n"), ("void", "")):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "certificates.csv"), "w") as fh:
            fh.write(text)
        with pytest.raises(ValueError, match=f"{name}.*LOCAL_AUTHORITY"):
            read_csv_datasets(spark, os.path.join(scratch, name), columns)


def test_csv_datasets_align_reordered_headers(spark, scratch):
    files = {"domestic-2020": [["LOCAL_AUTHORITY", "ADDRESS", "TOTAL_FLOOR_AREA"], ["L1", '1, "A" St', "50"], [None, "x", None]],
             "display-2020": [["ADDRESS", "LOCAL_AUTHORITY"], ["2 B St", "L2"]], "empty-2020": [["LOCAL_AUTHORITY"]]}
    for name, rows in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "certificates.csv"), "w", newline="") as fh:
            csv.writer(fh).writerows(rows)
    found = read_csv_datasets(spark, scratch, ["LOCAL_AUTHORITY", "ADDRESS", "TOTAL_FLOOR_AREA"]).collect()
    assert sorted((tuple(r) for r in found), key=str) == [
        ("display-2020", "L2", "2 B St", None), ("domestic-2020", "L1", '1, "A" St', "50"),
        ("domestic-2020", None, "x", None)]
    one = read_csv_with_header(spark, os.path.join(scratch, "domestic-2020"))
    assert one.columns == files["domestic-2020"][0] and one.first()["ADDRESS"] == '1, "A" St'


def test_archives_unpack_by_header_name_and_fail_without_authority(spark, scratch):
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    write_zip(os.path.join(good, "domestic-2020.zip"), ["LMK_KEY", "ADDRESS", "LOCAL_AUTHORITY"], [["1", "Flat 1, 2 Road", "L1"]])
    write_zip(os.path.join(good, "display-2020.zip"), ["LOCAL_AUTHORITY", "LMK_KEY", "ADDRESS", "TOTAL_FLOOR_AREA"],
              [["L2", "2", "3 Road", "80"]])
    rows = {r["LMK_KEY"]: r for r in unpack_archives(spark, good, ["LMK_KEY", "ADDRESS", "TOTAL_FLOOR_AREA"]).collect()}
    assert rows["1"]["ADDRESS"] == "Flat 1, 2 Road" and rows["1"]["TOTAL_FLOOR_AREA"] is None
    assert rows["2"]["TOTAL_FLOOR_AREA"] == "80" and rows["2"]["dataset"] == "display-2020"
    cols = {(r["archive"], r["position"]): r["col"] for r in header_columns(spark, good).collect()}
    assert cols[("display-2020.zip", 1)] == "LOCAL_AUTHORITY"
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    write_zip(os.path.join(bad, "odd-2020.zip"), ["LMK_KEY", "ADDRESS"], [["3", "x"]])
    with pytest.raises(Exception, match="LOCAL_AUTHORITY"):
        unpack_archives(spark, bad, ["LMK_KEY"]).collect()
    with open(os.path.join(bad, "truncated.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 not really a zip")
    with pytest.raises(Exception):
        unpack_archives(spark, bad, ["LMK_KEY"], glob="truncated.zip").collect()


def test_file_inventory_lists_every_file(spark, scratch):
    for i in range(1100):
        folder = os.path.join(scratch, f"d{i % 7}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"f{i}.bin"), "wb") as fh:
            fh.write(b"x")
    assert list_files(spark, scratch).count() == 1100


def test_csv_parts_only(spark, scratch):
    for name in ["part-00000.csv", "_SUCCESS", "notes.csv"]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("a,b\n1,2\n" if name.endswith(".csv") else "")
    assert read_csv_parts(spark, scratch).count() == 1


def test_manifest_object_array_and_empty(spark):
    payloads = [(1, '{"files": {"a-2020.zip": {"size": 1}, "b.zip": {}}}'), (2, '{"files": ["c-2011.zip", "d.zip"]}'),
                (3, '{"files": []}'), (4, '{"other": 1}')]
    names = sorted((r[0], r[1]) for r in manifest_file_names(
        spark.createDataFrame(payloads, "manifest_id bigint, payload string")).collect())
    assert names == [(1, "a-2020.zip"), (1, "b.zip"), (2, "c-2011.zip"), (2, "d.zip")]


def test_fetch_streams_files_and_reports_errors(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "a.zip"), "wb") as fh:
        fh.write(b"z" * 250_000)
    urls = spark.createDataFrame([(f"file://{src}/a.zip", "a.zip"), (f"file://{src}/missing.zip", "missing.zip")],
                                 "url string, name string")
    dest = os.path.join(scratch, "dest")
    rows = {r["url"].rsplit("/", 1)[-1]: r for r in fetch_files(urls, dest, fail=False, tasks=2).collect()}
    assert rows["a.zip"]["bytes"] == 250_000 and rows["a.zip"]["error"] is None
    assert rows["missing.zip"]["error"] is not None
    with pytest.raises(Exception):
        fetch_files(urls, dest, fail=True).collect()
    assert basic_auth_header("u", "p") == {"Authorization": "Basic dTpw"}
