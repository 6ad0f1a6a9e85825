"""Column expressions on small invented rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deedlink.functions import (
    address_key,
    archive_year,
    clean_label,
    decode_duration,
    decode_old_new,
    decode_property_type,
    parse_area,
    postcode_district,
    price_number,
    transfer_date,
)
from deedlink.functions.casting import null_token


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_sale_and_certificate_keys_meet(spark):
    sale = one(spark, [("FLAT 2", "7", "MILL ROAD", "ZZ1 1AB")], "s string, p string, st string, pc string",
               address_key("s", "p", "st", "pc"))
    cert = one(spark, [("Flat 2, 7 Mill Road", "ZZ1 1AB")], "a string, pc string", address_key("a", "pc"))
    assert sale == cert == ["flat27millroadzz11ab"]


def test_missing_unit_and_null_token(spark):
    rows = [(None, "7", "MILL ROAD", "ZZ1 1AB")]
    schema = "s string, p string, st string, pc string"
    assert one(spark, rows, schema, address_key("s", "p", "st", "pc")) == ["7millroadzz11ab"]
    tokened = address_key(null_token("s", "nan"), "p", "st", "pc")
    assert one(spark, rows, schema, tokened) == ["nan7millroadzz11ab"]


def test_key_collisions_and_punctuation(spark):
    schema = "a string, b string"
    assert one(spark, [("1", "23"), ("12", "3")], schema, address_key("a", "b")) == ["123", "123"]
    keys = one(spark, [("St. Ann's", ""), ("ST ANNS", "")], schema, address_key("a", "b"))
    assert keys[0] != keys[1]
    # Tabs and no-break spaces are kept; only U+0020 and commas go.
    assert one(spark, [("a\tb c, d", None)], schema, address_key("a", "b")) == ["a\tb cd"]


def test_key_normalization_is_idempotent(spark):
    keys = one(spark, [("Flat 2, 7 Mill Road", "ZZ1 1AB")], "a string, pc string", address_key("a", "pc"))
    again = one(spark, [(keys[0], None)], "a string, pc string", address_key("a", "pc"))
    assert again == keys


def test_area_parsing(spark):
    values = ["79.6", "-0.9", "nan", "None", "1e20", " 42 ", "NO DATA!", "", None, "0", "2.5E1", "12.", ".5", "1d"]
    got = one(spark, [(v,) for v in values], "a string", parse_area("a"))
    assert got == [79, 0, None, None, None, 42, None, None, None, 0, 25, 12, 0, None]


def test_area_int_range(spark):
    got = one(spark, [("2147483647.9",), ("2147483648",), ("-2147483648.5",), ("-2147483649",)],
              "a string", parse_area("a"))
    assert got == [2147483647, None, -2147483648, None]


def test_price_types(spark):
    rows = [("16777217",), ("abc",), (None,)]
    assert one(spark, rows, "p string", price_number("p")) == [16777217.0, None, None]
    assert one(spark, rows, "p string", price_number("p", "float"))[0] == 16777216.0


def test_transfer_date(spark):
    rows = [("2010-01-01 00:00",), ("2023-02-30 00:00",), ("nan",), (None,), ("2012-02-29",)]
    assert one(spark, rows, "d string", transfer_date("d")) == [
        dt.date(2010, 1, 1), None, None, None, dt.date(2012, 2, 29)]


def test_decoding_is_exact_and_passes_unknown_codes(spark):
    rows = [("D",), ("d",), ("X",), (None,), ("F",)]
    assert one(spark, rows, "c string", decode_property_type("c")) == [
        "Detached", "d", "X", None, "Flats/Maisonettes"]
    assert one(spark, [("Y",), ("N",), ("y",)], "c string", decode_old_new("c")) == ["newly built", "old", "y"]
    assert one(spark, [("F",), ("L",), ("U",)], "c string", decode_duration("c")) == ["Freehold", "Leasehold", "U"]


def test_postcode_district(spark):
    assert one(spark, [("ZZ1 1AB",), ("ZZ1",), (None,)], "p string", postcode_district("p")) == ["ZZ1", "ZZ1", None]


def test_label_cleaning(spark):
    rows = [("Northam[note 1]",), ("Northam [note 1]",), ("North\nam",), ("Plain",)]
    assert one(spark, rows, "n string", clean_label("n")) == ["Northam", "Northam ", "Northam", "Plain"]


def test_archive_years(spark):
    rows = [("domestic-2009.zip",), ("non-domestic-2010.zip",), ("display-2023-04.zip",), ("all.zip",),
            ("readme.txt",), ("a",)]
    assert one(spark, rows, "f string", archive_year("f")) == [2009, 2010, 2023, None, None, None]
