"""Linking semantics on small invented sales and certificates."""

from __future__ import annotations

import pytest

from deedlink.domain import SALE_COLUMNS
from deedlink.plans.linking import area_lookup, enrich_sales, enrich_sales_compat, link_sales
from deedlink.plans import matching
from deedlink.plans.matching import match_rate, second_pass_match
from deedlink.plans.staging import stage_certificates, stage_sales

SALE_SCHEMA = ", ".join(f"{c} string" for c in SALE_COLUMNS)
CERT_SCHEMA = "dataset string, LOCAL_AUTHORITY string, ADDRESS string, POSTCODE string, TOTAL_FLOOR_AREA string"


def sale(tid, saon, paon, street, postcode, date="2015-05-05 00:00", county="GREATER LONDON", town="LONDON"):
    return (tid, "250000", date, postcode, "F", "N", "L", paon, saon, street, None, town, "D", county, "A", "A")


def certs(spark, rows):
    return spark.createDataFrame(rows, CERT_SCHEMA)


def allowed(spark):
    return spark.createDataFrame([("L1",)], "Code string")


def test_two_kinds_of_zero_area_and_the_rate(spark):
    sales = spark.createDataFrame([sale("{1}", "FLAT 2", "7", "MILL ROAD", "ZZ1 1AB"),
                                   sale("{2}", None, "9", "MILL ROAD", "ZZ1 1AB")], SALE_SCHEMA)
    cert = certs(spark, [("domestic-2020", "L1", "Flat 2, 7 Mill Road", "ZZ1 1AB", "NO DATA!")])
    staged_certs = stage_certificates(cert, allowed(spark))
    enriched = {r["TRANSACTION_UNIQUE_IDENTIFIER"]: r["TOTAL_FLOOR_AREA"]
                for r in enrich_sales(stage_sales(sales), staged_certs).collect()}
    assert enriched == {"{1}": 0, "{2}": 0}
    rate = match_rate(link_sales(stage_sales(sales), area_lookup(staged_certs))).first()
    assert (rate["matched"], rate["total"], rate["rate"]) == (1, 2, 0.5)


def test_numeric_maximum_and_repeats_give_one_row(spark):
    rows = [("domestic-2020", "L1", "7 Mill Road", "ZZ1 1AB", a) for a in ("9", "60", "100", "100", " 99.9")]
    lookup = area_lookup(stage_certificates(certs(spark, rows), allowed(spark))).collect()
    assert [(r["key"], r["TOTAL_FLOOR_AREA"]) for r in lookup] == [("7millroadzz11ab", 100)]


def test_no_matches_and_no_sales(spark):
    sales = spark.createDataFrame([sale("{1}", None, "7", "MILL ROAD", "ZZ1 1AB")], SALE_SCHEMA)
    empty_certs = stage_certificates(certs(spark, []), allowed(spark))
    rate = match_rate(link_sales(stage_sales(sales), area_lookup(empty_certs))).first()
    assert (rate["matched"], rate["total"], rate["rate"]) == (0, 1, 0.0)
    none = match_rate(link_sales(stage_sales(sales.limit(0)), area_lookup(empty_certs))).first()
    assert (none["matched"], none["total"], none["rate"]) == (0, 0, None)


def test_scope_date_edge_and_exact_county(spark):
    rows = [sale("{1}", None, "1", "A", "ZZ1 1AB", date="2009-12-31 00:00"),
            sale("{2}", None, "2", "A", "ZZ1 1AB", date="2010-01-01 00:00"),
            sale("{3}", None, "3", "A", "ZZ1 1AB", date=None),
            sale("{4}", None, "4", "A", "ZZ1 1AB", county="Greater London"),
            sale("{5}", None, "5", "A", "ZZ1 1AB", county=None)]
    kept = [r["TRANSACTION_UNIQUE_IDENTIFIER"] for r in stage_sales(spark.createDataFrame(rows, SALE_SCHEMA)).collect()]
    assert kept == ["{2}"]


def test_town_suffix_misses_first_pass_and_is_recovered_second(spark):
    sales = spark.createDataFrame([sale("{1}", None, "7", "MILL ROAD", "ZZ1 1AB")], SALE_SCHEMA)
    cert = stage_certificates(certs(spark, [("domestic-2020", "L1", "7 Mill Road, LONDON", "ZZ1 1AB", "80")]),
                              allowed(spark))
    assert enrich_sales(stage_sales(sales), cert).first()["TOTAL_FLOOR_AREA"] == 0
    second = second_pass_match(stage_sales(sales), cert).first()
    assert (second["match_pass"], second["TOTAL_FLOOR_AREA"]) == (2, 80)


def test_nan_token_changes_the_key(spark):
    sales = spark.createDataFrame([sale("{1}", None, "7", "MILL ROAD", "ZZ1 1AB")], SALE_SCHEMA)
    cert = stage_certificates(certs(spark, [("domestic-2020", "L1", "7 Mill Road", "ZZ1 1AB", "80")]), allowed(spark))
    headers = spark.createDataFrame([("domestic-2020", "ADDRESS,POSTCODE,TOTAL_FLOOR_AREA,LOCAL_AUTHORITY")],
                                    "dataset string, header string")
    plain = enrich_sales(stage_sales(sales), cert).first()
    compat = enrich_sales_compat(stage_sales(sales), cert, headers).first()
    assert plain["TOTAL_FLOOR_AREA"] == 80 and plain["SAON"] is None
    assert compat["TOTAL_FLOOR_AREA"] == 0 and compat["SAON"] == "nan" and compat["LOCALITY"] == "nan"


def test_staging_requires_the_authority_column(spark):
    no_authority = spark.createDataFrame([("domestic-2020", "7 Mill Road", "ZZ1 1AB", "80")],
                                         "dataset string, ADDRESS string, POSTCODE string, TOTAL_FLOOR_AREA string")
    with pytest.raises(ValueError, match="LOCAL_AUTHORITY"):
        stage_certificates(no_authority, allowed(spark))
    no_area = spark.createDataFrame([("display-2020", "L1", "7 Mill Road", "ZZ1 1AB")],
                                    "dataset string, LOCAL_AUTHORITY string, ADDRESS string, POSTCODE string")
    staged = stage_certificates(no_area, allowed(spark)).first()
    assert staged["TOTAL_FLOOR_AREA"] is None and staged["ADDRESS"] == "7 Mill Road"


def test_certificates_for_address_finds_every_spelling(spark, scratch):
    columns = ["LMK_KEY", "dataset", "LOCAL_AUTHORITY", "ADDRESS", "POSTCODE", "TOTAL_FLOOR_AREA", "LODGEMENT_DATE"]
    rows = [("1", "d", "X", "Flat 1, Mill Tower", "ZZ1 1AB", "50", "2020-01-01"),
            ("2", "d", "X", "FLAT 1 MILL  TOWER ", "zz11ab", None, "2021-01-01"),
            ("2", "d", "X", "FLAT 1 MILL  TOWER ", "zz11ab", None, "2021-01-01"),
            ("3", "d", "X", "Flat 2, Mill Tower", "ZZ1 1AB", "60", "2020-01-01"), ("4", "d", "X", None, None, None, None)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{scratch}/certificates.parquet")
    found = matching.certificates_for_address_job(spark, scratch, "flat1milltowerzz11ab").collect()
    assert sorted(r.LMK_KEY for r in found) == ["1", "2", "2"]
