"""Revisit records against a plain search through all records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deedlink.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, page string"


@pytest.mark.parametrize("url,same", [
    ("http://www.Example.com:80/a/?b=2&a=1#x", "https://example.com/a?a=1&b=2"),
    ("https://example.com/?utm_source=x", "example.com"),
    ("http://example.com/A", "http://example.com/A/")])
def test_spellings_of_one_page(spark, url, same):
    row = spark.range(1).select(canonical_url(F.lit(url)).alias("a"), canonical_url(F.lit(same)).alias("b")).first()
    assert row.a == row.b


def test_parameters_that_choose_content_stay(spark):
    one, other = (F.lit(f"http://example.com/files?ref={branch}") for branch in ("main", "dev"))
    assert spark.range(1).select(canonical_url(one) != canonical_url(other)).first()[0]


def test_matches_search(spark):
    rng = random.Random(6)
    start = datetime(2025, 1, 1)
    records = []
    for i in range(400):
        url = f"http://site{rng.choice((0, 0, 0, 1, 2))}.example/p"
        headers = {"ETag": f'"v{rng.randrange(2)}"', "Content-Length": str(i), "X-Seen": str(i)}
        records.append((i, url, start + timedelta(hours=rng.randrange(200)), rng.choice((200, 304, 304, 404)),
                        headers, "clash"))
    records += [(900, None, start, 304, {}, None), (901, "http://site0.example/p", None, 304, None, None),
                (902, "http://never.example", start, 304, None, None)]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in records if r[3] == 304}
    for i, url, at, status, headers, _ in records:
        if status != 304:
            continue
        earlier = [r for r in records if r[3] == 200 and r[1] == url and url and at and (r[2], r[0]) < (at, i)]
        if not earlier:
            assert (found[i].outcome, found[i].response_id, found[i].headers) == ("no earlier response", None, None)
            continue
        last = max(earlier, key=lambda r: (r[2], r[0]))
        assert found[i].response_id == last[0]
        if last[4]["ETag"] == headers["ETag"]:
            assert found[i].headers == {"etag": headers["ETag"], "content-length": str(last[0]), "x-seen": str(i)}
        else:
            assert (found[i].outcome, found[i].headers) == ("validators differ", None)


def test_validators(spark):
    at = datetime(2025, 1, 1)
    day = "Wed, 01 Jan 2025 00:00:00 GMT"
    records = [(1, "http://a.example", at, 200, {"Last-Modified": day, "etag": 'W/"x"'}, None)]
    asked = [({"ETag": '"x"'}, True), ({"last-modified": day}, True), ({"last-modified": "other"}, False),
             ({"ETag": '"y"', "Last-Modified": day}, False), ({}, True), (None, True)]
    records += [(10 + i, "http://a.example", at + timedelta(1), 304, h, None) for i, (h, _) in enumerate(asked)]
    found = {r.record_id: r.outcome for r in resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()}
    assert [found[10 + i] == "resolved" for i in range(len(asked))] == [ok for _, ok in asked]


def test_no_rows(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
