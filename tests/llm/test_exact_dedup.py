"""Exact duplicates against grouping the whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from llm.cases import documents, no_documents, texts

from deedlink.llm.exact_dedup import exact_duplicates


def test_groups_equal_texts(spark):
    rows = texts() + ["same start " * 40 + "a", "same start " * 40 + "b"]
    groups = defaultdict(list)
    for i, text in enumerate(rows):
        groups[text or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    found = exact_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None)], "doc_id long, text string")
    found = sorted((tuple(r)[:4] for r in exact_duplicates(docs).collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (None, 1, 3, False), (None, None, 1, True)]


def test_no_rows(spark):
    assert exact_duplicates(no_documents(spark)).count() == 0
