"""The sharding law, gapless slots and limited movement."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from llm.cases import documents, no_documents, texts
from pyspark.sql import functions as F

from deedlink.llm.sharding import assign_shards


def slots(rows) -> dict[int, list[int]]:
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r.slot)
    return {s: sorted(v) for s, v in out.items()}


@pytest.mark.parametrize("count", [1, 15, 1_003])
def test_counts_differ_by_one_at_most(spark, count):
    rows = assign_shards(spark.range(count).withColumnRenamed("id", "doc_id"), 16).collect()
    found = slots(rows)
    assert sorted(r.doc_id for r in rows) == list(range(count))
    sizes = [len(found.get(s, [])) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in found.values())


def test_one_more_shard_moves_little(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in assign_shards(docs, 16).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, 17).collect()}
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 17 <= moved < 0.2  # dealing all rows anew would move 94%


def test_slack_keeps_more_rows_at_home(spark):
    docs = spark.range(5_000).withColumnRenamed("id", "doc_id")
    sizes = Counter(r.shard for r in assign_shards(docs, 8, slack=0.1).collect())
    assert sum(sizes.values()) == 5_000 and max(sizes.values()) <= 688


def test_slots_follow_an_order(spark):
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id")
    rows = assign_shards(docs, 4, order=F.lit(50_000) - F.col("doc_id")).collect()
    by_shard = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.slot):
        by_shard[r.shard].append(r.doc_id)
    assert all(ids == sorted(ids, reverse=True) for ids in by_shard.values())
    assert all(v == list(range(10_000)) for v in slots(rows).values())


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, texts(groups=2))
    docs = docs.union(docs.limit(3)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    placed = assign_shards(docs, 3)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert placed.drop("shard", "slot").exceptAll(docs.drop("shard")).count() == 0
    assert placed.count() == docs.count()
    assert assign_shards(no_documents(spark), 3).count() == 0
