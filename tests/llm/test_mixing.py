"""The deviation bound of the mix, for every prefix."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from llm.cases import documents, no_documents, texts
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deedlink.llm.mixing import fair_schedule, mix_sources, mixed_documents


@pytest.mark.parametrize("weights", [{1: 1e9, 2: 3e8, 3: 7e6}, {1: 50, 2: 30, 3: 11.5, 4: 0.01, 5: 8.49}, {1: 1, 2: 1, 3: 1}])
def test_every_prefix_is_within_one_block_of_the_exact_target(weights):
    shares = {s: w / sum(weights.values()) for s, w in weights.items()}
    given = dict.fromkeys(weights, 0)
    plan = fair_schedule(weights, dict.fromkeys(weights, 10**9))
    for t, (source, nth, release, due, slot) in enumerate(itertools.islice(plan, 1_000_000), 1):
        assert slot == t - 1 and release <= slot < due and nth == given[source]
        given[source] += 1
        assert all(abs(given[s] - share * t) < 1 + 1e-6 for s, share in shares.items())


def test_sources_that_run_out_leave_their_slots_empty():
    plan = list(fair_schedule({1: 3.0, 2: 1.0}, {1: 3, 2: 3, 3: 0}))
    assert [p[:2] for p in plan] == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2)]
    assert [p[4] for p in plan] == [0, 1, 2, 3, 4, 8]
    assert list(fair_schedule({}, {})) == []


def test_mix_of_rows(spark):
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, "small")
        .otherwise(None).alias("source"))
    rows = mix_sources(docs, {"big": 3.0, "small": 1.0}, 1.0, block_rows=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3_000))
    assert len({r.mix_position for r in rows}) == 3_000
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in rows)
    # Until the first source runs out, blocks of five rows follow the weights 3, 1 and 1.
    share = dict(zip(("big", "small", None), (0.6, 0.2, 0.2)))
    end = min(max(r.mix_slot for r in rows if r.source == s) for s in share)
    given = Counter()
    blocks = sorted({(r.mix_slot, r.source) for r in rows}, key=lambda b: b[0])
    for t, (slot, source) in enumerate(blocks, 1):
        if slot > end:
            break
        given[source] += 1
        assert all(abs(given[s] - w * t) < 1.0001 for s, w in share.items())


def test_blocks_grow_with_the_data(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "CAST(id % 3 AS STRING) AS source")
    rows = mix_sources(docs, {"0": 1.0, "1": 1.0, "2": 1.0}, None, most_blocks=10).collect()
    assert len({r.mix_slot for r in rows}) == 12 and len({r.mix_position for r in rows}) == 1_000


def test_each_of_many_sources_has_its_own_weight(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6_000, "big").otherwise(
        F.concat(F.lit("site"), F.col("id") % 300)).alias("source"))
    blocks = {(r.source, r.mix_block): r for r in mixed_documents(docs).collect()}
    assert sum(block == 0 for _, block in blocks) == 301
    assert len({r.mix_slot for r in blocks.values()}) == len(blocks)
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in blocks.values())
    # All sites have 20 rows, so all are due as often; the big source has sqrt(300) times their weight.
    due = {s: r.mix_deadline for (s, block), r in blocks.items() if block == 0}
    assert all(280 < due[s] < 340 for s in due if s != "big") and due["big"] in (18, 19, 20)


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, texts(groups=2))
    docs = docs.union(docs.limit(3))
    mixed = mixed_documents(docs)
    assert mixed.select(docs.columns).exceptAll(docs).count() == 0 and mixed.count() == docs.count()
    assert mixed_documents(no_documents(spark)).count() == 0


def test_a_source_without_weight_is_not_lost_silently(spark):
    docs = documents(spark, ["a", "b", "c"])
    with pytest.raises(PySparkException):
        mix_sources(docs, {"hot": 1.0}, None).collect()
