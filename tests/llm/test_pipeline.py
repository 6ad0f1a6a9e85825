"""The whole corpus pipeline on the smallest tables, and each stage on no rows."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from corpus_pipeline import STAGES
from pyspark.sql import functions as F

from deedlink.llm.decontamination import contamination
from deedlink.llm.near_dedup import near_duplicates
from deedlink.sources.tables import read_table


def test_result_is_clean_and_balanced(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).cache()
    docs = read_table(spark, small_dir, "documents")
    assert rows.columns == docs.columns + ["shard", "slot"]
    assert rows.select(docs.columns).exceptAll(docs).count() == 0
    assert 0.5 * docs.count() < rows.count() < docs.count()
    assert near_duplicates(rows).filter("NOT kept").count() == 0
    assert contamination(rows, read_table(spark, small_dir, "benchmark")).filter("contaminated").count() == 0
    slots = defaultdict(list)
    for r in rows.select("shard", "slot").collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == corpus_pipeline.SHARDS
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_shards_follow_the_mixed_order(spark, small_dir, scratch):
    docs = read_table(spark, small_dir, "documents")
    corpus_pipeline.mix_in_order(spark, docs, small_dir).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    place = {r.doc_id: i for i, r in enumerate(mixed.select("doc_id").coalesce(1).collect())}
    by_shard = defaultdict(list)
    dealt = corpus_pipeline.deal_into_shards(spark, mixed, small_dir).select("doc_id", "shard", "slot").collect()
    order = {r.doc_id: (r.part, r.row) for r in mixed.selectExpr(
        "doc_id", "_metadata.file_name AS part", "_metadata.row_index AS row").collect()}
    for r in sorted(dealt, key=lambda r: r.slot):
        by_shard[r.shard].append(order[r.doc_id])
    assert len(place) == len(dealt) == docs.count()
    assert all(v == sorted(v) for v in by_shard.values())


def test_rows_without_an_id_of_their_own(spark, small_dir):
    leak = read_table(spark, small_dir, "benchmark").filter("text IS NOT NULL").orderBy("item_id").first()["text"]
    one, other = " ".join(f"one{i}" for i in range(30)), " ".join(f"other{i}" for i in range(30))
    schema = "doc_id long, text string"
    leaks = spark.createDataFrame([(None, leak), (1, leak), (1, one), (None, None)], schema)
    kept = corpus_pipeline.drop_benchmark_text(spark, leaks, small_dir).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (None, None)]))
    copies = spark.createDataFrame(
        [(1, one), (1, one), (2, one), (2, other), (None, other), (None, other), (3, None), (3, None), (4, None)], schema)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, copies, small_dir).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (None, other), (3, None), (4, None)]))


def test_short_benchmark_items_remove_nothing(spark, scratch):
    long = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "Yes"), (2, long), (3, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes it is"), (2, f"before {long} after"), (3, "Yes")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, scratch).collect()) == [1, 3]


def test_columns_of_any_name_survive(spark, small_dir):
    extra = {c: F.lit(c) for c in ("perplexity", "quality_kept", "mix_block", "mix_position", "document", "key", "id")}
    docs = read_table(spark, small_dir, "documents").withColumns(extra)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert all(r[c] == c for r in docs.limit(5).collect() for c in extra)


def test_stages_without_rows(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, small_dir).count() == 0
