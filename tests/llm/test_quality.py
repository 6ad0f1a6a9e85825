"""The quality model on held-out labels, and on odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from llm.cases import documents, no_documents, texts
from pyspark.sql import functions as F

from deedlink.llm.quality import ORDER, judged, sequences, surprises, train, with_repeats_marked
from deedlink.sources.tables import read_table


def test_held_out_labels(spark, medium_dir):
    docs, labels = (read_table(spark, medium_dir, t) for t in ("documents", "labels"))
    known = judged(docs, labels.filter("doc_id % 2 = 0"))
    held_out = known.join(labels.filter("doc_id % 2 = 1"), "doc_id").select("quality", "quality_kept").toPandas()
    kept = held_out.groupby("quality")["quality_kept"].mean()
    assert kept[1] > 0.95 and kept[0] < 0.15


def test_chances_add_up(spark):
    known = texts(groups=3)
    levels = train(documents(spark, known).withColumn("block", F.lit(0)))
    characters = {"\n", *"".join(with_repeats_marked(t or "") for t in known)}
    contexts = ["\n" * (ORDER - 1), "rive", "xxxx", "q§q§", "a ri", "ston"]
    grams = spark.createDataFrame([(c + last,) for c in contexts for last in characters | {"§"}], "gram string")
    found = surprises(grams, levels).toPandas()
    assert len(found) == len(contexts) * (len(characters) + 1)
    chance = np.exp2(-found["surprise"].astype(np.float64)).groupby(found["gram"].str[:-1]).sum()
    assert len(chance) == len(contexts)
    assert np.allclose(chance, 1, atol=1e-3)


def test_letters_of_every_alphabet_count(spark):
    rng = random.Random(3)
    words = "река камень тихий мост утро старый мельница дорога свет семь под над".split()
    good = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    # Made up for the test: the same texts with every letter moved on by five places.
    bad = ["".join(chr(ord(c) + 5) if c != " " else c for c in text) for text in good[:20]]
    docs = documents(spark, good + bad).withColumn("lang", F.lit("ru"))
    labels = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = {r.doc_id for r in judged(docs, labels).filter("quality_kept").collect()}
    assert kept == set(range(60))


def test_same_judgement_from_files(spark, scratch):
    docs = documents(spark, texts(groups=4))
    labels = spark.range(0, 60, 2).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    docs.repartition(3).write.parquet(f"{scratch}/documents")
    columns = ["doc_id", "perplexity", "perplexity_limit", "quality_kept"]
    in_memory, from_files = (judged(d, labels).select(columns).toPandas().sort_values("doc_id").reset_index(drop=True)
                             for d in (docs, spark.read.parquet(f"{scratch}/documents")))
    assert np.allclose(in_memory["perplexity"], from_files["perplexity"])
    assert (in_memory["quality_kept"] == from_files["quality_kept"]).all()


def test_sequences_take_little_memory():
    """Tasks hold the sequences of millions of characters, next to everything else that an executor does."""
    long = ["river stone walks " * 100] * 500
    tracemalloc.start()
    found = sequences(long)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found) and peak < 30 * sum(map(len, long))


def test_repeated_words_are_marked():
    assert with_repeats_marked("a a b  b\nb c") == "a\x01a b  b\nb c"
    assert with_repeats_marked("") == ""


def test_odd_rows(spark):
    docs = documents(spark, texts(groups=2))
    docs = docs.union(docs.limit(3))
    labels = spark.createDataFrame([(20, 1, 0), (20, 1, 0), (21, 1, None), (22, 0, 0), (None, 1, 0), (23, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = judged(docs, labels)
    assert found.columns == docs.columns + ["perplexity", "perplexity_limit", "quality_kept"]
    assert found.count() == docs.count()
    assert found.filter("perplexity IS NULL OR quality_kept IS NULL").count() == 0
    assert judged(docs, labels.limit(0)).filter(~F.col("quality_kept")).count() == 0
    assert judged(no_documents(spark), labels).count() == 0
