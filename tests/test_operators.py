"""Generic operators against brute-force answers on small invented tables."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from deedlink.operators.lookup import checked_broadcast, join_back_on_max, max_by_key
from deedlink.operators.ordered import lower_median_stats, previous_in_group, with_dense_ids, with_file_ids
from deedlink.operators.skew import hot_keys, salted_join


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(7)
    # One key holds about a third of the left rows, and one key is null.
    left = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randrange(40)}")) for i in range(3000)]
    right = [(f"k{j}", j) for j in range(30)] + [("hot", 100), ("hot", 101), (None, 7)]
    ldf = spark.createDataFrame(left, "id int, k string")
    rdf = spark.createDataFrame(right, "k string, v int")
    # 1,000 left rows and 2 right rows of the hot key are 2,000 pairs.
    assert [tuple(r) for r in hot_keys(ldf, rdf, ["k"], 150).collect()] == [("hot", 14)]
    for how in ("inner", "left"):
        salted = salted_join(ldf, rdf, ["k"], how, pairs_per_task=150).select("id", "k", "v")
        plain = ldf.join(rdf, "k", how).select("id", "k", "v")
        assert rows_of(salted) == rows_of(plain)


def test_previous_in_group_matches_a_sort(spark):
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        key = "hot" if i % 2 == 0 else f"k{rng.randrange(50)}"
        day = rng.randrange(0, 900)
        value = i if rng.random() < 0.6 else None
        rows.append((key, day, i, value))
    df = spark.createDataFrame(rows, "k string, d int, id int, v int").withColumn("b", F.floor(F.col("d") / 30))
    got = {r["id"]: r["prev"] for r in previous_in_group(df, ["k"], ["d", "id"], "b", "v", "prev").collect()}
    frame = pd.DataFrame(rows, columns=["k", "d", "id", "v"]).sort_values(["k", "d", "id"])
    expected = {}
    for _, group in frame.groupby("k"):
        last = None
        for _, row in group.iterrows():
            expected[int(row["id"])] = last
            if not pd.isna(row["v"]):
                last = int(row["v"])
    assert got == expected


def test_lower_median_matches_definition(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, 2, 3, 10, 50])) for _ in range(500)] + [("c", 4), ("c", 8)]
    stats = {r["g"]: (r["n"], r["mean"], r["median"])
             for r in lower_median_stats(spark.createDataFrame(rows, "g string, p int"), ["g"], "p").collect()}
    frame = pd.DataFrame(rows, columns=["g", "p"])
    for g, group in frame.groupby("g", dropna=False):
        g = None if pd.isna(g) else g
        values = sorted(group["p"])
        median = next(v for v in values if sum(x <= v for x in values) * 2 >= len(values))
        n, mean, got_median = stats[g]
        assert n == len(values) and abs(mean - sum(values) / len(values)) < 1e-9 and got_median == median
    assert stats["c"][2] == 4


def test_dense_ids_are_gapless_from_start(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 3).filter("x != 1")
    ids = sorted(r["rid"] for r in with_dense_ids(df, "rid", 42).collect())
    assert ids == list(range(42, 42 + len(ids)))


def test_checked_broadcast_only_below_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in str(checked_broadcast(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert checked_broadcast(big, max_rows=10) is big


def test_group_maximum_and_join_back(spark):
    df = spark.createDataFrame([("a", 9), ("a", 60), ("a", 100), ("a", 100), ("b", 1)], "k string, v int")
    assert rows_of(max_by_key(df, "k", "v")) == [("a", 100), ("b", 1)]
    assert rows_of(join_back_on_max(df, "k", "v").distinct()) == [("a", 100), ("b", 1)]


def test_nearest_keys_exact_with_and_without_close_candidates(spark):
    from deedlink.plans.matching import nearest_keys
    rows = [("flat1towerqa11aa", "p", "flat2towerqa11aa"), ("flat1towerqa11aa", "p", "flat3towerqa11aa"),
            ("flat1towerqa11aa", "p", "somethingelse"), ("abc", "p", "xyzxyzxyzxyz"), ("abc", "p", "qqqqqqqqq"),
            ("abc", "q", "abd"), ("a", "p", None), ("kö", "p", "ko")]
    df = spark.createDataFrame(rows, "sale_key string, _pc string, candidate_key string")
    got = sorted(tuple(r) for r in nearest_keys(df, near=2).collect())

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    measured = [(*r, lev(r[0], r[2])) for r in rows if r[2] is not None]
    best = {}
    for key, pc, _, d in measured:
        best[key, pc] = min(d, best.get((key, pc), d))
    assert got == sorted(m for m in measured if m[3] == best[m[0], m[1]])


def test_file_ids_are_gapless_over_several_files(spark, scratch):
    spark.range(0, 1000, numPartitions=7).write.parquet(f"{scratch}/rows")
    numbered = with_file_ids(spark.read.parquet(f"{scratch}/rows"), "rid", 42)
    assert numbered.columns == ["id", "rid"]
    assert sorted(r["rid"] for r in numbered.collect()) == list(range(42, 1042))
    empty = with_file_ids(spark.read.schema("id long").parquet(f"{scratch}/rows").limit(0), "rid")
    assert empty.count() == 0
