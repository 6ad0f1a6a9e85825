"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from deedlink.llm import hard_negatives as module
from deedlink.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank string, id string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in known:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(n, k) for n, k, other in ranked if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fit, 1)]
    return sorted(out)


def test_matches_all_pairs(spark, monkeypatch):
    # Small steps, so that the search stops early for some anchors.
    monkeypatch.setattr(module, "STEP_ROWS", 16)
    rng = random.Random(2)
    rows = []
    for i in range(400):
        centre = i % 4
        vector = [rng.gauss(centre == d, 0.3) for d in range(6)]
        rows.append((i, vector, rng.choice([centre, centre, rng.randrange(4)])))
    # Equal vectors, and rows that take no part.
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 3) for i in range(400, 480)]
    rows += [(480, None, 1), (481, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (482, [float("nan")] * 6, 1), (483, [float("inf")] * 6, 1),
             (484, [1.0] * 6, None), (None, [1.0] * 6, 1), (490, [], 1), (500, [2.0, 1.0], 1), (510, [-1e30] * 6, 2)]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    rows = [r for r in rows if r[0] not in (490, 510)]
    found = hard_negatives(table.filter("vec_id IS NULL OR vec_id NOT IN (490, 510)"), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10)
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).count() > 0


def test_nothing_to_find(spark):
    one = spark.createDataFrame([(10, [1.0, 2.0], 1, 1, "x", "y")], SCHEMA)
    for table in (one, one.limit(0), one.withColumn("label", F.lit(None).cast("int"))):
        assert hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
