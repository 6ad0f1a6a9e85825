"""Queries without a fixed result: the unmatched sample and the run-log line."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from deedlink.operators.relational import drawn_with_replacement
from deedlink.plans import matching
from helpers import canonical


def test_sample_size_and_membership(spark, medium_dir):
    population = matching.unmatched_sales_job(spark, medium_dir)
    sample = matching.sample_unmatched_job(spark, medium_dir)
    rows = sample.toPandas()
    assert 850 <= len(rows) <= 1150
    members = set(canonical(population.toPandas()))
    assert set(canonical(rows)) <= members
    assert list(rows.columns) == population.columns


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(3_000).selectExpr("id % 1000 AS id", "CAST(NULL AS STRING) AS note")
    samples = [canonical(drawn_with_replacement(rows.repartition(n), 0.7, seed=5).toPandas()) for n in (4, 40)]
    assert samples[0] == samples[1]
    assert 1_850 <= len(samples[0]) <= 2_350 and max(Counter(samples[0]).values()) > 3
    assert drawn_with_replacement(rows, 0.0, seed=5).count() == 0
    assert abs(drawn_with_replacement(rows, 25.0, seed=5).count() - 75_000) < 1_500


def test_run_log_line_matches_the_rate(spark, small_dir, scratch):
    run_at = dt.datetime(2026, 3, 4, 5, 6, 7, 890000)
    row = matching.match_rate_log_job(spark, small_dir, run_at=run_at, log_dir=f"{scratch}/log").first()
    rate = matching.match_rate_job(spark, small_dir).first()["rate"]
    assert row["run_at"] == dt.datetime(2026, 3, 4, 5, 6, 7)
    assert row["rate"] == rate
    assert row["line"] == f"2026-03-04 05:06:07|{rate:.2f}" or abs(float(row["line"].split("|")[1]) - rate) <= 0.005
    assert [r[0] for r in spark.read.text(f"{scratch}/log").collect()] == [row["line"]]
