"""Energy rating premiums against a direct regression with one variable for each market."""

from __future__ import annotations

import random

import numpy as np

from deedlink.plans.premiums import energy_rating_premium_job, rating_premiums

SCHEMA = "PRICE double, area int, rating string, date date, PARTIAL_POSTCODE string, PROPERTY_TYPE string"


def rows(spark, cases):
    return spark.createDataFrame(cases, SCHEMA.replace("date date", "date string")).selectExpr("* EXCEPT (date)", "CAST(date AS DATE) AS date")


def test_equals_direct_regression(spark):
    rng = random.Random(1)
    cases = [(rng.lognormvariate(12, 0.5), rng.randint(20, 200), rng.choice("ABCDDDE"), f"20{rng.choice((18, 19))}-05-01",
              rng.choice(["E1", "E2", None]), rng.choice(["Flat", "House"])) for _ in range(300)]
    found = {r[0]: r[1:] for r in rating_premiums(rows(spark, cases))}
    markets = sorted({str(c[3:]) for c in cases})
    x = np.array([[str(c[3:]) == m for m in markets] + [np.log(c[1])] + [c[2] == r for r in "ABCE"] for c in cases], float)
    y = np.log([c[0] for c in cases])
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ effects) ** 2).sum() / (len(y) - np.linalg.matrix_rank(x)) * np.linalg.inv(x.T @ x)
    for i, r in enumerate("ABCE", start=len(markets) + 1):
        assert np.allclose(found[r][1:], (np.expm1(effects[i]), variance[i, i] ** 0.5), rtol=1e-6)
    assert found["D"][1:] == (0.0, 0.0)


def test_what_the_data_do_not_determine_is_null(spark, small_dir):
    apart = [(100.0, 50, "D", "2020-01-01", "E1", "Flat"), (90.0, 60, "D", "2020-02-01", "E1", "Flat"),
             (80.0, 50, "C", "2020-01-01", "E2", "Flat"), (85.0, 55, "C", "2020-01-01", "E2", "Flat")]
    assert [r[:3] for r in rating_premiums(rows(spark, apart))] == [("C", 2, None), ("D", 2, 0.0)]
    assert rating_premiums(rows(spark, apart).limit(0)) == []
    assert energy_rating_premium_job(spark, small_dir).count() > 0
