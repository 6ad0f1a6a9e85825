"""Repeat-sales index against a direct least-squares solve on invented pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from deedlink.plans.market import repeat_sales_index

SCHEMA = "DISTRICT string, previous_date date, sale_date date, previous_price bigint, price bigint"


def test_exact_growth_is_recovered(spark):
    # Invented pairs where prices grow exactly 10% a year.
    rows = []
    for k in range(30):
        y0 = 2010 + k % 5
        y1 = y0 + 1 + k % 3
        p0 = 100_000 + 1_000 * k
        rows.append(("NORTH", dt.date(y0, 3, 1), dt.date(y1, 6, 1), p0, round(p0 * 1.1 ** (y1 - y0))))
    got = {r["year"]: r["index"] for r in repeat_sales_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    for year, value in got.items():
        assert math.isclose(value, 100 * 1.1 ** (year - 2010), rel_tol=1e-4)


def test_matches_direct_least_squares(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        district = rng.choice(["A", "B"])
        y0 = rng.randrange(2000, 2008)
        y1 = rng.randrange(y0, 2010)
        rows.append((district, dt.date(y0, 1, 5), dt.date(y1, 2, 5), rng.randrange(50_000, 90_000),
                     rng.randrange(50_000, 200_000)))
    got = {(r["DISTRICT"], r["year"]): r["index"] for r in repeat_sales_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    for district in ("A", "B"):
        pairs = [(r[1].year, r[2].year, math.log(r[4] / r[3])) for r in rows if r[0] == district and r[1].year != r[2].year]
        years = sorted({t for p in pairs for t in p[:2]})
        pos = {y: i for i, y in enumerate(years)}
        x = np.zeros((len(pairs), len(years)))
        for n, (t0, t1, _) in enumerate(pairs):
            x[n, pos[t1]] += 1
            x[n, pos[t0]] -= 1
        beta = np.zeros(len(years))
        beta[1:] = np.linalg.lstsq(x[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
        for year, b in zip(years, beta):
            assert math.isclose(got[(district, year)], 100 * math.exp(b), rel_tol=1e-6)
