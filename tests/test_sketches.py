"""Sketch-based queries against exact values computed by DuckDB."""

from __future__ import annotations

from deedlink.plans import market
from helpers import duck


def test_distinct_address_estimate_within_bound(spark, medium_dir):
    got = {r["DISTRICT"]: r["keys_estimate"] for r in market.approx_distinct_address_keys_job(spark, medium_dir).collect()}
    exact = dict(duck(medium_dir).execute(market.EXACT_DISTINCT_ADDRESS_KEYS_SQL).fetchall())
    assert set(got) == set(exact)
    for district, value in exact.items():
        assert abs(got[district] - value) <= max(0.05 * value, 5)


def test_price_quantiles_have_bounded_rank_error(spark, medium_dir):
    rows = market.approx_price_quantiles_job(spark, medium_dir).collect()
    prices = {}
    for district, price in duck(medium_dir).execute(
            "SELECT DISTRICT, CAST(PRICE AS BIGINT) FROM (SELECT DISTINCT * FROM price_paid) "
            "WHERE regexp_full_match(PRICE, '[0-9]+')").fetchall():
        prices.setdefault(district, []).append(price)
    assert {r["DISTRICT"] for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r["DISTRICT"]])
        assert r["sales"] == len(values)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, est in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert est in values
            share = sum(v <= est for v in values) / len(values)
            exact = next(v for v in values if sum(x <= v for x in values) >= q * len(values))
            assert abs(share - q) <= 0.01 or est == exact
