"""Comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["price_paid", "price_paid_updates", "certificates", "authority_codes", "archive_headers",
          "archive_manifest", "web_pages", "bucket_objects"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str, drop: tuple[str, ...] = ()) -> int:
    got = df.drop(*drop).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    g, e = canonical(got), canonical(expected)
    assert len(g) == len(e)
    assert g == e
    return len(g)
