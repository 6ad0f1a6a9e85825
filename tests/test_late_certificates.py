"""Sale lines and certificates arriving in any order, in several runs."""

from __future__ import annotations

import pytest

from deedlink.plans.staging import allowed_authorities
from deedlink.sources.tables import read_table
from deedlink.streaming import late_certificates as late
from deedlink.streaming.updates import StreamPaths, read_update_stream
from helpers import assert_matches_sql


@pytest.mark.parametrize("first", ["sales", "certificates"])
def test_arrival_order_and_restarts_do_not_matter(spark, small_dir, scratch, first):
    tables = {"sales": "price_paid_updates", "certificates": "certificates"}
    parts = {k: read_table(spark, small_dir, t).randomSplit([1.0, 1.0], seed=4) for k, t in tables.items()}
    arrivals = [(k, half) for k in sorted(tables, key=lambda k: k != first) for half in (0, 1)]
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/bad")
    codes = allowed_authorities(read_table(spark, small_dir, "authority_codes"))
    for k in tables:
        parts[k][0].limit(0).write.parquet(f"{scratch}/{k}")
    # A repeated delivery of certificates changes nothing.
    for kind, half in [*arrivals, ("certificates", 0)]:
        parts[kind][half].repartition(2).write.mode("append").parquet(f"{scratch}/{kind}")
        late.follow_areas(read_update_stream(spark, f"{scratch}/sales", max_files_per_trigger=1),
                          late.read_certificate_stream(spark, f"{scratch}/certificates", max_files_per_trigger=1), codes, paths)
    assert assert_matches_sql(late.read_followed_areas(spark, paths), late.LATE_CERTIFICATES_SQL, small_dir) > 0
