"""Jobs from the command line leave their result and no intermediate tables."""

from __future__ import annotations

import glob

from deedlink.__main__ import available_jobs, main
from deedlink.session import shared_dir
from deedlink.sinks.intermediate import remove_stored, stored


def test_a_run_leaves_only_its_result(spark, small_dir, scratch):
    remove_stored(spark)
    before = set(glob.glob(f"{shared_dir(spark)}/deedlink/*"))
    assert main(["match_rate", small_dir, "--out", f"{scratch}/rate"]) == 0
    assert spark.read.parquet(f"{scratch}/rate").count() == 1
    assert set(glob.glob(f"{shared_dir(spark)}/deedlink/*")) == before
    table = stored(spark.range(3), "three")
    assert table.count() == 3 and remove_stored(spark) == 1 and remove_stored(spark) == 0


def test_every_plan_module_offers_its_jobs():
    jobs = available_jobs()
    assert {"enrich_sales", "comparable_sales", "resolve_properties", "stream_late_certificates"} <= set(jobs)
