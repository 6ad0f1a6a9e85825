"""Run one job over a data folder from the command line.

    python -m deedlink enrich_sales /data/property --out /data/out/enriched
    python -m deedlink match_rate /data/property --show 5
    python -m deedlink --list

A job name is any ``<name>_job`` function of the plans and streaming modules.
The result is written as Parquet to ``--out`` (replacing it) or printed. Then
the intermediate tables of the run are removed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from deedlink.session import build_session
from deedlink.sinks.intermediate import remove_stored

JOB_MODULES = [
    "deedlink.plans.staging",
    "deedlink.plans.linking",
    "deedlink.plans.matching",
    "deedlink.plans.feed",
    "deedlink.plans.market",
    "deedlink.plans.catalog",
    "deedlink.plans.warehouse",
    "deedlink.plans.register",
    "deedlink.plans.valuation",
    "deedlink.plans.addresses",
    "deedlink.plans.comparables",
    "deedlink.plans.premiums",
    "deedlink.plans.repairs",
    "deedlink.streaming.updates",
    "deedlink.streaming.late_certificates",
]


def available_jobs() -> dict:
    """Job name to function, for every ``*_job`` function of the job modules."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m deedlink", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, for example enrich_sales")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (replaced if present)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            summary = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")

    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    remove_stored(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
