"""Command line: run one job and write its result as Parquet.

    python -m firmpulse user_engagement /data/raw /data/marts/user_engagement
    python -m firmpulse firm_usage_summary /data/raw /data/marts/summary --as-of 2024-06-20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from firmpulse.jobs import accounts, analytics, marts, streams

_HIDDEN = {"engagement_panel", "job_dir"}


def available_jobs() -> dict:
    """Every public job of the job modules, by name."""
    jobs = {}
    for mod in (marts, analytics, accounts, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__ and name not in _HIDDEN:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="firmpulse", description="Run one firmpulse job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("location", help="folder holding <table>.parquet raw tables")
    parser.add_argument("output", help="Parquet folder to write (replaced)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="reporting date, YYYY-MM-DD")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"firmpulse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    job = jobs[args.job]
    kwargs = {}
    if args.as_of is not None and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    job(spark, args.location, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
