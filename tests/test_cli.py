"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from firmpulse.__main__ import available_jobs, main


def test_cli_writes_job_output(spark, data_root, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["firm_usage_summary", os.path.join(data_root, "sf0.001"), out, "--as-of", "2024-06-20"]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "firms.parquet")).count()
    assert "cohort_retention" in available_jobs() and len(available_jobs()) >= 80
