"""Plan shape of the main marts: no Python evaluation, no cartesian product,
no Expand, and the event table aggregated by a hash aggregate."""

from __future__ import annotations

import os

import pytest

from firmpulse.jobs import analytics, marts

MARTS = ["user_engagement", "firm_usage_summary", "cohort_retention", "source_quality_report"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_plan_has_no_slow_operators(spark, data_root, name):
    plan = _plan(getattr(marts, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "Expand", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in {name}"


def test_event_scan_feeds_hash_aggregates_only(spark, data_root):
    df = marts.user_engagement(spark, os.path.join(data_root, "sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("query_events.parquet") >= 1
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "query_events.parquet" in line:
            above = "\n".join(lines[max(0, i - 6) : i])
            assert "SortAggregate" not in above


def test_scan_reads_only_needed_columns(spark, data_root):
    df = marts.observed_months(spark, os.path.join(data_root, "sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<created:timestamp_ntz>" in plan or "struct<created:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [analytics.user_firm_moves])
def test_events_are_aggregated_before_any_join(spark, data_root, job):
    lines = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [i for i, line in enumerate(lines) if "loaded_at" in line and "Relation" in line]
    assert scans
    for i in scans:
        # The operators that take this scan's rows, from the nearest on.
        above, level = [], depth(lines[i])
        for line in reversed(lines[:i]):
            if depth(line) < level:
                above.append(line.lstrip(" :+-").split(" ")[0])
                level = depth(line)
        assert "Aggregate" in above, above
        assert "Join" not in above[: above.index("Aggregate")], above
