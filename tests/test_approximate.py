"""Approximate and segment-level statistics checked against exact brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from firmpulse.jobs import analytics
from firmpulse.jobs.marts import engagement_panel
from firmpulse.operators.segments import firm_size_segment
from firmpulse.operators.staging import stage_firms
from firmpulse.sources import read_raw
from tests.conftest import duck_for


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_users_within_bounds(spark, data_root, dataset):
    loc = os.path.join(data_root, dataset)
    got = {(r["firm_id"], r["month"]): r["approx_users"] for r in analytics.approx_distinct_users_by_firm_month(spark, loc).collect()}
    exact = duck_for(loc).execute(
        "SELECT CAST(firm_id AS VARCHAR), CAST(date_trunc('month', created) AS DATE), count(DISTINCT user_id) FROM query_events "
        "WHERE created IS NOT NULL AND firm_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    want = {(f, m): n for f, m, n in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        if n < 20:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_approx_quartiles_are_observed_values_near_target_rank(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    panel = engagement_panel(spark, loc).where("cnt_total_queries > 0").toPandas()
    got = {r["metric"]: r for r in analytics.approx_percentile_tier_bounds(spark, loc).collect()}
    for metric, col in (("active_days", "cnt_active_days_in_month"), ("queries", "cnt_total_queries")):
        values = np.sort(panel[col].to_numpy())
        n = len(values)
        assert got[metric]["n_user_months"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[metric][name]
            assert v in set(values.tolist())
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_tier_bounds_by_firm_size_match_brute_force(spark, data_root):
    loc = os.path.join(data_root, "odd")
    got = analytics.tier_bounds_by_firm_size(spark, loc).toPandas()
    firms = stage_firms(read_raw(spark, loc, "firms"))
    sizes = firms.where("firm_id IS NOT NULL").groupBy("firm_id").agg({"firm_size": "max"}).withColumnRenamed("max(firm_size)", "firm_size")
    seg = sizes.select("firm_id", firm_size_segment(sizes["firm_size"]).alias("segment")).toPandas()
    panel = engagement_panel(spark, loc).where("cnt_total_queries > 0").toPandas().merge(seg, on="firm_id", how="left")
    panel["segment"] = panel["segment"].fillna("unknown")
    for (segment, metric), row in got.set_index(["firm_size_segment", "metric"]).iterrows():
        col = "cnt_active_days_in_month" if metric == "active_days" else "cnt_total_queries"
        vals = panel.loc[panel["segment"] == segment, col].to_numpy(dtype=float)
        assert row["n_user_months"] == len(vals)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert row[name] == pytest.approx(float(np.quantile(vals, p)))
    assert set(got["firm_size_segment"]) == set(panel["segment"])
    assert isinstance(got, pd.DataFrame)
