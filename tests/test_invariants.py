"""Laws that hold whatever the data: panel size and key, tier sums,
retention bounds, and independence from input partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from firmpulse.jobs.marts import REPORT_DATE
from firmpulse.operators import engagement as eng
from firmpulse.operators import firms as fm
from firmpulse.operators import retention as rt
from firmpulse.operators.staging import stage_events, stage_firms, stage_users
from firmpulse.sources import read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    loc = os.path.join(data_root, request.param)
    users = stage_users(read_raw(spark, loc, "users"))
    events = stage_events(read_raw(spark, loc, "query_events"))
    firms = stage_firms(read_raw(spark, loc, "firms"))
    return users, events, firms


def test_panel_size_key_and_totals(tables):
    users, events, _ = tables
    ue = eng.user_engagement(users, events).cache()
    n_users = users.where("user_id IS NOT NULL").select("user_id").distinct().count()
    n_months = eng.observed_months(events).count()
    assert ue.count() == n_users * n_months
    assert ue.select("user_id", "month").distinct().count() == ue.count()
    known = users.where("user_id IS NOT NULL").select("user_id").distinct()
    dated_known = events.where("created IS NOT NULL").join(known, "user_id", "left_semi").count()
    assert ue.agg(F.sum("cnt_total_queries")).first()[0] == dated_known
    bad_ratio = ue.where("queries_per_active_day IS NOT NULL AND queries_per_active_day < 1").count()
    assert bad_ratio == 0


def test_tier_counts_sum_to_users(tables):
    users, events, _ = tables
    snap = fm.firm_latest_snapshot(eng.user_engagement(users, events), REPORT_DATE)
    freq = sum(F.col(c) for c in fm.FREQUENCY_COLUMNS)
    vol = sum(F.col(c) for c in fm.VOLUME_COLUMNS)
    users_col = F.col("cnt_total_users_latest_month")
    idle = users_col - F.col("cnt_active_users_latest_month")
    broken = snap.where(
        (freq != users_col) | (vol != users_col) | (F.col("num_inactive_usage_users") != idle) | (F.col("num_no_query_volume_users") != idle)
    )
    assert snap.count() > 0 and broken.count() == 0


def test_retention_rate_in_unit_interval(tables):
    users, events, firms = tables
    ret = rt.cohort_retention(firms, eng.user_engagement(users, events))
    assert ret.count() > 0
    assert ret.where((F.col("retention_rate") < 0) | (F.col("retention_rate") > 1) | (F.col("active_firms") > F.col("cohort_size"))).count() == 0


def test_result_does_not_depend_on_partitioning(tables):
    users, events, _ = tables
    a = eng.user_engagement(users, events)
    b = eng.user_engagement(users.repartition(3), events.repartition(11).orderBy(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sparse_rollup_equals_dense_panel_rollup(tables):
    users, events, _ = tables
    dense = fm.firm_month_rollup(eng.user_engagement(users, events))
    sparse = fm.sparse_firm_month_rollup(
        eng.activity_state(events), eng.user_firm_membership(users, events), eng.observed_month_list(events)
    ).select(*dense.columns)
    assert sparse.count() == dense.count()
    assert dense.exceptAll(sparse).count() == 0 and sparse.exceptAll(dense).count() == 0


def test_active_rows_equal_dense_panel_filtered(tables):
    users, events, _ = tables
    dense = eng.user_engagement(users, events).where("cnt_total_queries > 0")
    active = eng.active_user_months(users, events)
    assert active.columns == dense.columns
    assert dense.exceptAll(active).count() == 0 and active.exceptAll(dense).count() == 0


def test_sparse_transitions_equal_dense_window(tables):
    from firmpulse.operators import segments as sg

    users, events, _ = tables
    dense = sg.tier_transition_matrix(eng.user_engagement(users, events))
    n_users = eng.distinct_users(users).agg(F.count(F.lit(1))).scalar()
    sparse = sg.tier_transition_matrix_from_active(eng.active_user_months(users, events), n_users, eng.observed_month_list(events))
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, sparse.select(*dense.columns).collect()))
