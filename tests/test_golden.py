"""A small hand-built case with known answers, plus edge cases.

All rows below are made up for the test: four firms, five users and ten
events covering case folding, same-day events, month edges, equal rows,
other event types, a skipped month, an unknown user and firm, and a NULL
measure.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from firmpulse.functions import ratio_half_up, tier, DAYS_BOUNDS, DAYS_LEVELS, VOLUME_BOUNDS, VOLUME_LEVELS, months_between_boundaries
from firmpulse.operators import engagement as eng
from firmpulse.operators import firms as fm
from firmpulse.operators import quality as qc
from firmpulse.operators import retention as rt
from firmpulse.operators.models import label_from_creation
from firmpulse.operators.seats import seat_roles
from firmpulse.operators.staging import stage_events, stage_firms, stage_roster, stage_users
from firmpulse.sources.raw import RAW_SCHEMAS

D = dt.date
T = dt.datetime
AS_OF = D(2024, 4, 15)


@pytest.fixture(scope="module")
def raw(spark):
    firms = spark.createDataFrame(
        [(1, D(2024, 1, 31), 50, 100), (2, D(2024, 1, 5), 10, 20), (3, D(2024, 2, 15), 200, 400), (4, D(2024, 1, 20), 5, 10)],
        RAW_SCHEMAS["firms"],
    )
    users = spark.createDataFrame(
        [
            (11, T(2024, 1, 1), " Partner "),
            (12, T(2024, 2, 1), "ASSOCIATE"),
            (13, T(2024, 1, 1), None),
            (14, T(2024, 1, 1), "Associate"),
            (15, T(2024, 1, 1), "Associate"),
        ],
        RAW_SCHEMAS["users"],
    )
    ev = [
        (T(2024, 1, 31, 9), 1, 11, "assistant", 2, 5),
        (T(2024, 1, 31, 23, 59, 59), 1, 11, "Vault", None, None),
        (T(2024, 2, 1), 1, 11, "WORKFLOW", 1, 4),
        (T(2024, 2, 10, 10), 1, 12, "assistant", 3, 2),
        (T(2024, 2, 10, 10), 1, 12, "assistant", 3, 2),
        (T(2024, 2, 11, 10), 1, 12, "draft", 0, 8),
        (T(2024, 1, 10, 8), 1, 13, "vault", 4, None),
        (T(2024, 4, 2, 8), 3, 13, "vault", 1, 3),
        (T(2024, 2, 20, 12), 2, 14, "workflow", 5, None),
        (T(2024, 4, 3, 12), 9, 19, "assistant", 1, 1),
    ]
    events = spark.createDataFrame([(*e, e[0]) for e in ev], RAW_SCHEMAS["query_events"])
    return {"firms": firms, "users": users, "events": events}


@pytest.fixture(scope="module")
def panel(raw):
    return eng.user_engagement(stage_users(raw["users"]), stage_events(raw["events"])).cache()


def test_membership_and_panel_size(raw, panel):
    members = {r["user_id"]: r["firm_id"] for r in eng.user_firm_membership(stage_users(raw["users"]), stage_events(raw["events"])).collect()}
    assert members == {"11": "1", "12": "1", "13": "3", "14": "2", "15": None}
    assert panel.count() == 15
    assert {r["month"] for r in panel.select("month").distinct().collect()} == {D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1)}


def test_active_rows(panel):
    got = {
        (r["user_id"], r["month"]): tuple(r[c] for c in panel.columns[1:])
        for r in panel.where("cnt_total_queries > 0").collect()
    }
    want = {
        ("11", D(2024, 1, 1)): ("1", D(2024, 1, 1), 2, 1, 2, 1, 1, 0, 2.0, "rare", "low", D(2024, 1, 31), D(2024, 1, 31), 5.0),
        ("11", D(2024, 2, 1)): ("1", D(2024, 2, 1), 1, 1, 1, 0, 0, 1, 1.0, "rare", "low", D(2024, 2, 1), D(2024, 2, 1), 4.0),
        ("12", D(2024, 2, 1)): ("1", D(2024, 2, 1), 3, 2, 6, 2, 0, 0, 1.5, "rare", "low", D(2024, 2, 10), D(2024, 2, 11), 4.0),
        ("13", D(2024, 1, 1)): ("3", D(2024, 1, 1), 1, 1, 4, 0, 1, 0, 1.0, "rare", "low", D(2024, 1, 10), D(2024, 1, 10), None),
        ("13", D(2024, 4, 1)): ("3", D(2024, 4, 1), 1, 1, 1, 0, 1, 0, 1.0, "rare", "low", D(2024, 4, 2), D(2024, 4, 2), 3.0),
        ("14", D(2024, 2, 1)): ("2", D(2024, 2, 1), 1, 1, 5, 0, 0, 1, 1.0, "rare", "low", D(2024, 2, 20), D(2024, 2, 20), None),
    }
    assert got == want
    idle = panel.where("cnt_total_queries = 0").collect()
    assert len(idle) == 9
    assert all(r["monthly_usage_days_level"] == "inactive" and r["monthly_query_volume_level"] == "none" for r in idle)
    assert all(r["queries_per_active_day"] is None and r["avg_feedback_score"] is None for r in idle)
    assert eng.power_users(panel).count() == 0


def test_firm_summary(raw, panel):
    rows = {r["firm_id"]: r for r in fm.firm_usage_summary(stage_firms(raw["firms"]), panel, AS_OF).collect()}
    assert [rows[f]["tenure_months"] for f in "1234"] == [3, 3, 2, 3]
    assert [(rows[f]["cnt_users"], rows[f]["cnt_queries"], rows[f]["avg_queries_per_user"]) for f in "123"] == [(2, 6, 3.0), (1, 1, 1.0), (1, 2, 2.0)]
    assert (rows["1"]["cnt_assistant_queries"], rows["1"]["cnt_vault_queries"], rows["1"]["cnt_workflow_queries"]) == (3, 1, 1)
    assert rows["1"]["latest_complete_month"] == D(2024, 2, 1)
    assert [rows["1"][c] for c in fm.SNAPSHOT_COLUMNS] == [4, 2, 0, 1, 7, 2, 2, 2.0]
    assert [rows["2"][c] for c in fm.SNAPSHOT_COLUMNS] == [1, 0, 0, 1, 5, 1, 1, 1.0]
    assert [rows["3"][c] for c in fm.SNAPSHOT_COLUMNS] == [0, 0, 0, 0, 0, 0, 1, None]
    assert rows["1"]["num_rare_usage_users"] == 2 and rows["3"]["num_inactive_usage_users"] == 1
    assert all(rows["4"][c] is None for c in (*fm.LIFETIME_COLUMNS, "latest_complete_month", *fm.SNAPSHOT_COLUMNS))
    partial = {r["firm_id"]: r for r in fm.firm_usage_summary(stage_firms(raw["firms"]), panel, AS_OF, True).collect()}
    assert {f: (partial[f]["latest_complete_month"], partial[f]["cnt_total_queries_latest"]) for f in "123"} == {
        "1": (D(2024, 4, 1), 0),
        "2": (D(2024, 4, 1), 0),
        "3": (D(2024, 4, 1), 1),
    }


def test_retention_matrix_in_order(raw, panel):
    got = [tuple(r) for r in rt.cohort_retention(stage_firms(raw["firms"]), panel).collect()]
    assert got == [
        (D(2024, 1, 1), D(2024, 1, 1), 0, 3, 1, 0.3333),
        (D(2024, 1, 1), D(2024, 2, 1), 1, 3, 2, 0.6667),
        (D(2024, 1, 1), D(2024, 4, 1), 3, 3, 0, 0.0),
        (D(2024, 2, 1), D(2024, 2, 1), 0, 1, 0, 0.0),
        (D(2024, 2, 1), D(2024, 4, 1), 2, 1, 1, 1.0),
    ]


def test_quality_report(raw):
    rep = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in qc.source_quality_report(raw["users"], raw["firms"], raw["events"]).collect()}
    assert len(rep) == 15
    failing = {k: v for k, v in rep.items() if v}
    assert failing == {
        ("query_events", "num_docs", "not_null"): 1,
        ("query_events", "firm_id", "relationships"): 1,
        ("query_events", "user_id", "relationships"): 1,
    }


def test_membership_ties_go_to_greatest_text_and_latest_wins(spark):
    users = spark.createDataFrame([(1, T(2024, 1, 1), "a"), (2, T(2024, 1, 1), "b")], RAW_SCHEMAS["users"])
    at = T(2024, 3, 1, 12)
    ev = [
        (at, 9, 1, "VAULT", 1, None, at),
        (at, 10, 1, "VAULT", 1, None, at),
        (T(2024, 1, 1), 5, 2, "VAULT", 1, None, at),
        (T(2024, 1, 2), 5, 2, "VAULT", 1, None, at),
        (T(2024, 2, 1), 6, 2, "VAULT", 1, None, at),
        (T(2024, 3, 1), None, 2, "VAULT", 1, None, at),
    ]
    events = spark.createDataFrame(ev, RAW_SCHEMAS["query_events"])
    got = {r["user_id"]: r["firm_id"] for r in eng.user_firm_membership(stage_users(users), stage_events(events)).collect()}
    assert got == {"1": "9", "2": "6"}


def test_seat_role_is_picked_as_typed(spark):
    at = T(2024, 1, 1)
    # Made-up seats granted at one instant: as text "admin" is greater than " reader".
    rows = [(1, 1, " reader", at, None), (1, 1, "admin", at, None), (2, 1, " Reader ", at, None)]
    roster = stage_roster(spark.createDataFrame(rows, "user_id long, firm_id long, seat_role string, assigned_at timestamp_ntz, removed_at timestamp_ntz"))
    assert dict(map(tuple, seat_roles(roster).collect())) == {"1": "admin", "2": "reader"}


def test_churn_is_not_learned_before_the_account_existed(spark):
    users = stage_users(spark.createDataFrame([(1, T(2024, 2, 9), None)], RAW_SCHEMAS["users"]))
    rows = spark.createDataFrame([("1", D(2024, 1, 1), 1.0), ("1", D(2024, 2, 1), 0.0), ("9", D(2024, 1, 1), 1.0)], "user_id string, month date, label double")
    got = {(r["user_id"], r["month"].month): r["label"] for r in label_from_creation(rows, users).collect()}
    assert got == {("1", 1): None, ("1", 2): 0.0, ("9", 1): 1.0}


def test_duplicate_user_and_undated_event_leave_panel_unchanged(spark, raw):
    users = raw["users"].unionByName(raw["users"].where("id = 11"))
    events = raw["events"].unionByName(
        spark.createDataFrame([(None, 1, 11, "VAULT", 1, 1, T(2024, 5, 1))], RAW_SCHEMAS["query_events"])
    )
    base = eng.user_engagement(stage_users(raw["users"]), stage_events(raw["events"]))
    dirty = eng.user_engagement(stage_users(users), stage_events(events))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, dirty.collect()))


def test_padded_event_type_counts_in_total_only(spark, raw):
    events = spark.createDataFrame([(T(2024, 1, 3), 1, 11, " vault ", 1, None, T(2024, 1, 3))], RAW_SCHEMAS["query_events"])
    row = eng.user_engagement(stage_users(raw["users"]), stage_events(events)).where("user_id = '11'").first()
    assert (row["cnt_total_queries"], row["cnt_vault_queries"]) == (1, 0)


def test_no_events_gives_empty_panel_and_null_summary(spark, raw):
    empty = spark.createDataFrame([], RAW_SCHEMAS["query_events"])
    panel = eng.user_engagement(stage_users(raw["users"]), stage_events(empty))
    assert panel.count() == 0
    summary = fm.firm_usage_summary(stage_firms(raw["firms"]), panel, AS_OF).collect()
    assert len(summary) == 4 and all(r["cnt_users"] is None for r in summary)
    assert rt.cohort_retention(stage_firms(raw["firms"]), panel).count() == 0


def test_scalar_expressions(spark):
    days = [0, 1, 4, 5, 8, 9, 12, 13, 31]
    queries = [0, 1, 9, 10, 24, 25, 39, 40]
    df = spark.createDataFrame([Row(v=v) for v in sorted(set(days + queries))])
    got = {
        r["v"]: (r["d"], r["q"])
        for r in df.select("v", tier("v", DAYS_BOUNDS, DAYS_LEVELS).alias("d"), tier("v", VOLUME_BOUNDS, VOLUME_LEVELS).alias("q")).collect()
    }
    assert [got[v][0] for v in days] == ["inactive", "rare", "rare", "mild", "mild", "frequent", "frequent", "very_frequent", "very_frequent"]
    assert [got[v][1] for v in queries] == ["none", "low", "low", "moderate", "moderate", "high", "high", "very_high"]
    r = spark.range(1).select(
        ratio_half_up(F.lit(323), F.lit(80), 3).alias("a"),
        ratio_half_up(F.lit(1), F.lit(0), 3).alias("b"),
        ratio_half_up(F.lit(2), F.lit(3), 4).alias("c"),
        months_between_boundaries(F.lit(D(2024, 1, 31)), F.lit(D(2024, 2, 1))).alias("m"),
        months_between_boundaries(F.lit(D(2024, 6, 1)), F.lit(D(2024, 1, 31))).alias("n"),
    ).first()
    assert (r["a"], r["b"], r["c"], r["m"], r["n"]) == (4.038, None, 0.6667, 1, -5)


def test_as_of_before_every_month_and_on_a_first(raw, panel):
    firms = stage_firms(raw["firms"])
    early = {r["firm_id"]: r for r in fm.firm_usage_summary(firms, panel, D(2023, 6, 1)).collect()}
    normal = {r["firm_id"]: r for r in fm.firm_usage_summary(firms, panel, AS_OF).collect()}
    for f in "123":
        assert all(early[f][c] is None for c in ("latest_complete_month", *fm.SNAPSHOT_COLUMNS))
        assert [early[f][c] for c in fm.LIFETIME_COLUMNS] == [normal[f][c] for c in fm.LIFETIME_COLUMNS]
    first = D(2024, 4, 1)
    complete = sorted(map(tuple, fm.firm_usage_summary(firms, panel, first).collect()), key=str)
    partial = sorted(map(tuple, fm.firm_usage_summary(firms, panel, first, include_partial_month=True).collect()), key=str)
    assert complete == partial


def test_roster_gives_firm_without_events_zero_counts(spark, raw):
    from firmpulse.operators.staging import stage_roster

    # Made-up seats matching the event firms, plus user 15 seated in firm 4.
    at = T(2024, 1, 1)
    roster = spark.createDataFrame(
        [(11, 1, "member", at, None), (12, 1, "Admin ", at, None), (13, 3, "member", at, None), (14, 2, None, at, None), (15, 4, "reader", at, None)],
        RAW_SCHEMAS["seat_roster"],
    )
    panel = eng.user_engagement(stage_users(raw["users"]), stage_events(raw["events"]), stg_roster=stage_roster(roster))
    rows = {r["firm_id"]: r for r in fm.firm_usage_summary(stage_firms(raw["firms"]), panel, AS_OF).collect()}
    f4 = rows["4"]
    assert (f4["cnt_users"], f4["cnt_queries"], f4["avg_queries_per_user"]) == (1, 0, 0.0)
    assert (f4["cnt_total_users_latest_month"], f4["cnt_active_users_latest_month"], f4["queries_per_active_user_latest_month"]) == (1, 0, None)
    assert f4["num_inactive_usage_users"] == 1


def test_undated_firm_has_no_tenure_and_no_cohort(spark, raw, panel):
    firms = raw["firms"].unionByName(spark.createDataFrame([(5, None, 7, 8)], RAW_SCHEMAS["firms"]))
    summary = {r["firm_id"]: r for r in fm.firm_usage_summary(stage_firms(firms), panel, AS_OF).collect()}
    assert summary["5"]["tenure_months"] is None and summary["5"]["cnt_users"] is None
    assert rt.firm_cohorts(stage_firms(firms)).where("firm_id = '5'").count() == 0
