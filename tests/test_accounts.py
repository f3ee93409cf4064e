"""Account jobs on hand-worked rows: spells, keys, trials, revenue, adoption, health and anomalies.

All firms, users, contracts and events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from firmpulse.operators import adoption, event_keys, health, history
from firmpulse.operators.staging import stage_events, stage_roster, stage_users
from firmpulse.sources.raw import RAW_SCHEMAS, read_raw

D, T = dt.date, dt.datetime


def events_of(spark, rows):
    """Staged events from (created, firm, user, type); they landed when they happened."""
    return stage_events(spark.createDataFrame([(at, f, u, kind, 1, None, at or T(2024, 1, 1)) for at, f, u, kind in rows], RAW_SCHEMAS["query_events"]))


@pytest.fixture(scope="module")
def moves(spark):
    users = stage_users(spark.createDataFrame([(u, T(2024, 1, 1), None) for u in (1, 1, 2, 3, 4)], RAW_SCHEMAS["users"]))
    events = events_of(
        spark,
        [
            (T(2024, 1, 1, 9), 10, 1, "vault"),  # user 1 moves from 10 to 20 and back within a day, then gets a seat in 30
            (T(2024, 1, 5, 8), 10, 1, "vault"),
            (T(2024, 1, 5, 9), 20, 1, "vault"),
            (T(2024, 1, 5, 10), 10, 1, "vault"),
            (T(2024, 2, 1, 0), 40, 1, "vault"),  # at the instant of the seat: the seat decides
            (T(2024, 3, 1, 9), 40, 1, "vault"),
            (T(2024, 1, 2, 9), 9, 2, "vault"),  # one instant, two firms: the greatest as text
            (T(2024, 1, 2, 9), 10, 2, "vault"),
            (T(2024, 1, 2, 8), None, 2, "vault"),  # before anything is known of user 2
            (T(2024, 1, 3, 9), 10, 99, "vault"),  # unknown user
            (T(2024, 1, 3, 9), 10, None, "vault"),
            (None, 10, 3, "vault"),
        ],
    )
    seats = [(1, 30, None, T(2024, 2, 1), None), (1, 30, None, T(2024, 2, 1), None), (4, 50, None, T(2024, 1, 1), T(2024, 1, 2))]
    return users, events, stage_roster(spark.createDataFrame(seats, RAW_SCHEMAS["seat_roster"]))


def test_spells_of_movers(moves):
    got = sorted(map(tuple, history.user_firm_membership_history(*moves).collect()))
    assert got == [
        ("1", "10", T(2024, 1, 1, 9), T(2024, 1, 5, 9)),
        ("1", "10", T(2024, 1, 5, 10), T(2024, 2, 1)),
        ("1", "20", T(2024, 1, 5, 9), T(2024, 1, 5, 10)),
        ("1", "30", T(2024, 2, 1), None),
        ("2", "9", T(2024, 1, 2, 9), None),
        ("4", "50", T(2024, 1, 1), None),
    ]


def test_events_go_to_the_firm_of_the_time(moves):
    usage = history.usage_by_firm_at_event_time(moves[1], history.user_firm_membership_history(*moves)).cache()
    got = {(r["firm_id"], r["month"].month): (r["n_active_users"], r["cnt_total_queries"]) for r in usage.collect()}
    assert got == {("10", 1): (1, 3), ("20", 1): (1, 1), ("30", 2): (1, 1), ("30", 3): (1, 1), ("9", 1): (1, 2), (None, 1): (2, 3)}
    assert history.check_credited(usage, moves[1]).count() == 0
    assert history.check_credited(usage.where("firm_id = '10'"), moves[1]).count() == 3


def test_event_keys_stay_when_rows_land_later(spark, data_root):
    events = read_raw(spark, os.path.join(data_root, "odd"), "query_events")
    part = events.where(F.dayofmonth("loaded_at") < 15)
    every, some = (event_keys.keyed_events(e).cache() for e in (events, part))
    assert every.count() == events.count() and every.drop("event_key", "copy_number").exceptAll(events).count() == 0
    assert event_keys.check_event_keys(every).count() == 0
    assert some.join(every, "event_key", "left_anti").count() == 0


def test_event_keys_tell_like_values_apart(spark, monkeypatch):
    at = T(2024, 1, 1, 0, 0, 0, 1)
    kinds = ["vault", "VAULT", "vault ", "", None, "-", "=vault"]
    rows = [(at, 1, 2, k, None, 3, at) for k in kinds] + [(at, 1, 2, "vault", 3, None, at), (at.replace(microsecond=2), 1, 2, "vault", None, 3, at)] + [(at, 5, 5, "x", 1, 1, at)] * 7
    monkeypatch.setattr(event_keys, "_COPIES_AT_ONCE", 3)
    keyed = event_keys.keyed_events(spark.createDataFrame(rows, RAW_SCHEMAS["query_events"])).collect()
    assert len({r["event_key"] for r in keyed}) == len(rows)
    assert sorted(r["copy_number"] for r in keyed if r["firm_id"] == 5) == list(range(1, 8))


@pytest.fixture(scope="module")
def book(spark):
    rows = [
        (1, 1, "trial", D(2024, 1, 10), D(2024, 2, 10), None, T(2024, 1, 1)),
        (2, 1, "trial", D(2024, 1, 10), D(2024, 1, 31), None, T(2024, 1, 2)),  # restated trial
        (3, 1, "paid", D(2024, 1, 20), D(2024, 3, 31), 100, T(2024, 1, 15)),
        (4, 1, "paid", D(2024, 4, 1), None, 150, T(2024, 3, 15)),
        (5, 2, "trial", D(2024, 1, 1), None, None, T(2024, 1, 1)),  # open, never converted
        (6, 2, "paid", D(2023, 1, 1), D(2023, 1, 31), 40, T(2023, 1, 1)),  # before the trial
        (7, 3, "trial", D(2025, 1, 1), D(2025, 2, 1), None, T(2024, 1, 1)),
        (8, 4, "paid", D(2024, 1, 5), D(2024, 2, 15), 50, T(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["firm_contracts"])


def test_paths_need_strict_order(spark):
    users = stage_users(spark.createDataFrame([(u, None, None) for u in range(1, 5)], RAW_SCHEMAS["users"]))
    rows = [(T(2024, 1, day), 1, u, kind) for u, steps in {1: [(1, "a"), (2, "b"), (3, "c")], 2: [(1, "a"), (2, "c"), (5, "a")], 3: [(1, "a"), (1, "c")]}.items() for day, kind in steps]
    got = {tuple(r["path"]): (r["n_types"], r["n_users"], r["support"]) for r in adoption.query_type_adoption_paths(users, events_of(spark, rows), 50).collect()}
    assert got == {("A",): (1, 3, 1.0), ("C",): (1, 3, 1.0), ("A", "C"): (2, 2, 0.6667)}


def test_planted_spike_and_gap_are_found(spark):
    start, rows = D(2024, 1, 1), []
    for k in range(100):
        users = 40 if k == 80 else 0 if k == 90 else 20 + k % 3
        rows += [(T.combine(start + dt.timedelta(k), dt.time(9)), 1, u, "vault") for u in range(users)]
    events = events_of(spark, rows + rows[:50])
    found = health.firm_usage_anomalies(events, start, start + dt.timedelta(99)).collect()
    assert {(r["date"] - start).days: r["score"] > 0 for r in found} == {80: True, 90: False}
    earlier = health.firm_usage_anomalies(events, start, start + dt.timedelta(85)).collect()
    assert earlier == [r for r in found if r["date"] <= start + dt.timedelta(85)]
