"""Runnable jobs for activity trends, segments, diagnostics, revenue and seats.

Same conventions as ``firmpulse.jobs.marts``: each job takes a session and
the folder of raw tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.jobs.marts import REPORT_DATE, _events, _firms, _roster, _users, active_panel, engagement_panel
from firmpulse.operators import activity as act
from firmpulse.operators import engagement as eng
from firmpulse.operators import diagnostics as dg
from firmpulse.operators import revenue as rv
from firmpulse.operators import seats as st
from firmpulse.operators import segments as sg
from firmpulse.sources import read_raw

# Reporting range of the contract views: month starts of the landed history.
ARR_FIRST_MONTH = dt.date(2023, 1, 1)
ARR_LAST_MONTH = dt.date(2024, 6, 1)
# Instant after which a load counts as a restatement in the bundled report.
RESTATEMENT_CUT = dt.datetime(2024, 6, 1)


# -- activity over time -------------------------------------------------------


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Daily active users and queries."""
    return act.daily_active_users(_events(spark, location))


def rolling_28_day_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Distinct users active in the 28 days ending on each active date."""
    return act.rolling_active_users(_events(spark, location), 28)


def dau_mau_stickiness(spark: SparkSession, location: str) -> DataFrame:
    """Monthly stickiness: mean daily actives over monthly actives."""
    return act.dau_mau_stickiness(_events(spark, location))


def feedback_by_event_type_month(spark: SparkSession, location: str) -> DataFrame:
    """Feedback coverage and mean score per event type and month."""
    return act.feedback_by_event_type_month(_events(spark, location))


def late_arriving_events(spark: SparkSession, location: str) -> DataFrame:
    """Per month, events landed only after the month closed."""
    return act.late_arriving_events(read_raw(spark, location, "query_events"))


def restated_months(spark: SparkSession, location: str, cut: dt.datetime = RESTATEMENT_CUT) -> DataFrame:
    """Months whose counts changed after ``cut``."""
    return act.restated_months(read_raw(spark, location, "query_events"), cut)


# -- segments ----------------------------------------------------------------


def tier_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Frequency-level moves between consecutive observed months."""
    users, events = _users(spark, location), _events(spark, location)
    n_users = eng.distinct_users(users).agg(F.count(F.lit(1))).scalar()
    return sg.tier_transition_matrix_from_active(eng.active_user_months(users, events), n_users, eng.observed_month_list(events))


def percentile_tier_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Exact quartiles of active days and queries over active user-months."""
    return sg.percentile_tier_bounds(active_panel(spark, location))


def approx_percentile_tier_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quartiles of active days and queries."""
    return sg.approx_percentile_tier_bounds(active_panel(spark, location))


def percentile_tier_levels(spark: SparkSession, location: str) -> DataFrame:
    """Every user-month re-levelled at data-driven quartiles."""
    return sg.percentile_tier_levels(engagement_panel(spark, location))


def tier_bounds_by_title(spark: SparkSession, location: str) -> DataFrame:
    """Quartiles per job title."""
    return sg.tier_bounds_by_title(active_panel(spark, location), _users(spark, location))


def tier_bounds_by_firm_size(spark: SparkSession, location: str) -> DataFrame:
    """Quartiles per firm headcount segment."""
    return sg.tier_bounds_by_firm_size(active_panel(spark, location), _firms(spark, location))


def engagement_by_title(spark: SparkSession, location: str) -> DataFrame:
    """Monthly engagement and power users per job title."""
    users, events = _users(spark, location), _events(spark, location)
    return sg.group_engagement_from_active(
        eng.active_user_months(users, events), sg.user_titles(users), "title", eng.observed_month_list(events)
    )


# -- diagnostics -------------------------------------------------------------


def user_firm_moves(spark: SparkSession, location: str) -> DataFrame:
    """Users whose events name more than one firm."""
    return dg.user_firm_moves(_users(spark, location), _events(spark, location))


def event_firm_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Events filed under a firm other than their user's."""
    return dg.event_firm_mismatch(_users(spark, location), _events(spark, location))


def users_without_firm(spark: SparkSession, location: str) -> DataFrame:
    """Users with no inferred firm."""
    return dg.users_without_firm(_users(spark, location), _events(spark, location))


def usage_before_contract_start(spark: SparkSession, location: str) -> DataFrame:
    """Firms used before their creation date."""
    return dg.usage_before_contract_start(_firms(spark, location), _events(spark, location))


# -- revenue -----------------------------------------------------------------


def firm_arr_history(spark: SparkSession, location: str) -> DataFrame:
    """ARR per winning paid contract with change against the previous one."""
    return rv.firm_arr_history(read_raw(spark, location, "firm_contracts"))


def firm_monthly_arr(
    spark: SparkSession, location: str, first_month: dt.date = ARR_FIRST_MONTH, last_month: dt.date = ARR_LAST_MONTH
) -> DataFrame:
    """ARR in effect per firm at each month start."""
    return rv.firm_monthly_arr(read_raw(spark, location, "firm_contracts"), first_month, last_month)


def arr_movements(
    spark: SparkSession, location: str, first_month: dt.date = ARR_FIRST_MONTH, last_month: dt.date = ARR_LAST_MONTH
) -> DataFrame:
    """Monthly ARR bridge from the second reporting month on."""
    monthly = rv.firm_monthly_arr(read_raw(spark, location, "firm_contracts"), first_month, last_month)
    second = dt.date(first_month.year + first_month.month // 12, first_month.month % 12 + 1, 1)
    return rv.arr_movements(monthly, second, last_month)


# -- seats -------------------------------------------------------------------


def seat_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Seats held and used per firm and month."""
    return st.seat_utilization(_roster(spark, location), _events(spark, location))


def engagement_by_seat_role(spark: SparkSession, location: str) -> DataFrame:
    """Monthly engagement per seat role."""
    users, events = _users(spark, location), _events(spark, location)
    return st.engagement_by_seat_role_from_active(
        eng.active_user_months(users, events), users, _roster(spark, location), eng.observed_month_list(events)
    )


def approx_distinct_users_by_firm_month(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct users per firm and month, from HLL sketches."""
    return act.approx_distinct_users_by_firm_month(_events(spark, location))


# -- learned views -----------------------------------------------------------


def usage_tier_clustering(spark: SparkSession, location: str, k: int = 4) -> DataFrame:
    """Usage segments of user-months learned by k-means."""
    from firmpulse.operators.models import usage_tier_clustering as cluster

    return cluster(engagement_panel(spark, location), k)


def firm_churn_prediction(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Chance of each firm having no active user next month."""
    from firmpulse.jobs.marts import firm_rollup
    from firmpulse.operators.models import firm_churn_from_rollup

    return firm_churn_from_rollup(firm_rollup(spark, location), as_of)


def user_churn_prediction(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Chance of each user being inactive next month."""
    from firmpulse.operators.models import user_churn_prediction as predict

    return predict(engagement_panel(spark, location), _users(spark, location), as_of)
