"""Runnable jobs for staging, engagement, firm and cohort marts and source checks.

Each job takes a Spark session and the folder holding the raw tables
(``<location>/<table>.parquet``), reads only the tables it needs and returns
a lazy DataFrame. Reporting parameters default to ``REPORT_DATE``, the date
the bundled reports are evaluated at; pass ``as_of`` to move it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from firmpulse.operators import engagement as eng
from firmpulse.operators import firms as fm
from firmpulse.operators import quality as qc
from firmpulse.operators import retention as rt
from firmpulse.operators.staging import stage_events, stage_firms, stage_roster, stage_users
from firmpulse.sources import read_raw

# Reporting date of the bundled reports: the day after the last event day of
# the landed history.
REPORT_DATE = dt.date(2024, 6, 20)


def _users(spark: SparkSession, location: str) -> DataFrame:
    return stage_users(read_raw(spark, location, "users"))


def _events(spark: SparkSession, location: str) -> DataFrame:
    return stage_events(read_raw(spark, location, "query_events"))


def _firms(spark: SparkSession, location: str) -> DataFrame:
    return stage_firms(read_raw(spark, location, "firms"))


def _roster(spark: SparkSession, location: str) -> DataFrame:
    return stage_roster(read_raw(spark, location, "seat_roster"))


def engagement_panel(spark: SparkSession, location: str, with_roster: bool = False) -> DataFrame:
    """The engagement panel from raw tables, membership inferred or from the roster."""
    roster = _roster(spark, location) if with_roster else None
    return eng.user_engagement(_users(spark, location), _events(spark, location), stg_roster=roster)


def firm_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per (firm, month) usage rolled up from active user-months and member counts.

    Equal to rolling up the dense engagement panel, without building it: the
    firm-level jobs below start from this.
    """
    users, events = _users(spark, location), _events(spark, location)
    return fm.sparse_firm_month_rollup(
        eng.activity_state(events), eng.user_firm_membership(users, events), eng.observed_month_list(events)
    )


# -- staging -----------------------------------------------------------------


def stg_users(spark: SparkSession, location: str) -> DataFrame:
    """Standardised users: id as text, creation date, trimmed lower-case title."""
    return _users(spark, location)


def stg_firms(spark: SparkSession, location: str) -> DataFrame:
    """Standardised firms: id as text, renamed columns, ARR not rescaled."""
    return _firms(spark, location)


def stg_events(spark: SparkSession, location: str) -> DataFrame:
    """Standardised query events: ids as text, event type upper-cased; no row dropped."""
    return _events(spark, location)


# -- membership and the panel ------------------------------------------------


def user_firm_membership(spark: SparkSession, location: str) -> DataFrame:
    """One firm per user, from the user's latest event."""
    return eng.user_firm_membership(_users(spark, location), _events(spark, location))


def user_firm_membership_from_roster(spark: SparkSession, location: str) -> DataFrame:
    """One firm per user, from the user's latest seat."""
    return eng.user_firm_membership(_users(spark, location), None, _roster(spark, location))


def observed_months(spark: SparkSession, location: str) -> DataFrame:
    """Months with at least one dated event."""
    return eng.observed_months(_events(spark, location))


def user_month_spine(spark: SparkSession, location: str) -> DataFrame:
    """Every user crossed with every observed month, with the user's firm."""
    return eng.user_month_spine(_users(spark, location), _events(spark, location))


def events_with_firm(spark: SparkSession, location: str) -> DataFrame:
    """Every event with month, day and its user's firm."""
    return eng.events_with_firm(_users(spark, location), _events(spark, location))


def monthly_user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per active user-month: counts, days, first/last date, feedback, documents."""
    return eng.monthly_user_activity(_users(spark, location), _events(spark, location))


def monthly_event_type_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per active user-month: counts of the three core event types."""
    return eng.monthly_event_type_counts(_users(spark, location), _events(spark, location))


def user_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Dense monthly engagement panel with tiers."""
    return engagement_panel(spark, location)


def user_engagement_with_roster(spark: SparkSession, location: str) -> DataFrame:
    """Engagement panel with membership from the seat roster."""
    return engagement_panel(spark, location, with_roster=True)


def queries_per_active_day(spark: SparkSession, location: str) -> DataFrame:
    """Daily query intensity of each user-month."""
    return eng.queries_per_active_day(engagement_panel(spark, location))


def usage_frequency_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Frequency level of each user-month."""
    return eng.usage_frequency_tiers(engagement_panel(spark, location))


def query_volume_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Volume level of each user-month."""
    return eng.query_volume_tiers(engagement_panel(spark, location))


def active_panel(spark: SparkSession, location: str) -> DataFrame:
    """The engagement panel's rows with at least one query, without the idle grid."""
    return eng.active_user_months(_users(spark, location), _events(spark, location))


def power_users(spark: SparkSession, location: str, min_days: int = 13, min_queries: int = 40) -> DataFrame:
    """User-months in the top level of both scales."""
    source = active_panel(spark, location) if max(min_days, min_queries) > 0 else engagement_panel(spark, location)
    return eng.power_users(source, min_days, min_queries)


def power_users_top_two_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Power users read as the top two levels of both scales."""
    return power_users(spark, location, 9, 25)


def core_event_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Engagement panel counting only the core event types."""
    return eng.core_event_engagement(_users(spark, location), _events(spark, location))


# -- firms -------------------------------------------------------------------


def firm_profile(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Firm attributes with tenure in months."""
    return fm.firm_profile(_firms(spark, location), as_of)


def firm_lifetime_usage(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime users and queries per firm."""
    return fm.lifetime_from_rollup(firm_rollup(spark, location))


def latest_complete_month(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per firm, the latest complete panel month."""
    return fm.latest_month_from_rollup(firm_rollup(spark, location), as_of)


def latest_month_with_partial(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per firm, the latest panel month before ``as_of``, running month admitted."""
    return fm.latest_month_from_rollup(firm_rollup(spark, location), as_of, include_partial_month=True)


def firm_latest_month_usage(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per firm, totals and active users of the latest complete month."""
    return fm.snapshot_from_rollup(firm_rollup(spark, location), as_of).select("firm_id", "latest_complete_month", *fm.SNAPSHOT_COLUMNS)


def firm_frequency_distribution(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per firm, users per frequency level in the latest complete month."""
    return fm.snapshot_from_rollup(firm_rollup(spark, location), as_of).select("firm_id", "latest_complete_month", *fm.FREQUENCY_COLUMNS)


def firm_volume_distribution(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per firm, users per volume level in the latest complete month."""
    return fm.snapshot_from_rollup(firm_rollup(spark, location), as_of).select("firm_id", "latest_complete_month", *fm.VOLUME_COLUMNS)


def firm_usage_summary(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One row per firm: profile, lifetime usage and latest-month snapshot."""
    return fm.summary_from_rollup(_firms(spark, location), firm_rollup(spark, location), as_of)


def firm_usage_summary_partial_month(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The firm usage summary with the running month as the snapshot month."""
    return fm.summary_from_rollup(_firms(spark, location), firm_rollup(spark, location), as_of, include_partial_month=True)


def firm_month_usage(spark: SparkSession, location: str) -> DataFrame:
    """Firm-by-month usage panel."""
    return fm.firm_month_usage_from_rollup(firm_rollup(spark, location))


def firm_event_type_mix(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime share of each event type per firm."""
    return fm.event_type_mix_from_lifetime(fm.lifetime_from_rollup(firm_rollup(spark, location)))


def top_firms_latest_month(spark: SparkSession, location: str, k: int = 10, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The ``k`` firms with most queries in the latest complete month."""
    return fm.top_firms_latest_month(firm_usage_summary(spark, location, as_of), k)


def arr_per_active_user(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """ARR per active user in the latest complete month."""
    return fm.arr_per_active_user(firm_usage_summary(spark, location, as_of))


def firm_headcount_penetration(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Share of headcount active in the latest complete month."""
    return fm.firm_headcount_penetration(firm_usage_summary(spark, location, as_of))


# -- cohorts -----------------------------------------------------------------


def firm_monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per firm and month: active flag and query total."""
    return rt.activity_from_rollup(firm_rollup(spark, location))


def firm_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Each dated firm with its cohort month."""
    return rt.firm_cohorts(_firms(spark, location))


def post_signup_activity(spark: SparkSession, location: str) -> DataFrame:
    """Each dated firm's monthly activity from its cohort month on."""
    activity = rt.activity_from_rollup(firm_rollup(spark, location))
    return rt.post_signup_activity(rt.firm_cohorts(_firms(spark, location)), activity)


def cohort_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Distinct firms per cohort month."""
    return rt.cohort_sizes(rt.firm_cohorts(_firms(spark, location)))


def cohort_active_firms(spark: SparkSession, location: str) -> DataFrame:
    """Distinct active firms per cohort and activity month."""
    return rt.cohort_active_firms(post_signup_activity(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Firm signup-cohort retention, sorted."""
    return rt.retention_from_activity(_firms(spark, location), rt.activity_from_rollup(firm_rollup(spark, location)))


def user_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """User signup-cohort retention."""
    events = _events(spark, location)
    return rt.user_cohort_retention_from_state(_users(spark, location), eng.activity_state(events), eng.observed_month_list(events))


def firm_first_last_activity(spark: SparkSession, location: str) -> DataFrame:
    """First and last active month per firm."""
    return rt.firm_first_last_activity(rt.activity_from_rollup(firm_rollup(spark, location)))


def firm_reactivations(spark: SparkSession, location: str) -> DataFrame:
    """Months in which a firm came back after inactivity."""
    return rt.firm_reactivations(rt.activity_from_rollup(firm_rollup(spark, location)))


# -- source checks -----------------------------------------------------------


def check_not_null(spark: SparkSession, location: str, table: str = "query_events", column: str = "num_docs") -> DataFrame:
    """Rows of ``table`` with NULL ``column``."""
    return qc.check_not_null(read_raw(spark, location, table), column)


def check_unique(spark: SparkSession, location: str, table: str = "users", column: str = "id") -> DataFrame:
    """Repeated non-NULL values of ``table.column``."""
    return qc.check_unique(read_raw(spark, location, table), column)


def check_relationships(
    spark: SparkSession,
    location: str,
    child: str = "query_events",
    column: str = "user_id",
    parent: str = "users",
    field: str = "id",
) -> DataFrame:
    """Child rows whose value matches no parent id."""
    return qc.check_relationships(read_raw(spark, location, child), column, read_raw(spark, location, parent), field)


def source_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """All fifteen declared source checks as one table."""
    return qc.source_quality_report(
        read_raw(spark, location, "users"), read_raw(spark, location, "firms"), read_raw(spark, location, "query_events")
    )


def duplicate_event_report(spark: SparkSession, location: str) -> DataFrame:
    """Raw event rows that occur more than once."""
    return qc.duplicate_event_report(read_raw(spark, location, "query_events"))


def deduplicated_events(spark: SparkSession, location: str) -> DataFrame:
    """Staged events collapsed to distinct contents with their row counts."""
    return qc.deduplicated_events(_events(spark, location))


def feedback_range_check(spark: SparkSession, location: str, low: int = 1, high: int = 5) -> DataFrame:
    """Events with feedback outside ``[low, high]``."""
    return qc.feedback_range_check(read_raw(spark, location, "query_events"), low, high)
