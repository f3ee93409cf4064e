"""Signup-cohort retention of firms (and of users), and firm activity over time.

Plan shape. Firm activity per month comes from the (firm, month) rollup of
the panel, which is firm-sized. Cohorts come from the firms table. The range
join "activity from the cohort month on" is an equi-join on firm id with a
residual condition, so Spark hashes on firm id and never pairs unrelated
firms. Cohort sizes are one row per month and small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import month_start, months_between_boundaries, ratio_half_up
from firmpulse.operators.firms import firm_month_rollup


def firm_monthly_activity(ue: DataFrame) -> DataFrame:
    """Per firm (NULL included) and panel month: active flag and query total.

    ``active_firms_in_month`` is 1 when a non-NULL firm has a user with a
    query that month, else 0.
    """
    return activity_from_rollup(firm_month_rollup(ue))


def activity_from_rollup(rollup: DataFrame) -> DataFrame:
    """``firm_monthly_activity`` from a (firm, month) rollup."""
    return rollup.select(
        "firm_id",
        F.col("month").alias("activity_month"),
        F.when(F.col("firm_id").isNotNull() & (F.col("n_active_users") > 0), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("active_firms_in_month"),
        F.col("cnt_total_queries").alias("total_queries_in_month"),
    )


def firm_cohorts(stg_firms: DataFrame) -> DataFrame:
    """Each dated firms row with its signup cohort month (repeats kept)."""
    return stg_firms.where(F.col("created_date").isNotNull()).select("firm_id", month_start("created_date").alias("cohort_month"))


def post_signup_activity(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    """Each cohort row's firm-months from its cohort month on.

    A cohort row without such activity keeps one row with NULL activity.
    """
    c = cohorts.alias("c")
    a = activity.where(F.col("firm_id").isNotNull()).alias("a")
    joined = c.join(a, (F.col("c.firm_id") == F.col("a.firm_id")) & (F.col("a.activity_month") >= F.col("c.cohort_month")), "left")
    return joined.select(
        F.col("c.firm_id").alias("firm_id"),
        F.col("c.cohort_month").alias("cohort_month"),
        F.col("a.activity_month").alias("activity_month"),
        F.col("a.active_firms_in_month").alias("active_firms_in_month"),
        F.col("a.total_queries_in_month").alias("total_queries_in_month"),
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Distinct firms created in each cohort month."""
    return cohorts.groupBy("cohort_month").agg(F.count_distinct("firm_id").alias("cohort_size"))


def cohort_active_firms(post_signup: DataFrame) -> DataFrame:
    """Distinct active firms per cohort and activity month; zero cells stay."""
    return (
        post_signup.where(F.col("activity_month").isNotNull())
        .groupBy("cohort_month", "activity_month")
        .agg(F.count_distinct(F.when(F.col("active_firms_in_month") >= 1, F.col("firm_id"))).alias("active_firms"))
    )


def cohort_retention(stg_firms: DataFrame, ue: DataFrame) -> DataFrame:
    """Share of each firm signup cohort active in each later observed month.

    Sorted by cohort month, then activity month. The month-0 rate is what
    the data says, not forced to 1.
    """
    return retention_from_activity(stg_firms, firm_monthly_activity(ue))


def retention_from_activity(stg_firms: DataFrame, activity: DataFrame) -> DataFrame:
    """``cohort_retention`` from firm monthly activity."""
    cohorts = firm_cohorts(stg_firms).where(F.col("firm_id").isNotNull())
    active = cohort_active_firms(post_signup_activity(cohorts, activity))
    sizes = cohort_sizes(cohorts)
    return (
        active.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "activity_month",
            months_between_boundaries("cohort_month", "activity_month").alias("cohort_age_months"),
            "cohort_size",
            "active_firms",
            ratio_half_up("active_firms", "cohort_size", 4).alias("retention_rate"),
        )
        .orderBy("cohort_month", "activity_month")
    )


def user_cohort_retention(stg_users: DataFrame, ue: DataFrame) -> DataFrame:
    """Retention by user signup cohort (month of the user's earliest creation).

    One row per cohort and observed month not before it. The panel is dense
    (every user has a row in every observed month), so joining it to each
    user's cohort on ``user_id`` (both sides already grouped by user) and
    counting active rows per (cohort, month) yields every cell, zeros
    included, in one pass over the panel.
    """
    cohort_of = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("created_date").isNotNull())
        .groupBy("user_id")
        .agg(month_start(F.min("created_date")).alias("cohort_month"))
    )
    cells = (
        ue.select("user_id", F.col("month").alias("activity_month"), "cnt_total_queries")
        .join(cohort_of, "user_id")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count_if(F.col("cnt_total_queries") > 0).alias("active_users"))
    )
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        months_between_boundaries("cohort_month", "activity_month").alias("cohort_age_months"),
        "cohort_size",
        "active_users",
        ratio_half_up("active_users", "cohort_size", 4).alias("retention_rate"),
    )


def user_cohort_retention_from_state(stg_users: DataFrame, state: DataFrame, month_list: Column) -> DataFrame:
    """``user_cohort_retention`` from the active (user, month) state, without the dense panel.

    A user is active in a month exactly when the state has a row for it.
    The cohort-by-month grid comes from the cohort sizes and the observed
    months (both calendar-bounded), and active users per cell from the state
    joined to each user's cohort on ``user_id``.
    """
    cohort_of = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("created_date").isNotNull())
        .groupBy("user_id")
        .agg(month_start(F.min("created_date")).alias("cohort_month"))
    )
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", month_list.alias("months")).select(
        "cohort_month", "cohort_size", F.explode(F.filter("months", lambda m: m >= F.col("cohort_month"))).alias("activity_month")
    )
    active = (
        state.select("user_id", F.col("month").alias("activity_month"))
        .join(cohort_of, "user_id")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    counted = F.coalesce(F.col("active_users"), F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        months_between_boundaries("cohort_month", "activity_month").alias("cohort_age_months"),
        "cohort_size",
        counted.alias("active_users"),
        ratio_half_up(counted, F.col("cohort_size"), 4).alias("retention_rate"),
    )


def firm_first_last_activity(activity: DataFrame) -> DataFrame:
    """First and last active month per firm, and its number of active months."""
    return (
        activity.where(F.col("firm_id").isNotNull() & (F.col("active_firms_in_month") == 1))
        .groupBy("firm_id")
        .agg(
            F.min("activity_month").alias("first_active_month"),
            F.max("activity_month").alias("last_active_month"),
            F.count(F.lit(1)).alias("n_active_months"),
        )
    )


def firm_reactivations(activity: DataFrame) -> DataFrame:
    """Months in which a firm came back after at least one inactive observed month.

    The activity table is firm-by-month, small next to events; the window
    runs per firm over its months in order.
    """
    a = activity.where(F.col("firm_id").isNotNull())
    w = Window.partitionBy("firm_id").orderBy("activity_month")
    ordered = a.select(
        "firm_id",
        "activity_month",
        "active_firms_in_month",
        F.row_number().over(w).alias("pos"),
    )
    active = ordered.where(F.col("active_firms_in_month") == 1)
    wa = Window.partitionBy("firm_id").orderBy("activity_month")
    return (
        active.select("firm_id", "activity_month", "pos", F.lag("pos").over(wa).alias("prev_pos"))
        .where(F.col("prev_pos").isNotNull() & (F.col("pos") - F.col("prev_pos") > 1))
        .select("firm_id", "activity_month", (F.col("pos") - F.col("prev_pos") - 1).cast("long").alias("inactive_months"))
    )
