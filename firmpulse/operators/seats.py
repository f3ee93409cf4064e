"""Seat-based views: how many held seats were used, and engagement by seat role.

Plan shape. The months a seat is held are generated per roster row from its
own grant and removal dates, filtered from the calendar-bounded list of
observed months, so the roster is never crossed with a month table. Activity
comes from the (user, month) keys of the event aggregate, a user-sized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpulse.functions import month_start, ratio_half_up
from firmpulse.operators.engagement import distinct_users, latest_firm_struct, observed_month_list
from firmpulse.operators.segments import group_engagement_from_active
from firmpulse.operators.staging import clean_title


def seat_utilization(stg_roster: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per firm and observed month: distinct seat holders, active holders, utilisation."""
    months = observed_month_list(stg_events)
    first = month_start("assigned_at")
    last = month_start("removed_at")
    held = (
        stg_roster.where(F.col("user_id").isNotNull() & F.col("firm_id").isNotNull() & F.col("assigned_at").isNotNull())
        .select("firm_id", "user_id", first.alias("first"), last.alias("last"), months.alias("months"))
        .select(
            "firm_id",
            "user_id",
            F.explode(
                F.filter("months", lambda m: (m >= F.col("first")) & (F.col("last").isNull() | (m <= F.col("last"))))
            ).alias("month"),
        )
        .distinct()
    )
    active = (
        stg_events.where(F.col("created").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", month_start("created").alias("month"))
        .distinct()
        .withColumn("active", F.lit(True))
    )
    return (
        held.join(active, ["user_id", "month"], "left")
        .groupBy("firm_id", "month")
        .agg(F.count(F.lit(1)).alias("seats"), F.count_if(F.col("active").isNotNull()).alias("active_seats"))
        .withColumn("utilization", ratio_half_up("active_seats", "seats", 4))
    )


def seat_roles(stg_roster: DataFrame) -> DataFrame:
    """Per user with a seat: the role of the seat deciding roster membership.

    That is the latest grant, ties to the greatest firm id as text; if its
    rows disagree on the role, the greatest role as typed wins, and is then
    trimmed of spaces and lower-cased. A NULL role is kept as its own value.
    """
    pick = F.max(
        F.when(
            latest_firm_struct(F.col("assigned_at"), F.col("firm_id")).isNotNull(),
            F.struct(F.col("assigned_at"), F.col("firm_id"), F.col("seat_role")),
        )
    )
    return (
        stg_roster.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(pick.alias("s"))
        .where(F.col("s").isNotNull())
        .select("user_id", clean_title(F.col("s.seat_role")).alias("seat_role"))
    )


def engagement_by_seat_role(ue_with_roster: DataFrame, stg_roster: DataFrame) -> DataFrame:
    """Per seat role and month: users, active users, queries and queries per active user."""
    return (
        ue_with_roster.join(seat_roles(stg_roster), "user_id")
        .groupBy("seat_role", "month")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.count_if(F.col("cnt_total_queries") > 0).alias("n_active_users"),
            F.sum("cnt_total_queries").alias("cnt_total_queries"),
        )
        .withColumn("avg_queries_per_active_user", ratio_half_up("cnt_total_queries", "n_active_users", 3))
    )


def engagement_by_seat_role_from_active(
    active: DataFrame, stg_users: DataFrame, stg_roster: DataFrame, month_list: Column
) -> DataFrame:
    """``engagement_by_seat_role`` from the panel's active rows, without the idle grid.

    Activity does not depend on the firm a user is credited to, so the active
    rows of either membership serve; users are the distinct known users with
    a seat.
    """
    roles = distinct_users(stg_users).join(seat_roles(stg_roster), "user_id")
    return group_engagement_from_active(active, roles, "seat_role", month_list).select(
        "seat_role",
        "month",
        "n_users",
        "n_active_users",
        "cnt_total_queries",
        ratio_half_up("cnt_total_queries", "n_active_users", 3).alias("avg_queries_per_active_user"),
    )
