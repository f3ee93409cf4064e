"""Membership and contract-date diagnostics that explain firm-level numbers.

Plan shape. Each diagnostic first reduces the event table with a partial
aggregate to a user- or firm-sized result (last seen per user and firm,
events per user, first event per firm) and joins only that result, so the
firm holding a large share of events never concentrates in one task.
``event_firm_mismatch``, which returns event rows, finds the mismatching
(user, firm) pairs on the reduced table first and joins only those back to
the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpulse.operators.engagement import latest_firm_struct, of_known_users, user_firm_membership


def user_firm_moves(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Users whose events name two or more firms, with first and latest firm.

    Events are read once and reduced to one row per user and firm; both firms
    are picked there. Ties at an instant go to the greatest firm id as text.
    """
    dated = stg_events.where(F.col("created").isNotNull() & F.col("firm_id").isNotNull() & F.col("user_id").isNotNull())
    spans = dated.groupBy("user_id", "firm_id").agg(F.min("created").alias("first_at"), F.max("created").alias("last_at"))
    # The longer before a fixed instant, the earlier; so the maximum is the first firm, and ties go the same way as for the latest.
    before = F.to_timestamp_ntz(F.lit("2000-01-01 00:00:00")) - F.col("first_at")
    per_user = spans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_firms"),
        F.max(F.struct(before.alias("before"), "firm_id")).alias("first"),
        F.max(latest_firm_struct(F.col("last_at"), F.col("firm_id"))).alias("latest"),
    )
    return of_known_users(per_user.where("n_firms >= 2"), stg_users).select(
        "user_id", "n_firms", F.col("first.firm_id").alias("first_firm_id"), F.col("latest.firm_id").alias("latest_firm_id")
    )


def event_firm_mismatch(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Events whose own firm differs from the firm their user is credited to.

    The events are first reduced to their distinct (user, firm) pairs, which
    are compared with the membership on that small table; only events of a
    mismatching pair are then joined back, so when few pairs mismatch the
    pair set is broadcast and the event table is filtered in place.
    """
    members = user_firm_membership(stg_users, stg_events).where(F.col("firm_id").isNotNull())
    ev = stg_events.where(F.col("created").isNotNull() & F.col("user_id").isNotNull() & F.col("firm_id").isNotNull())
    pairs = ev.select("user_id", "firm_id").distinct()
    mismatched = (
        pairs.join(members.withColumnRenamed("firm_id", "credited_firm_id"), "user_id")
        .where(F.col("firm_id") != F.col("credited_firm_id"))
    )
    return ev.join(mismatched, ["user_id", "firm_id"]).select(
        "created", "user_id", F.col("firm_id").alias("event_firm_id"), "credited_firm_id", "event_type"
    )


def users_without_firm(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Users with no inferred firm and how many event rows carry their id."""
    orphans = user_firm_membership(stg_users, stg_events).where(F.col("firm_id").isNull()).select("user_id")
    per_user = stg_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt_events"))
    return orphans.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce(F.col("cnt_events"), F.lit(0).cast("long")).alias("cnt_events")
    )


def usage_before_contract_start(stg_firms: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Firms whose first event date precedes their creation date."""
    firms = stg_firms.where(F.col("firm_id").isNotNull() & F.col("created_date").isNotNull()).select("firm_id", "created_date").distinct()
    first = (
        stg_events.where(F.col("created").isNotNull() & F.col("firm_id").isNotNull())
        .groupBy("firm_id")
        .agg(F.min(F.to_date("created")).alias("first_event_date"))
    )
    return (
        firms.join(first, "firm_id")
        .where(F.col("first_event_date") < F.col("created_date"))
        .select("firm_id", "created_date", "first_event_date", F.datediff("created_date", "first_event_date").alias("days_before"))
    )
