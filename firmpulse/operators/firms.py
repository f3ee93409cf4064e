"""Firm-level marts over the engagement panel: profile, lifetime usage,
the latest-month snapshot with tier counts, and the firm usage summary.

Plan shape. Everything firm-level is first rolled up to the (firm, month)
grain with partial aggregation, which Spark combines map-side, so a firm
holding a third of all users adds no skew to the shuffle. The rollup is made
either from a finished panel (``firm_month_rollup``) or, without building the
panel, from the active (user, month) state plus each firm's member count
(``sparse_firm_month_rollup``); the ``*_from_rollup`` functions work on
either. The snapshot picks each firm's latest month from that small rollup
instead of joining back to the panel. Tier counts use ``count_if`` on the
unique (user, month) rows rather than distinct counts, which avoids Spark's
``Expand``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import (
    DAYS_BOUNDS,
    DAYS_LEVELS,
    VOLUME_BOUNDS,
    VOLUME_LEVELS,
    months_between_boundaries,
    ratio_half_up,
    tier,
)

SNAPSHOT_COLUMNS = (
    "cnt_total_queries_latest",
    "cnt_assistant_queries_latest",
    "cnt_vault_queries_latest",
    "cnt_workflow_queries_latest",
    "cnt_docs_uploaded_latest",
    "cnt_active_users_latest_month",
    "cnt_total_users_latest_month",
    "queries_per_active_user_latest_month",
)
FREQUENCY_COLUMNS = tuple(f"num_{level}_usage_users" for level in DAYS_LEVELS)
VOLUME_COLUMNS = (
    "num_no_query_volume_users",
    "num_low_query_volume_users",
    "num_moderate_query_volume_users",
    "num_high_query_volume_users",
    "num_very_high_query_volume_users",
)
LIFETIME_COLUMNS = (
    "cnt_users",
    "cnt_queries",
    "cnt_assistant_queries",
    "cnt_vault_queries",
    "cnt_workflow_queries",
    "avg_queries_per_user",
)


def _lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def snapshot_cutoff(as_of: dt.date | str, include_partial_month: bool = False) -> Column:
    """Months strictly before this date qualify for the snapshot.

    By default the first day of ``as_of``'s month, so the running month is
    excluded; with ``include_partial_month`` it is ``as_of`` itself.
    """
    d = _lit_date(as_of)
    return d if include_partial_month else F.trunc(d, "month")


def firm_profile(stg_firms: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Firm attributes plus ``tenure_months`` (month boundaries from creation to ``as_of``)."""
    return stg_firms.select(
        "firm_id",
        "firm_size",
        "arr_in_thousands_usd",
        "created_date",
        months_between_boundaries(F.col("created_date"), _lit_date(as_of)).alias("tenure_months"),
    )


def firm_lifetime_usage(ue: DataFrame) -> DataFrame:
    """Lifetime users and queries per firm over the whole panel; NULL firm is a row too."""
    return (
        ue.groupBy("firm_id")
        .agg(
            F.count_distinct("user_id").alias("cnt_users"),
            F.sum("cnt_total_queries").alias("cnt_queries"),
            F.sum("cnt_assistant_queries").alias("cnt_assistant_queries"),
            F.sum("cnt_vault_queries").alias("cnt_vault_queries"),
            F.sum("cnt_workflow_queries").alias("cnt_workflow_queries"),
        )
        .withColumn("avg_queries_per_user", ratio_half_up("cnt_queries", "cnt_users", 3))
    )


def firm_month_rollup(ue: DataFrame) -> DataFrame:
    """Per (firm_id, month) of the panel: users, active users, sums and tier counts.

    The NULL firm is its own group. Because (user_id, month) is unique in the
    panel, ``count`` of rows is the number of distinct users.
    """
    active = F.col("cnt_total_queries") > 0
    return ue.groupBy("firm_id", "month").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(active).alias("n_active_users"),
        F.sum("cnt_total_queries").alias("cnt_total_queries"),
        F.sum("sum_docs").alias("sum_docs"),
        F.sum("cnt_assistant_queries").alias("cnt_assistant_queries"),
        F.sum("cnt_vault_queries").alias("cnt_vault_queries"),
        F.sum("cnt_workflow_queries").alias("cnt_workflow_queries"),
        *[F.count_if(F.col("monthly_usage_days_level") == lvl).alias(name) for lvl, name in zip(DAYS_LEVELS, FREQUENCY_COLUMNS)],
        *[F.count_if(F.col("monthly_query_volume_level") == lvl).alias(name) for lvl, name in zip(VOLUME_LEVELS, VOLUME_COLUMNS)],
    )


def sparse_firm_month_rollup(state: DataFrame, members: DataFrame, month_list: Column) -> DataFrame:
    """The ``firm_month_rollup`` of the dense panel, built without the panel.

    ``state`` is the per (user, month) activity state (only months with a
    query), ``members`` the (user_id, firm_id) membership of the distinct
    users, and ``month_list`` the observed months. Active user-months are
    rolled up per (firm, month) with partial aggregation; idle users are
    counted from the firm's member count, since every member has a panel row
    in every observed month. The result has the same rows and values as
    rolling up the dense panel, but the work grows with active user-months,
    not with users times months.
    """
    q = F.col("n_queries")
    days = F.bit_count("day_mask")
    active = state.join(members, "user_id")
    day_level = tier(days, DAYS_BOUNDS, DAYS_LEVELS)
    vol_level = tier(q, VOLUME_BOUNDS, VOLUME_LEVELS)
    sparse = active.groupBy(F.col("firm_id").alias("s_firm"), F.col("month").alias("s_month")).agg(
        F.count(F.lit(1)).alias("s_active"),
        F.sum("n_queries").alias("s_q"),
        F.sum("docs").alias("s_docs"),
        F.sum("n_type_assistant").alias("s_qa"),
        F.sum("n_type_vault").alias("s_qv"),
        F.sum("n_type_workflow").alias("s_qw"),
        *[F.count_if(day_level == lvl).alias(f"s_{name}") for lvl, name in zip(DAYS_LEVELS[1:], FREQUENCY_COLUMNS[1:])],
        *[F.count_if(vol_level == lvl).alias(f"s_{name}") for lvl, name in zip(VOLUME_LEVELS[1:], VOLUME_COLUMNS[1:])],
    )
    grid = members.groupBy("firm_id").agg(F.count(F.lit(1)).alias("n_users")).select(
        "firm_id", "n_users", F.explode(month_list).alias("month")
    )
    cond = grid["firm_id"].eqNullSafe(sparse["s_firm"]) & (grid["month"] == sparse["s_month"])
    zero = F.lit(0).cast("long")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    idle = F.col("n_users") - z("s_active")
    return grid.join(sparse, cond, "left").select(
        "firm_id",
        "month",
        "n_users",
        z("s_active").alias("n_active_users"),
        z("s_q").alias("cnt_total_queries"),
        z("s_docs").alias("sum_docs"),
        z("s_qa").alias("cnt_assistant_queries"),
        z("s_qv").alias("cnt_vault_queries"),
        z("s_qw").alias("cnt_workflow_queries"),
        idle.alias(FREQUENCY_COLUMNS[0]),
        *[z(f"s_{name}").alias(name) for name in FREQUENCY_COLUMNS[1:]],
        idle.alias(VOLUME_COLUMNS[0]),
        *[z(f"s_{name}").alias(name) for name in VOLUME_COLUMNS[1:]],
    )


def firm_month_usage(ue: DataFrame) -> DataFrame:
    """Firm-by-month usage panel for dashboards, firms with members only."""
    return firm_month_usage_from_rollup(firm_month_rollup(ue))


def firm_month_usage_from_rollup(rollup: DataFrame) -> DataFrame:
    """``firm_month_usage`` from a (firm, month) rollup."""
    return (
        rollup
        .where(F.col("firm_id").isNotNull())
        .select(
            "firm_id",
            "month",
            "n_users",
            "n_active_users",
            "cnt_total_queries",
            "sum_docs",
            "cnt_assistant_queries",
            "cnt_vault_queries",
            "cnt_workflow_queries",
        )
    )


def lifetime_from_rollup(rollup: DataFrame) -> DataFrame:
    """``firm_lifetime_usage`` from a (firm, month) rollup of the dense panel.

    Every member of a firm has a row in every observed month, so the firm's
    distinct users are its users in any one month.
    """
    return (
        rollup.groupBy("firm_id")
        .agg(
            F.max("n_users").alias("cnt_users"),
            F.sum("cnt_total_queries").alias("cnt_queries"),
            F.sum("cnt_assistant_queries").alias("cnt_assistant_queries"),
            F.sum("cnt_vault_queries").alias("cnt_vault_queries"),
            F.sum("cnt_workflow_queries").alias("cnt_workflow_queries"),
        )
        .withColumn("avg_queries_per_user", ratio_half_up("cnt_queries", "cnt_users", 3))
    )


def latest_month_from_rollup(rollup: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """``latest_month`` from a (firm, month) rollup."""
    return (
        rollup.where(F.col("month") < snapshot_cutoff(as_of, include_partial_month))
        .groupBy("firm_id")
        .agg(F.max("month").alias("latest_complete_month"))
    )


def latest_month(ue: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """Per firm (NULL included), the greatest panel month before the cut-off."""
    return (
        ue.where(F.col("month") < snapshot_cutoff(as_of, include_partial_month))
        .groupBy("firm_id")
        .agg(F.max("month").alias("latest_complete_month"))
    )


def _latest_rollup(rollup: DataFrame, as_of: dt.date | str, include_partial_month: bool) -> DataFrame:
    """The rollup row of each non-NULL firm's latest qualifying month."""
    rollup = rollup.where(F.col("month") < snapshot_cutoff(as_of, include_partial_month))
    fields = [c for c in rollup.columns if c != "firm_id"]
    return (
        rollup.where(F.col("firm_id").isNotNull())
        .groupBy("firm_id")
        .agg(F.max_by(F.struct(*fields), F.col("month")).alias("r"))
        .select("firm_id", "r.*")
        .withColumnRenamed("month", "latest_complete_month")
    )


def firm_latest_snapshot(ue: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """All snapshot and tier columns of each firm's latest month (no NULL firm)."""
    return snapshot_from_rollup(firm_month_rollup(ue), as_of, include_partial_month)


def snapshot_from_rollup(rollup: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """``firm_latest_snapshot`` from a (firm, month) rollup."""
    r = _latest_rollup(rollup, as_of, include_partial_month)
    return r.select(
        "firm_id",
        "latest_complete_month",
        F.col("cnt_total_queries").alias("cnt_total_queries_latest"),
        F.col("cnt_assistant_queries").alias("cnt_assistant_queries_latest"),
        F.col("cnt_vault_queries").alias("cnt_vault_queries_latest"),
        F.col("cnt_workflow_queries").alias("cnt_workflow_queries_latest"),
        F.col("sum_docs").alias("cnt_docs_uploaded_latest"),
        F.col("n_active_users").alias("cnt_active_users_latest_month"),
        F.col("n_users").alias("cnt_total_users_latest_month"),
        ratio_half_up("cnt_total_queries", "n_active_users", 3).alias("queries_per_active_user_latest_month"),
        *FREQUENCY_COLUMNS,
        *VOLUME_COLUMNS,
    )


def firm_latest_month_usage(ue: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """Per firm: usage totals and active users of its latest complete month."""
    return firm_latest_snapshot(ue, as_of, include_partial_month).select("firm_id", "latest_complete_month", *SNAPSHOT_COLUMNS)


def firm_frequency_distribution(ue: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """Per firm: users in each active-days level in its latest complete month."""
    return firm_latest_snapshot(ue, as_of, include_partial_month).select("firm_id", "latest_complete_month", *FREQUENCY_COLUMNS)


def firm_volume_distribution(ue: DataFrame, as_of: dt.date | str, include_partial_month: bool = False) -> DataFrame:
    """Per firm: users in each query-volume level in its latest complete month."""
    return firm_latest_snapshot(ue, as_of, include_partial_month).select("firm_id", "latest_complete_month", *VOLUME_COLUMNS)


def firm_usage_summary(
    stg_firms: DataFrame,
    ue: DataFrame,
    as_of: dt.date | str,
    include_partial_month: bool = False,
) -> DataFrame:
    """One row per firms row: profile, tenure, lifetime usage and latest-month snapshot.

    A firm without panel rows, or with a NULL id, keeps its profile and has
    NULL (not 0) in every other column.

    The panel is read once: it is rolled up to (firm, month), and a single
    per-firm aggregate over that rollup yields both the lifetime columns and
    the row of the latest month before the cut-off. The panel is dense (every
    member of a firm has a row in every observed month), so the firm's
    distinct users are its users in any one month.
    """
    return summary_from_rollup(stg_firms, firm_month_rollup(ue), as_of, include_partial_month)


def summary_from_rollup(
    stg_firms: DataFrame,
    rollup: DataFrame,
    as_of: dt.date | str,
    include_partial_month: bool = False,
) -> DataFrame:
    """``firm_usage_summary`` from a (firm, month) rollup of the dense panel."""
    cutoff = snapshot_cutoff(as_of, include_partial_month)
    rollup = rollup.where(F.col("firm_id").isNotNull())
    snap_fields = [c for c in rollup.columns if c != "firm_id"]
    per_firm = rollup.groupBy("firm_id").agg(
        F.max("n_users").alias("cnt_users"),
        F.sum("cnt_total_queries").alias("cnt_queries"),
        F.sum("cnt_assistant_queries").alias("cnt_assistant_queries"),
        F.sum("cnt_vault_queries").alias("cnt_vault_queries"),
        F.sum("cnt_workflow_queries").alias("cnt_workflow_queries"),
        F.max_by(F.struct(*snap_fields), F.when(F.col("month") < cutoff, F.col("month"))).alias("r"),
    )
    r = F.col("r")
    combined = per_firm.select(
        "firm_id",
        "cnt_users",
        "cnt_queries",
        "cnt_assistant_queries",
        "cnt_vault_queries",
        "cnt_workflow_queries",
        ratio_half_up("cnt_queries", "cnt_users", 3).alias("avg_queries_per_user"),
        r["month"].alias("latest_complete_month"),
        r["cnt_total_queries"].alias("cnt_total_queries_latest"),
        r["cnt_assistant_queries"].alias("cnt_assistant_queries_latest"),
        r["cnt_vault_queries"].alias("cnt_vault_queries_latest"),
        r["cnt_workflow_queries"].alias("cnt_workflow_queries_latest"),
        r["sum_docs"].alias("cnt_docs_uploaded_latest"),
        r["n_active_users"].alias("cnt_active_users_latest_month"),
        r["n_users"].alias("cnt_total_users_latest_month"),
        ratio_half_up(r["cnt_total_queries"], r["n_active_users"], 3).alias("queries_per_active_user_latest_month"),
        *[r[c].alias(c) for c in FREQUENCY_COLUMNS],
        *[r[c].alias(c) for c in VOLUME_COLUMNS],
    )
    return firm_profile(stg_firms, as_of).join(combined, "firm_id", "left").select(
        "firm_id",
        "firm_size",
        "arr_in_thousands_usd",
        "created_date",
        "tenure_months",
        *LIFETIME_COLUMNS,
        "latest_complete_month",
        *SNAPSHOT_COLUMNS,
        *FREQUENCY_COLUMNS,
        *VOLUME_COLUMNS,
    )


def firm_event_type_mix(ue: DataFrame) -> DataFrame:
    """Each firm's lifetime share of assistant, vault, workflow and other queries."""
    return event_type_mix_from_lifetime(firm_lifetime_usage(ue))


def event_type_mix_from_lifetime(lifetime: DataFrame) -> DataFrame:
    """``firm_event_type_mix`` from lifetime usage per firm."""
    life = lifetime.where(F.col("firm_id").isNotNull())
    q = F.col("cnt_queries")

    def share(c: Column) -> Column:
        return F.try_divide(c.cast("double"), q)

    typed = F.col("cnt_assistant_queries") + F.col("cnt_vault_queries") + F.col("cnt_workflow_queries")
    return life.select(
        "firm_id",
        "cnt_queries",
        share(F.col("cnt_assistant_queries")).alias("share_assistant"),
        share(F.col("cnt_vault_queries")).alias("share_vault"),
        share(F.col("cnt_workflow_queries")).alias("share_workflow"),
        share(q - typed).alias("share_other"),
    )


def top_firms_latest_month(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` firms with the most queries in the latest complete month, ranked.

    Ties break on firm id as text. The ranking input is one row per firm, so
    the global sort is over a firm-sized table.
    """
    ranked = (
        summary.where(F.col("firm_id").isNotNull() & F.col("cnt_total_queries_latest").isNotNull())
        .select("firm_id", "cnt_total_queries_latest")
        .distinct()
        .orderBy(F.col("cnt_total_queries_latest").desc(), F.col("firm_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("cnt_total_queries_latest").desc(), F.col("firm_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "firm_id", "cnt_total_queries_latest")


def arr_per_active_user(summary: DataFrame) -> DataFrame:
    """Revenue (thousands of USD) per active user in the latest complete month."""
    return summary.select(
        "firm_id",
        "arr_in_thousands_usd",
        "cnt_active_users_latest_month",
        ratio_half_up("arr_in_thousands_usd", "cnt_active_users_latest_month", 3).alias("arr_per_active_user"),
    )


def firm_headcount_penetration(summary: DataFrame) -> DataFrame:
    """Share of headcount active in the latest complete month; not capped at 1."""
    return summary.select(
        "firm_id",
        "firm_size",
        "cnt_users",
        "cnt_active_users_latest_month",
        ratio_half_up("cnt_active_users_latest_month", "firm_size", 4).alias("penetration"),
    )
