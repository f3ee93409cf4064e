"""Engagement segments: tier transitions, data-driven tier bounds and
engagement by job title.

Plan shape. Exact quartiles use Spark's ``percentile`` aggregate, whose
buffer is a map from value to frequency: it combines map-side and its size
is the number of distinct values (active days are at most 31, query counts a
few thousand), not the number of rows. The approximate variant uses
``percentile_approx`` with a fixed sketch size. Title analyses join the panel
to the user-sized (user, title) table on ``user_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
# Metric names of the tier scales and the panel column each reads.
TIER_METRICS = (("active_days", "cnt_active_days_in_month"), ("queries", "cnt_total_queries"))


def tier_transition_matrix(ue: DataFrame) -> DataFrame:
    """Counts of frequency-level moves between consecutive observed months per user."""
    w = Window.partitionBy("user_id").orderBy("month")
    return (
        ue.select(
            F.col("monthly_usage_days_level").alias("from_level"),
            F.lead("monthly_usage_days_level").over(w).alias("to_level"),
        )
        .where(F.col("to_level").isNotNull())
        .groupBy("from_level", "to_level")
        .agg(F.count(F.lit(1)).alias("n_transitions"))
    )


def tier_transition_matrix_from_active(active: DataFrame, n_users: Column, month_list: Column) -> DataFrame:
    """``tier_transition_matrix`` from the panel's active rows, the user count and the months.

    Each active month of a user gives the move into the next observed month
    (to that month's level, or ``inactive`` when it has no row) and, when the
    previous observed month was idle, the move out of ``inactive``. Every
    other consecutive pair is inactive to inactive: users times (months - 1)
    minus the moves counted. Only active rows are read and windowed per user.
    """
    n_months = F.size(month_list)
    w = Window.partitionBy("user_id").orderBy("pos")
    rows = active.select(
        "user_id",
        F.array_position(month_list, F.col("month")).alias("pos"),
        F.col("monthly_usage_days_level").alias("level"),
    )
    linked = rows.select(
        "pos",
        "level",
        n_months.alias("n_months"),
        F.lag("pos").over(w).alias("prev_pos"),
        F.lead("pos").over(w).alias("next_pos"),
        F.lead("level").over(w).alias("next_level"),
    )
    out_of = linked.where(F.col("pos") < F.col("n_months")).select(
        F.col("level").alias("from_level"),
        F.when(F.col("next_pos") == F.col("pos") + 1, F.col("next_level")).otherwise(F.lit("inactive")).alias("to_level"),
    )
    into = linked.where((F.col("pos") > 1) & (F.col("prev_pos").isNull() | (F.col("prev_pos") < F.col("pos") - 1))).select(
        F.lit("inactive").alias("from_level"), F.col("level").alias("to_level")
    )
    counted = out_of.unionByName(into).groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("n_transitions"))
    idle = counted.agg(F.coalesce(F.sum("n_transitions"), F.lit(0)).alias("moves")).select(
        F.lit("inactive").alias("from_level"),
        F.lit("inactive").alias("to_level"),
        (n_users * F.greatest(n_months - 1, F.lit(0)) - F.col("moves")).cast("long").alias("n_transitions"),
    )
    return counted.unionByName(idle).where(F.col("n_transitions") > 0)


def _quartile_rows(df: DataFrame, group_cols: Sequence[str], approx: bool, accuracy: int) -> DataFrame:
    """Per group and metric: ``n_user_months, p25, p50, p75`` over active user-months."""
    active = df.where(F.col("cnt_total_queries") > 0)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_user_months")]
    for metric, col in TIER_METRICS:
        v = F.col(col)
        q = F.percentile_approx(v, list(QUARTILES), accuracy) if approx else F.percentile(v.cast("double"), list(QUARTILES))
        aggs.append(q.alias(metric))
    wide = active.groupBy(*group_cols).agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("q")) for metric, _ in TIER_METRICS]
    )
    return wide.select(*group_cols, "n_user_months", F.explode(rows).alias("r")).select(
        *group_cols,
        F.col("r.metric").alias("metric"),
        "n_user_months",
        *[F.col("r.q").getItem(i).cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def percentile_tier_bounds(ue: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) of active days and queries over active user-months."""
    return _quartile_rows(ue, [], approx=False, accuracy=0)


def approx_percentile_tier_bounds(ue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles: observed values within about ``1/accuracy`` of the target rank."""
    return _quartile_rows(ue, [], approx=True, accuracy=accuracy)


def user_titles(stg_users: DataFrame) -> DataFrame:
    """Distinct (user_id, title) of staged users; a NULL title is its own group."""
    return stg_users.where(F.col("user_id").isNotNull()).select("user_id", "title").distinct()


def tier_bounds_by_title(ue: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Quartiles per job title; a user with two titles counts under both."""
    active = ue.where(F.col("cnt_total_queries") > 0).join(user_titles(stg_users), "user_id")
    return _quartile_rows(active, ["title"], approx=False, accuracy=0)


def tier_bounds_by_seat_role(ue: DataFrame, stg_roster: DataFrame) -> DataFrame:
    """Quartiles per role of the seat that decides a user's firm; a NULL role is a group of its own."""
    from firmpulse.operators.seats import seat_roles

    active = ue.where(F.col("cnt_total_queries") > 0).join(seat_roles(stg_roster), "user_id")
    return _quartile_rows(active, ["seat_role"], approx=False, accuracy=0)


# Firm headcount segments: lower bounds of each segment, smallest first.
FIRM_SIZE_SEGMENTS = ((1, "1-49"), (50, "50-199"), (200, "200-999"), (1000, "1000+"))


def firm_size_segment(size: Column) -> Column:
    """Headcount segment label; ``unknown`` for NULL or non-positive sizes."""
    expr = F.when(size.isNull() | (size < FIRM_SIZE_SEGMENTS[0][0]), F.lit("unknown"))
    for (_, label), (upper, _) in zip(FIRM_SIZE_SEGMENTS, FIRM_SIZE_SEGMENTS[1:]):
        expr = expr.when(size < upper, F.lit(label))
    return expr.otherwise(F.lit(FIRM_SIZE_SEGMENTS[-1][1]))


def tier_bounds_by_firm_size(ue: DataFrame, stg_firms: DataFrame) -> DataFrame:
    """Quartiles per firm-size segment of the user's firm.

    A firm id listed more than once takes its largest stated headcount; users
    without a firm, or whose firm is missing from firms, form ``unknown``.
    """
    sizes = stg_firms.where(F.col("firm_id").isNotNull()).groupBy("firm_id").agg(F.max("firm_size").alias("firm_size"))
    active = ue.where(F.col("cnt_total_queries") > 0).join(sizes, "firm_id", "left")
    seg = active.withColumn("firm_size_segment", firm_size_segment(F.col("firm_size")))
    return _quartile_rows(seg, ["firm_size_segment"], approx=False, accuracy=0)


def _level(value: Column, p25: Column, p50: Column, p75: Column) -> Column:
    return (
        F.when(value == 0, F.lit("idle"))
        .when(value <= p25, F.lit("q1"))
        .when(value <= p50, F.lit("q2"))
        .when(value <= p75, F.lit("q3"))
        .otherwise(F.lit("q4"))
    )


def percentile_tier_levels(ue: DataFrame) -> DataFrame:
    """Re-level every user-month at data-driven quartiles instead of the fixed bounds.

    The six cut points are one small aggregate, evaluated once as a scalar
    subquery: it is projected as a single column first, so Spark keeps one
    subquery instead of copying it into each comparison.
    """
    active = ue.where(F.col("cnt_total_queries") > 0)
    cuts = active.select(
        F.struct(
            F.percentile(F.col("cnt_active_days_in_month").cast("double"), list(QUARTILES)).alias("days"),
            F.percentile(F.col("cnt_total_queries").cast("double"), list(QUARTILES)).alias("queries"),
        )
    ).scalar()
    with_cuts = ue.select("user_id", "month", "cnt_active_days_in_month", "cnt_total_queries", cuts.alias("cuts"))
    d, q = F.col("cuts.days"), F.col("cuts.queries")
    return with_cuts.select(
        "user_id",
        "month",
        _level(F.col("cnt_active_days_in_month"), d[0], d[1], d[2]).alias("days_level"),
        _level(F.col("cnt_total_queries"), q[0], q[1], q[2]).alias("volume_level"),
    )


def group_engagement_from_active(
    active: DataFrame, groups: DataFrame, key: str, month_list: Column, min_days: int = 13, min_queries: int = 40
) -> DataFrame:
    """Per group and observed month: users, active users, queries and power users.

    ``groups`` maps ``user_id`` to a group ``key`` (a user may sit in several
    groups); ``active`` holds the panel's active rows. Every group member has
    a panel row in every observed month, so ``n_users`` is the group's
    member count, spread over the month list; the other counts come from the
    active rows alone, so no users-by-months grid is built.
    """
    power = (F.col("cnt_active_days_in_month") >= min_days) & (F.col("cnt_total_queries") >= min_queries)
    stats = (
        active.join(groups, "user_id")
        .groupBy(F.col(key).alias("__key"), F.col("month").alias("__month"))
        .agg(
            F.count(F.lit(1)).alias("n_active_users"),
            F.sum("cnt_total_queries").alias("cnt_total_queries"),
            F.count_if(power).alias("n_power_users"),
        )
    )
    grid = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n_users")).select(key, "n_users", F.explode(month_list).alias("month"))
    cond = grid[key].eqNullSafe(stats["__key"]) & (grid["month"] == stats["__month"])
    zero = F.lit(0).cast("long")
    return grid.join(stats, cond, "left").select(
        key,
        "month",
        "n_users",
        F.coalesce("n_active_users", zero).alias("n_active_users"),
        F.coalesce("cnt_total_queries", zero).alias("cnt_total_queries"),
        F.coalesce("n_power_users", zero).alias("n_power_users"),
    )


def engagement_by_title(ue: DataFrame, stg_users: DataFrame, min_days: int = 13, min_queries: int = 40) -> DataFrame:
    """Per title and month: users, active users, queries and power users."""
    power = (F.col("cnt_active_days_in_month") >= min_days) & (F.col("cnt_total_queries") >= min_queries)
    return (
        ue.join(user_titles(stg_users), "user_id")
        .groupBy("title", "month")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.count_if(F.col("cnt_total_queries") > 0).alias("n_active_users"),
            F.sum("cnt_total_queries").alias("cnt_total_queries"),
            F.count_if(power).alias("n_power_users"),
        )
    )
