"""Product-wide activity over time: daily and rolling active users, stickiness,
feedback coverage, late arrivals and restated months.

Plan shape. Distinct-user metrics start from the (user, date) pairs, a
partial aggregate of the event table. The 28-day rolling count never expands
each pair into 28 rows: per user, consecutive active dates closer than the
window are merged into covered intervals, each interval adds +1 at its start
and -1 after its end, and one running sum over the calendar dates (a
calendar-bounded table) gives the count for every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import month_start, ratio_half_up


def user_days(stg_events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) of dated events with a user."""
    return (
        stg_events.where(F.col("created").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", F.to_date("created").alias("activity_date"))
        .distinct()
    )


def daily_active_users(stg_events: DataFrame) -> DataFrame:
    """Per date with a dated event: distinct users and all rows as queries."""
    return (
        stg_events.where(F.col("created").isNotNull())
        .groupBy(F.to_date("created").alias("activity_date"))
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("queries"))
    )


def rolling_active_users(stg_events: DataFrame, window_days: int = 28) -> DataFrame:
    """Distinct users active in the ``window_days`` days ending on each active date."""
    pairs = user_days(stg_events)
    w = Window.partitionBy("user_id").orderBy("activity_date")
    starts = pairs.select(
        "user_id",
        "activity_date",
        F.when(
            F.lag("activity_date").over(w).isNull()
            | (F.datediff("activity_date", F.lag("activity_date").over(w)) >= window_days),
            F.lit(1),
        )
        .otherwise(F.lit(0))
        .alias("is_start"),
    )
    intervals = (
        starts.select("user_id", "activity_date", F.sum("is_start").over(w).alias("interval_id"))
        .groupBy("user_id", "interval_id")
        .agg(F.min("activity_date").alias("s"), F.max("activity_date").alias("e"))
    )
    deltas = intervals.select(F.explode(F.array(
        F.struct(F.col("s").alias("d"), F.lit(1).alias("delta")),
        F.struct(F.date_add("e", window_days).alias("d"), F.lit(-1).alias("delta")),
    )).alias("x")).groupBy(F.col("x.d").alias("d")).agg(F.sum("x.delta").alias("delta"))
    dates = pairs.select(F.col("activity_date").alias("d")).distinct().withColumn("active", F.lit(True))
    timeline = deltas.join(dates, "d", "full").select("d", F.coalesce("delta", F.lit(0)).alias("delta"), F.coalesce("active", F.lit(False)).alias("active"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.select("d", "active", F.sum("delta").over(running).alias("n"))
        .where("active")
        .select(F.col("d").alias("activity_date"), F.col("n").cast("long").alias(f"active_users_{window_days}d"))
    )


def dau_mau_stickiness(stg_events: DataFrame) -> DataFrame:
    """Per month: monthly actives, mean daily actives over active dates, and their ratio."""
    pairs = user_days(stg_events)
    daily = pairs.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    avg_dau = daily.groupBy(month_start("activity_date").alias("month")).agg(F.avg("dau").alias("avg_dau"))
    mau = (
        pairs.select("user_id", month_start("activity_date").alias("month"))
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("mau"))
    )
    return mau.join(avg_dau, "month").select("month", "mau", "avg_dau", (F.col("avg_dau") / F.col("mau")).alias("stickiness"))


def feedback_by_event_type_month(stg_events: DataFrame) -> DataFrame:
    """Per event type and month: queries, rated queries and mean score."""
    return (
        stg_events.where(F.col("created").isNotNull())
        .groupBy("event_type", month_start("created").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.count("feedback_score").alias("n_rated"),
            F.avg("feedback_score").alias("avg_feedback_score"),
        )
    )


def late_arriving_events(events: DataFrame) -> DataFrame:
    """Per event month: rows, rows landed after the month closed, worst delay, late share.

    Reads raw events (it needs ``loaded_at``). Whole days of delay are
    truncated toward zero.
    """
    month = month_start("created")
    delay_days = F.timestamp_diff("DAY", F.col("created"), F.col("loaded_at"))
    late = F.col("loaded_at") >= F.add_months(month, 1).cast("timestamp_ntz")
    return (
        events.where(F.col("created").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(late).alias("n_late"),
            F.max(delay_days).cast("long").alias("max_delay_days"),
        )
        .withColumn("share_late", ratio_half_up("n_late", "n_events", 4))
    )


def restated_months(events: DataFrame, cut: dt.datetime) -> DataFrame:
    """Months before the cut's month that received rows at or after the cut instant.

    ``cut`` is a zone-less instant, compared with ``loaded_at`` as written.
    """
    month = month_start("created")
    cut_at = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    after = F.col("loaded_at") >= cut_at
    return (
        events.where(F.col("created").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count_if(~after).alias("rows_before_cut"),
            F.count_if(after).alias("rows_after_cut"),
            F.count_distinct(F.when(after, F.col("user_id"))).alias("n_users_affected"),
        )
        .where((F.col("rows_after_cut") > 0) & (F.col("month") < month_start(cut_at)))
    )


def approx_distinct_users_by_firm_month(stg_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per firm named on the event and month.

    Uses an HLL sketch (``hll_sketch_agg``): each task keeps one small
    sketch per (firm, month) and only sketches are shuffled, so the cost does
    not grow with the size of the largest firm. With ``lg_config_k = 14`` the
    relative standard error is about 0.8%; small groups stay in the sketch's
    exact list mode.
    """
    return (
        stg_events.where(F.col("created").isNotNull() & F.col("firm_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("firm_id", month_start("created").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users"))
    )
