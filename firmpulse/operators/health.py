"""Health of firms: a monthly score for account reviews, and days of unusual use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import ratio_half_up

RECENT_WEIGHTS = (3, 2, 1)  # this month, the one before and the one before that


def churn_scores(usage: DataFrame) -> DataFrame:
    """``firm_id, month, churn_score``: chance that no user of the firm is active next month.

    The users expected next month are the weighted mean of the last three
    months' active users; if each comes back on their own, none does with
    ``exp(-expected)``. Only the past counts, so a month's score never changes
    later. Months without a row here have no recent use: their score is 1.
    """
    weights = F.array(*[F.struct(F.lit(k).alias("later"), F.lit(w).alias("weight")) for k, w in enumerate(RECENT_WEIGHTS)])
    spread = usage.where("n_active_users > 0").select("firm_id", "month", "n_active_users", F.explode(weights).alias("w"))
    expected = F.sum(F.col("n_active_users") * F.col("w.weight")) / sum(RECENT_WEIGHTS)
    return spread.groupBy("firm_id", F.add_months("month", F.col("w.later")).alias("month")).agg(F.exp(-expected).alias("churn_score"))


def firm_health_score(monthly_arr: DataFrame, usage: DataFrame, utilization: DataFrame, stg_firms: DataFrame) -> DataFrame:
    """Every paying firm and month: headcount penetration, seat utilisation, churn risk and their mean, weighted by ARR.

    Parts that are unknown (no headcount, no seats) stay out of the mean.
    Penetration may exceed 1, where more people than the headcount use the
    product, but counts as 1 in the mean.
    """
    sizes = stg_firms.groupBy("firm_id").agg(F.max("firm_size").alias("firm_size"))
    joined = (
        monthly_arr.select("firm_id", "month", "arr_in_thousands")
        .join(usage.select("firm_id", "month", "n_active_users"), ["firm_id", "month"], "left")
        .join(utilization.select("firm_id", "month", "utilization"), ["firm_id", "month"], "left")
        .join(churn_scores(usage), ["firm_id", "month"], "left")
        .join(sizes, "firm_id", "left")
    )
    active = F.coalesce("n_active_users", F.lit(0))
    scored = joined.select(
        *("firm_id", "month", "arr_in_thousands"),
        F.when(F.col("firm_size") > 0, ratio_half_up(active, "firm_size", 4)).alias("penetration"),
        "utilization",
        F.coalesce("churn_score", F.lit(1.0)).alias("churn_score"),
    )
    parts = F.filter(F.array(F.least("penetration", F.when(F.col("penetration").isNotNull(), F.lit(1.0))), "utilization", 1 - F.col("churn_score")), F.isnotnull)
    mean = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) / F.size(parts)
    return scored.withColumn("health_score", mean).withColumn("arr_weighted_health", F.col("arr_in_thousands") * F.col("health_score"))


def firm_usage_anomalies(stg_events: DataFrame, first_day: dt.date, last_day: dt.date, weeks: int = 8, least_score: float = 4.0) -> DataFrame:
    """Days on which unusually many or few of a firm's users were active.

    A day is held against the firm's last ``weeks`` same weekdays: their median,
    and a spread that neither one odd week nor a very steady firm can distort.
    Firms are judged once they have that many; later events change no earlier day.
    """
    day = F.to_date("created")
    counted = stg_events.where(F.col("firm_id").isNotNull() & F.col("user_id").isNotNull() & day.between(F.lit(first_day), F.lit(last_day)))
    daily = counted.select("firm_id", day.alias("date"), "user_id").distinct().groupBy("firm_id", "date").agg(F.count(F.lit(1)).alias("active_users"))
    # Each firm's own days in one map, so that idle days cost no join.
    firms = daily.groupBy("firm_id").agg(F.min("date").alias("first"), F.map_from_entries(F.collect_list(F.struct("date", "active_users"))).alias("by_day"))
    days = firms.select("firm_id", "by_day", F.explode(F.sequence(F.col("first"), F.lit(last_day))).alias("date"))
    days = days.select("firm_id", "date", F.coalesce(F.try_element_at("by_day", F.col("date")), F.lit(0)).alias("active_users"))
    earlier = Window.partitionBy("firm_id", F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)

    def median(values) -> F.Column:
        ordered = F.sort_array(values)
        return (F.try_element_at(ordered, F.lit((weeks + 1) // 2)) + F.try_element_at(ordered, F.lit(weeks // 2 + 1))) / 2

    judged = days.withColumn("baseline", F.collect_list("active_users").over(earlier)).where(F.size("baseline") == weeks)
    judged = judged.withColumn("expected_users", median(F.col("baseline")))
    off = median(F.transform("baseline", lambda n: F.abs(n - F.col("expected_users"))))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected_users"), 1.5 * off)
    scored = judged.select("firm_id", "date", "active_users", "expected_users", ((F.col("active_users") - F.col("expected_users")) / spread).alias("score"))
    return scored.where(F.abs("score") >= least_score)
