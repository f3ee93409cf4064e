"""Which query types users take up first, in what order, and which of them marks users who stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpulse.functions import ratio_half_up
from firmpulse.operators.engagement import EVENT_TYPES, activity_state, of_known_users
from firmpulse.sources.tables import work_root


def core_action_retention(stg_users: DataFrame, stg_events: DataFrame, month_list: Column, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Later activity of users who did and did not use a query type in their first active month.

    ``months_later`` counts observed months, so months without events are
    skipped. Every user counts once under each type. Only active user-months are
    read: users who fell silent are known from the number that started.
    """
    state = of_known_users(activity_state(stg_events, event_types), stg_users)
    used = [F.col(f"n_type_{t.lower()}") > 0 for t in event_types]
    per_user = state.groupBy("user_id").agg(F.min(F.struct("month", F.array(*used).alias("used"))).alias("first"), F.collect_list("month").alias("active"))
    place = F.array_position("months", F.col("first.month"))
    users = per_user.withColumn("months", month_list).select(F.col("first.used").alias("used"), place.alias("place"), F.size("months").alias("last"), "months", "active")
    started = users.groupBy("used", "place", "last").agg(F.count(F.lit(1)).alias("n_users"))
    followed = started.where(F.col("place") < F.col("last")).select("used", F.explode(F.sequence(F.lit(1).cast("long"), F.col("last") - F.col("place"))).alias("months_later"), "n_users")
    seen = users.select("used", "place", "months", F.explode("active").alias("month"))
    seen = seen.select("used", (F.array_position("months", F.col("month")) - F.col("place")).alias("months_later")).where("months_later > 0")
    seen = seen.groupBy("used", "months_later").agg(F.count(F.lit(1)).alias("active_users"))
    cells = followed.withColumn("active_users", F.lit(0).cast("long")).unionByName(seen.withColumn("n_users", F.lit(0).cast("long")))
    by_type = F.explode(F.arrays_zip(F.array(*map(F.lit, event_types)).alias("event_type"), F.col("used").alias("used"))).alias("cell")
    cells = cells.select(by_type, "months_later", "n_users", "active_users")
    return (
        cells.groupBy(F.col("cell.event_type").alias("event_type"), F.col("cell.used").alias("used_in_first_month"), "months_later")
        .agg(F.sum("n_users").alias("n_users"), F.sum("active_users").alias("active_users"))
        .withColumn("retention_rate", ratio_half_up("active_users", "n_users", 4))
    )


def query_type_adoption_paths(stg_users: DataFrame, stg_events: DataFrame, least_percent: int = 5) -> DataFrame:
    """Orders of query types that at least ``least_percent`` % of the users followed.

    A user adopts a type with the first event of it and follows a path by
    adopting its types in that order, each strictly later than the one before;
    types adopted in between don't matter. The paths are frequent sequences of
    the users' adoptions, types first used at the same instant being one step.
    """
    work_root(stg_events.sparkSession)
    first = stg_events.where(F.col("created").isNotNull() & F.col("event_type").isNotNull() & F.col("user_id").isNotNull())
    first = of_known_users(first.groupBy("user_id", "event_type").agg(F.min("created").alias("at")), stg_users)
    steps = first.groupBy("user_id", "at").agg(F.sort_array(F.collect_list("event_type")).alias("types"))
    sequences = steps.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("at", "types"))).alias("steps")).select(F.col("steps.types").alias("sequence")).checkpoint()
    n_users, longest = sequences.agg(F.count(F.lit(1)), F.coalesce(F.max(F.aggregate("sequence", F.lit(0), lambda n, s: n + F.size(s))), F.lit(1))).first()
    # Just below the limit, so that rounding loses no path; the exact limit follows.
    miner = PrefixSpan(minSupport=least_percent / 100 * (1 - 1e-9), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).where(~F.exists("sequence", lambda s: F.size(s) != 1))
    found = found.where(F.col("freq") * 100 >= n_users * least_percent).select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_users"))
    return found.select("path", F.size("path").alias("n_types"), "n_users", ratio_half_up("n_users", F.lit(n_users), 4).alias("support"))
