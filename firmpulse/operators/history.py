"""Where each user was at any time, and usage credited to that firm.

The engagement panel gives a mover's whole history to the latest firm. Here
seats and events are merged into dated spells instead, and every event goes to
the firm its user was in when it happened.

Plan shape. Events are first reduced to the instants at which a user's firm
changes within a day, which deals a heavy user over their days. What is left,
usually one row per active day, is put in order per user together with the
seats. Events then look up their firm in their user's short list of spells;
only that list, one row per user, is joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpulse.functions import month_start
from firmpulse.operators.engagement import EVENT_TYPES, distinct_users, typed_count_column


def _changes(statements: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``statements`` at which the firm differs from the one before, per ``keys`` in time order.

    At equal instants only the greatest firm id as text counts.
    """
    order = Window.partitionBy(*keys).orderBy("at", F.desc("firm_id"))
    first = statements.withColumn("before", F.lag("at").over(order)).where(F.col("before").isNull() | (F.col("before") < F.col("at")))
    last_firm = F.lag("firm_id").over(Window.partitionBy(*keys).orderBy("at"))
    return first.withColumn("before", last_firm).where(F.col("before").isNull() | (F.col("before") != F.col("firm_id"))).drop("before")


def user_firm_membership_history(stg_users: DataFrame, stg_events: DataFrame, stg_roster: DataFrame) -> DataFrame:
    """Dated spells of every known user: ``user_id, firm_id, valid_from, valid_to``.

    Seats state a user's firm from the day they are granted. Before the first
    seat, and for users without one, the firms named by events do. Each
    unbroken run of statements for one firm is a spell that lasts until the next
    one begins; the last is open. Spells of a user neither overlap nor leave gaps.
    """
    named = stg_events.where(F.col("user_id").isNotNull() & F.col("firm_id").isNotNull() & F.col("created").isNotNull())
    named = named.select("user_id", "firm_id", F.col("created").alias("at"), F.to_date("created").alias("day"))
    by_event = _changes(named, "user_id", "day").select("user_id", "firm_id", "at", F.lit(False).alias("seat"))
    seats = stg_roster.where(F.col("user_id").isNotNull() & F.col("firm_id").isNotNull() & F.col("assigned_at").isNotNull())
    seats = seats.select("user_id", "firm_id", F.col("assigned_at").alias("at"), F.lit(True).alias("seat")).distinct()
    first_seat = F.min(F.when(F.col("seat"), F.col("at"))).over(Window.partitionBy("user_id"))
    statements = by_event.unionByName(seats).join(distinct_users(stg_users), "user_id", "left_semi").withColumn("first_seat", first_seat)
    statements = statements.where(F.col("seat") | F.col("first_seat").isNull() | (F.col("at") < F.col("first_seat")))
    following = F.lead("at").over(Window.partitionBy("user_id").orderBy("at"))
    return _changes(statements, "user_id").select("user_id", "firm_id", F.col("at").alias("valid_from"), following.alias("valid_to"))


def events_with_firm_at_the_time(stg_events: DataFrame, history: DataFrame) -> DataFrame:
    """Every dated event with the firm its user was in then as ``firm_id``; NULL where no spell covers it."""
    spells = history.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "firm_id"))).alias("spells"))
    dated = stg_events.where(F.col("created").isNotNull()).drop("firm_id")
    begun = F.filter("spells", lambda s: s["valid_from"] <= F.col("created"))
    # Events without a user would all meet in one task of the join; they have no firm anyway.
    named = dated.where(F.col("user_id").isNotNull()).join(spells, "user_id", "left")
    named = named.withColumn("firm_id", F.try_element_at(begun, F.lit(-1))["firm_id"]).drop("spells")
    return named.unionByName(dated.where(F.col("user_id").isNull()).withColumn("firm_id", F.lit(None).cast("string")))


def usage_by_firm_at_event_time(stg_events: DataFrame, history: DataFrame) -> DataFrame:
    """Per firm and month: active users, queries, documents and typed counts, each event in its user's firm at the time.

    Events that no spell covers are in rows of firm NULL, so none is lost or
    counted twice; ``check_credited`` proves it.
    """
    typed = [typed_count_column(t) for t in EVENT_TYPES]
    per_user = (
        events_with_firm_at_the_time(stg_events, history)
        .groupBy("firm_id", month_start("created").alias("month"), "user_id")
        .agg(
            F.count(F.lit(1)).alias("cnt_total_queries"),
            F.sum(F.coalesce("num_docs", F.lit(0)).cast("long")).alias("sum_docs"),
            *[F.count_if(F.col("event_type") == t).alias(c) for t, c in zip(EVENT_TYPES, typed)],
        )
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("cnt_total_queries", "sum_docs", *typed)]
    return per_user.groupBy("firm_id", "month").agg(F.count("user_id").alias("n_active_users"), *sums)


def check_credited(usage: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Months in which ``usage`` counts more or fewer queries than there are events; empty if all is right."""
    counted = usage.groupBy("month").agg(F.sum("cnt_total_queries").alias("credited"))
    events = stg_events.where(F.col("created").isNotNull()).groupBy(month_start("created").alias("month")).agg(F.count(F.lit(1)).alias("events"))
    return counted.join(events, "month", "full").where(~F.col("credited").eqNullSafe(F.col("events")))
