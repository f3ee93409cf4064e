"""User engagement: firm membership, the user-by-month panel, tiers and power users.

Plan shape. Events are aggregated once to the (user, month) grain with
mergeable aggregates whose buffers are all fixed-width (counts, sums, min,
max and ``bit_or`` of a day mask), so Spark runs a hash aggregate that
combines map-side before the single shuffle of the event table, and a heavy
user or firm never lands whole in one task. Membership is a second hash
aggregate to the (user, firm) grain over three event columns; the tie-break
between firms runs on that user-sized result. The per-user step gathers a
user's active months (at most one entry per observed month) into one row,
which lines up with the distinct users and their firm on ``user_id``; the
dense panel is then produced by exploding the observed months locally, so
the users-by-months grid is never shuffled. The observed months come from a
scalar subquery on the event time column alone: their number is bounded by
the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpulse.functions import (
    DAYS_BOUNDS,
    DAYS_LEVELS,
    VOLUME_BOUNDS,
    VOLUME_LEVELS,
    day_bit,
    month_start,
    ratio_half_up,
    tier,
)

# The product's three core event types, as upper-cased in staging.
EVENT_TYPES = ("ASSISTANT", "VAULT", "WORKFLOW")

PANEL_COLUMNS = (
    "user_id",
    "firm_id",
    "month",
    "cnt_total_queries",
    "cnt_active_days_in_month",
    "sum_docs",
    "cnt_assistant_queries",
    "cnt_vault_queries",
    "cnt_workflow_queries",
    "queries_per_active_day",
    "monthly_usage_days_level",
    "monthly_query_volume_level",
    "first_active_date_in_month",
    "last_active_date_in_month",
    "avg_feedback_score",
)


def typed_count_column(event_type: str) -> str:
    """Output column counting one event type, e.g. ``cnt_vault_queries``."""
    return f"cnt_{event_type.lower()}_queries"


def _typed_state_column(event_type: str) -> str:
    return f"n_type_{event_type.lower()}"


# ---------------------------------------------------------------------------
# Membership
# ---------------------------------------------------------------------------


def latest_firm_struct(created: Column, firm_id: Column) -> Column:
    """A (created, firm_id) struct whose maximum is the user's latest firm.

    Structs compare field by field, so the latest instant wins and a tie at
    that instant goes to the greatest firm id compared as text. Rows without
    a firm give NULL, which ``max`` skips.
    """
    return F.when(created.isNotNull() & firm_id.isNotNull(), F.struct(created.alias("at"), firm_id.alias("firm_id")))


def distinct_users(stg_users: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids of staged users."""
    return stg_users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def of_known_users(rows: DataFrame, stg_users: DataFrame) -> DataFrame:
    """The rows whose ``user_id`` is in users.

    An inner join with the distinct ids, not a semi join: Spark moves a semi
    join below an aggregate, and then shuffles and sorts all events instead of
    the few aggregated rows.
    """
    return rows.join(distinct_users(stg_users), "user_id")


def user_firm_last_seen(stg_events: DataFrame) -> DataFrame:
    """Per (user_id, firm_id) named by dated events: the latest event time ``last_at``.

    A hash aggregate with map-side combining: the result has about one row
    per user (a few for movers), whatever the number of events, and it merges
    by ``max`` across batches.
    """
    return (
        stg_events.where(F.col("user_id").isNotNull() & F.col("firm_id").isNotNull() & F.col("created").isNotNull())
        .groupBy("user_id", "firm_id")
        .agg(F.max("created").alias("last_at"))
    )


def firms_from_last_seen(last_seen: DataFrame) -> DataFrame:
    """Per user, the firm with the latest ``last_at``; ties to the greatest firm id as text."""
    return (
        last_seen.groupBy("user_id")
        .agg(F.max(latest_firm_struct(F.col("last_at"), F.col("firm_id"))).alias("latest"))
        .where(F.col("latest").isNotNull())
        .select("user_id", F.col("latest.firm_id").alias("firm_id"))
    )


def event_firms(stg_events: DataFrame) -> DataFrame:
    """Per user id seen in events: the firm of its latest dated event with a firm."""
    return firms_from_last_seen(user_firm_last_seen(stg_events))


def roster_firms(stg_roster: DataFrame) -> DataFrame:
    """Per user id in the roster: the firm of the latest granted seat.

    Removed seats count too; a tie at the latest grant goes to the greatest
    firm id as text.
    """
    return (
        stg_roster.groupBy("user_id")
        .agg(F.max(latest_firm_struct(F.col("assigned_at"), F.col("firm_id"))).alias("latest"))
        .where(F.col("user_id").isNotNull() & F.col("latest").isNotNull())
        .select("user_id", F.col("latest.firm_id").alias("firm_id"))
    )


def user_firm_membership(stg_users: DataFrame, stg_events: DataFrame, stg_roster: DataFrame | None = None) -> DataFrame:
    """Exactly one firm per distinct user: ``user_id, firm_id``.

    Users carry no firm, so it is inferred from the user's latest event; with
    a roster, from the user's latest seat instead. Users without either get
    NULL; ids unknown to users give no row.
    """
    firms = roster_firms(stg_roster) if stg_roster is not None else event_firms(stg_events)
    return distinct_users(stg_users).join(firms, "user_id", "left")


# ---------------------------------------------------------------------------
# Time axis and per-event view
# ---------------------------------------------------------------------------


def observed_months(stg_events: DataFrame) -> DataFrame:
    """Distinct months with at least one dated event, whoever the user: ``month``."""
    return stg_events.where(F.col("created").isNotNull()).select(month_start("created").alias("month")).distinct()


def observed_month_list(stg_events: DataFrame) -> Column:
    """The observed months as one sorted array, evaluated once as a scalar subquery."""
    return observed_months(stg_events).select(F.sort_array(F.collect_list("month"))).scalar()


def user_month_spine(stg_users: DataFrame, stg_events: DataFrame, stg_roster: DataFrame | None = None) -> DataFrame:
    """Every distinct user crossed with every observed month: ``user_id, firm_id, month``."""
    members = user_firm_membership(stg_users, stg_events, stg_roster)
    return members.select("user_id", "firm_id", F.explode(observed_month_list(stg_events)).alias("month"))


def events_with_firm(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every event with its month, day and the firm of its user (not the event's firm)."""
    members = user_firm_membership(stg_users, stg_events)
    events = stg_events.drop("firm_id")
    # Events without a user would all meet in one task of the join; they have no firm anyway.
    named = events.where(F.col("user_id").isNotNull()).join(members, "user_id", "left")
    nameless = events.where(F.col("user_id").isNull()).withColumn("firm_id", F.lit(None).cast("string"))
    return named.unionByName(nameless).select(
        "user_id",
        "firm_id",
        month_start("created").alias("month"),
        F.to_date("created").alias("created_date"),
        "event_type",
        "num_docs",
        "feedback_score",
    )


# ---------------------------------------------------------------------------
# (user, month) state: one mergeable aggregate over the event table
# ---------------------------------------------------------------------------


def activity_state(stg_events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Per (user_id, month) with a dated event: mergeable partial aggregates.

    Columns: ``user_id, month, n_queries, day_mask, first_date, last_date,
    docs, fb_sum, fb_n, n_type_<type>...``. Every buffer is a fixed-width
    number or date, so Spark runs it as a hash aggregate, and every aggregate
    can be merged again with ``merge_activity_state``, which incremental and
    streaming jobs rely on. NULL user ids form their own group.
    """
    day = F.to_date("created")
    return (
        stg_events.where(F.col("created").isNotNull())
        .groupBy("user_id", month_start("created").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.bit_or(day_bit(day)).alias("day_mask"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum(F.coalesce(F.col("num_docs"), F.lit(0)).cast("long")).alias("docs"),
            F.sum(F.col("feedback_score").cast("long")).alias("fb_sum"),
            F.count("feedback_score").alias("fb_n"),
            *[F.count_if(F.col("event_type") == F.lit(t)).alias(_typed_state_column(t)) for t in event_types],
        )
    )


def merge_activity_state(state: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Merge partial states that share (user_id, month) into one row each."""
    return state.groupBy("user_id", "month").agg(
        F.sum("n_queries").alias("n_queries"),
        F.bit_or("day_mask").alias("day_mask"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("docs").alias("docs"),
        F.sum("fb_sum").alias("fb_sum"),
        F.sum("fb_n").alias("fb_n"),
        *[F.sum(_typed_state_column(t)).alias(_typed_state_column(t)) for t in event_types],
    )


def _metrics(state_cols, event_types: Sequence[str], zero_fill: bool) -> list[Column]:
    """Engagement metrics from state fields; ``state_cols(name)`` gives each field."""

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0).cast("long")) if zero_fill else c

    queries = z(state_cols("n_queries").cast("long"))
    days = z(F.bit_count(state_cols("day_mask")).cast("long"))
    return [
        queries.alias("cnt_total_queries"),
        days.alias("cnt_active_days_in_month"),
        z(state_cols("docs").cast("long")).alias("sum_docs"),
        *[z(state_cols(_typed_state_column(t)).cast("long")).alias(typed_count_column(t)) for t in event_types],
        state_cols("first_date").alias("first_active_date_in_month"),
        state_cols("last_date").alias("last_active_date_in_month"),
        F.try_divide(state_cols("fb_sum").cast("double"), state_cols("fb_n")).alias("avg_feedback_score"),
    ]


def monthly_user_activity(stg_users: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per user and month with activity: counts, days, first/last date, feedback, documents.

    Includes user ids unknown to users (firm NULL) and one group for NULL ids.
    """
    state = activity_state(stg_events)
    members = user_firm_membership(stg_users, stg_events)
    return state.join(members, "user_id", "left").select(
        "user_id",
        "firm_id",
        "month",
        F.col("n_queries").cast("long").alias("cnt_total_queries"),
        F.bit_count("day_mask").cast("long").alias("cnt_active_days_in_month"),
        F.col("first_date").alias("first_active_date_in_month"),
        F.col("last_date").alias("last_active_date_in_month"),
        F.try_divide(F.col("fb_sum").cast("double"), F.col("fb_n")).alias("avg_feedback_score"),
        F.col("docs").cast("long").alias("sum_docs"),
    )


def monthly_event_type_counts(stg_users: DataFrame, stg_events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Per user and month with activity: one count column per event type."""
    state = activity_state(stg_events, event_types)
    members = user_firm_membership(stg_users, stg_events)
    return state.join(members, "user_id", "left").select(
        "user_id",
        "firm_id",
        "month",
        *[F.col(_typed_state_column(t)).cast("long").alias(typed_count_column(t)) for t in event_types],
    )


# ---------------------------------------------------------------------------
# The dense panel
# ---------------------------------------------------------------------------

_STATE_FIELDS = ("n_queries", "day_mask", "first_date", "last_date", "docs", "fb_sum", "fb_n")


def panel_from_state(
    stg_users: DataFrame,
    state: DataFrame,
    month_list: Column,
    user_firms: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    days_bounds: Sequence[int] = DAYS_BOUNDS,
    volume_bounds: Sequence[int] = VOLUME_BOUNDS,
) -> DataFrame:
    """Finish the dense panel from a merged (user, month) state.

    ``month_list`` is the array of observed months and ``user_firms`` the
    (user_id, firm_id) membership to credit activity to.
    """
    fields = [*_STATE_FIELDS, *[_typed_state_column(t) for t in event_types]]
    per_user = (
        state.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("month"), F.struct(*fields)))).alias("by_month"))
    )
    users = distinct_users(stg_users).join(per_user, "user_id", "left").join(user_firms, "user_id", "left")
    exploded = users.select("user_id", "firm_id", "by_month", F.explode(month_list).alias("month"))
    cell = F.try_element_at(F.col("by_month"), F.col("month"))
    metrics = _metrics(lambda name: cell.getField(name), event_types, zero_fill=True)
    base = exploded.select("user_id", "firm_id", "month", *metrics)
    return finish_panel(base, event_types, days_bounds, volume_bounds)


def finish_panel(
    base: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    days_bounds: Sequence[int] = DAYS_BOUNDS,
    volume_bounds: Sequence[int] = VOLUME_BOUNDS,
) -> DataFrame:
    """Add the intensity ratio and both tiers to zero-filled counts, in panel order."""
    typed = [typed_count_column(t) for t in event_types]
    return base.select(
        "user_id",
        "firm_id",
        "month",
        "cnt_total_queries",
        "cnt_active_days_in_month",
        "sum_docs",
        *typed,
        ratio_half_up("cnt_total_queries", "cnt_active_days_in_month", 3).alias("queries_per_active_day"),
        tier("cnt_active_days_in_month", days_bounds, DAYS_LEVELS).alias("monthly_usage_days_level"),
        tier("cnt_total_queries", volume_bounds, VOLUME_LEVELS).alias("monthly_query_volume_level"),
        "first_active_date_in_month",
        "last_active_date_in_month",
        "avg_feedback_score",
    )


def user_engagement(
    stg_users: DataFrame,
    stg_events: DataFrame,
    stg_roster: DataFrame | None = None,
    event_types: Sequence[str] = EVENT_TYPES,
    days_bounds: Sequence[int] = DAYS_BOUNDS,
    volume_bounds: Sequence[int] = VOLUME_BOUNDS,
) -> DataFrame:
    """Dense monthly panel: one row per distinct user and observed month.

    Idle user-months have zero counts, ``inactive``/``none`` levels and NULL
    ratio, dates and feedback. The user's firm takes all of the user's
    activity, whatever firm an event names.
    """
    state = activity_state(stg_events, event_types)
    user_firms = roster_firms(stg_roster) if stg_roster is not None else event_firms(stg_events)
    return panel_from_state(
        stg_users,
        state,
        observed_month_list(stg_events),
        user_firms,
        event_types=event_types,
        days_bounds=days_bounds,
        volume_bounds=volume_bounds,
    )


def active_user_months(
    stg_users: DataFrame,
    stg_events: DataFrame,
    stg_roster: DataFrame | None = None,
    event_types: Sequence[str] = EVENT_TYPES,
    days_bounds: Sequence[int] = DAYS_BOUNDS,
    volume_bounds: Sequence[int] = VOLUME_BOUNDS,
) -> DataFrame:
    """The rows of the engagement panel with at least one query, built without the idle rows.

    Same fifteen columns and values as ``user_engagement`` filtered to
    ``cnt_total_queries > 0``, but the cost follows active user-months: the
    (user, month) state is joined to the distinct users and their firm, and no
    users-by-months grid is generated. Analyses over active user-months
    (power users, data-driven tier bounds) start from this.
    """
    state = activity_state(stg_events, event_types)
    user_firms = roster_firms(stg_roster) if stg_roster is not None else event_firms(stg_events)
    members = distinct_users(stg_users).join(user_firms, "user_id", "left")
    base = state.join(members, "user_id").select(
        "user_id", "firm_id", "month", *_metrics(F.col, event_types, zero_fill=True)
    )
    return finish_panel(base, event_types, days_bounds, volume_bounds)


def queries_per_active_day(ue: DataFrame) -> DataFrame:
    """Daily query intensity per user-month of the panel."""
    return ue.select("user_id", "month", "cnt_total_queries", "cnt_active_days_in_month", "queries_per_active_day")


def usage_frequency_tiers(ue: DataFrame, bounds: Sequence[int] = DAYS_BOUNDS) -> DataFrame:
    """Frequency level of each user-month from its active days."""
    return ue.select(
        "user_id",
        "month",
        "cnt_active_days_in_month",
        tier("cnt_active_days_in_month", bounds, DAYS_LEVELS).alias("monthly_usage_days_level"),
    )


def query_volume_tiers(ue: DataFrame, bounds: Sequence[int] = VOLUME_BOUNDS) -> DataFrame:
    """Volume level of each user-month from its query count."""
    return ue.select(
        "user_id",
        "month",
        "cnt_total_queries",
        tier("cnt_total_queries", bounds, VOLUME_LEVELS).alias("monthly_query_volume_level"),
    )


def power_users(ue: DataFrame, min_days: int = 13, min_queries: int = 40) -> DataFrame:
    """User-months at or above both bounds (inclusive), all panel columns kept.

    The defaults are the top level of both scales; ``(9, 25)`` reads "top
    tiers" as the top two levels.
    """
    return ue.where((F.col("cnt_active_days_in_month") >= min_days) & (F.col("cnt_total_queries") >= min_queries))


def core_event_engagement(
    stg_users: DataFrame,
    stg_events: DataFrame,
    core_types: Sequence[str] = EVENT_TYPES,
    days_bounds: Sequence[int] = DAYS_BOUNDS,
    volume_bounds: Sequence[int] = VOLUME_BOUNDS,
) -> DataFrame:
    """Panel counting only core event types; users, months and firms from all events."""
    day = F.to_date("created")
    is_core = F.col("event_type").isin(list(core_types))
    state = (
        stg_events.where(F.col("created").isNotNull())
        .groupBy("user_id", month_start("created").alias("month"))
        .agg(
            F.count_if(is_core).alias("n_core"),
            F.bit_or(F.when(is_core, day_bit(day)).otherwise(F.lit(0).cast("long"))).alias("core_mask"),
        )
    )
    per_user = (
        state.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("n_core", "core_mask")))).alias("by_month"))
    )
    users = distinct_users(stg_users).join(per_user, "user_id", "left").join(event_firms(stg_events), "user_id", "left")
    cell = F.try_element_at(F.col("by_month"), F.col("month"))
    exploded = users.select("user_id", "firm_id", "by_month", F.explode(observed_month_list(stg_events)).alias("month"))
    queries = F.coalesce(cell.getField("n_core").cast("long"), F.lit(0).cast("long"))
    days = F.coalesce(F.bit_count(cell.getField("core_mask")).cast("long"), F.lit(0).cast("long"))
    return exploded.select(
        "user_id",
        "firm_id",
        "month",
        queries.alias("cnt_core_queries"),
        days.alias("cnt_core_active_days"),
    ).select(
        "*",
        tier("cnt_core_active_days", days_bounds, DAYS_LEVELS).alias("monthly_usage_days_level"),
        tier("cnt_core_queries", volume_bounds, VOLUME_LEVELS).alias("monthly_query_volume_level"),
    )
