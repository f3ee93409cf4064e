"""Staging: fix types and spelling of the raw tables, dropping no row.

Ids become decimal text, dates are taken from timestamps, titles are trimmed
of spaces and lower-cased, and event types are upper-cased but not trimmed,
so a padded spelling such as ``' vault '`` stays distinct from ``VAULT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpulse.functions import ids_as_text


def clean_title(c) -> F.Column:
    """Title with leading and trailing U+0020 spaces removed, then lower-cased.

    Tabs, no-break spaces and inner spaces are kept.
    """
    return F.lower(F.trim(c, F.lit(" ")))


def stage_users(users: DataFrame) -> DataFrame:
    """users → ``user_id string, created_date date, title string``."""
    return users.select(
        ids_as_text("id").alias("user_id"),
        F.to_date("created").alias("created_date"),
        clean_title(F.col("title")).alias("title"),
    )


def stage_firms(firms: DataFrame) -> DataFrame:
    """firms → ``firm_id string, created_date date, firm_size int, arr_in_thousands_usd int``.

    ARR stays in thousands of USD (100 means $100k).
    """
    return firms.select(
        ids_as_text("id").alias("firm_id"),
        F.col("created").cast("date").alias("created_date"),
        F.col("firm_size").cast("int").alias("firm_size"),
        F.col("arr_in_thousands").cast("int").alias("arr_in_thousands_usd"),
    )


def stage_events(events: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """query_events → one staged row per raw row, equal rows and NULLs included.

    ``created`` keeps its zone-less timestamp; ids become text; the event
    type is upper-cased and left untrimmed. ``loaded_at`` is carried only on
    request, for jobs that track arrival.
    """
    cols = [
        F.col("created").cast("timestamp_ntz").alias("created"),
        ids_as_text("firm_id").alias("firm_id"),
        ids_as_text("user_id").alias("user_id"),
        F.upper("event_type").alias("event_type"),
        F.col("num_docs").cast("int").alias("num_docs"),
        F.col("feedback_score").cast("int").alias("feedback_score"),
    ]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return events.select(cols)


def stage_roster(roster: DataFrame) -> DataFrame:
    """seat_roster with ids as text; ``seat_role`` stays as typed, and is cleaned once a user's role is picked."""
    return roster.select(
        ids_as_text("user_id").alias("user_id"),
        ids_as_text("firm_id").alias("firm_id"),
        F.col("seat_role"),
        F.col("assigned_at"),
        F.col("removed_at"),
    )
