"""A stable, unique key for query events, which the source doesn't assign.

A key is made from a row's own values and, where rows are equal, the number of
the copy. So it survives reruns, other row orders and rows that land later:
keys of part of the rows are among the keys of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpulse.sources.raw import RAW_SCHEMAS

_COPIES_AT_ONCE = 100_000


def keyed_events(events: DataFrame) -> DataFrame:
    """All rows of raw events with ``event_key`` before and ``copy_number`` behind their columns.

    Equal rows (NULLs counting as equal) are counted and written out again with
    numbers from 1, instead of being numbered in a window, so no task has to hold
    a row's copies however many there are.
    """
    columns = RAW_SCHEMAS["query_events"].names
    counted = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(_COPIES_AT_ONCE).cast("long"))).alias("from"))
    last = F.least(F.col("from") + _COPIES_AT_ONCE, F.col("copies"))
    numbered = blocks.select(*columns, F.explode(F.sequence(F.col("from") + 1, last)).alias("copy_number"))
    # Free text comes last and every value is marked, so different rows never give the same text.
    ordered = [*[c for c in columns if c != "event_type"], "copy_number", "event_type"]
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in ordered]
    return numbered.select(F.sha2(F.concat_ws(";", *marked).cast("binary"), 256).alias("event_key"), *columns, "copy_number")


def check_event_keys(keyed: DataFrame) -> DataFrame:
    """Keys that are NULL or occur more than once, with how often; empty if all is right."""
    return keyed.groupBy("event_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("event_key").isNull() | (F.col("n") > 1))
