"""Declared source checks and event-table diagnostics.

A check returns the offending rows and passes when it returns none. The
report runs all fifteen declared checks as one small table. Plan shape:
not-null counts are one pass per table with ``count_if``; uniqueness groups
the id column with map-side combining; relationship checks first reduce the
child column to (value, rows) with partial aggregation, so the hot firm that
holds a large share of events becomes one row before any join, and only then
anti-join the parent ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared not-null columns per raw table.
NOT_NULL_RULES = {
    "users": ("id", "created"),
    "query_events": ("created", "firm_id", "user_id", "event_type", "num_docs"),
    "firms": ("id", "created", "firm_size", "arr_in_thousands"),
}
# Declared unique columns: (table, column).
UNIQUE_RULES = (("users", "id"), ("firms", "id"))
# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIP_RULES = (
    ("query_events", "firm_id", "firms", "id"),
    ("query_events", "user_id", "users", "id"),
)
# Event columns quarantined on ingest when NULL.
EVENT_REQUIRED = NOT_NULL_RULES["query_events"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged, equal rows all returned."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row: ``value, n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def _parent_keys(parent: DataFrame, field: str) -> DataFrame:
    return parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__key")).distinct()


def orphan_values(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child values matching no parent value, with their row counts.

    Columns ``value, n_rows``. The child is pre-aggregated per value before
    the join, which keeps skewed values from overloading one task. It is a left
    join, as Spark may move an anti join below the aggregate.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__key")).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = _parent_keys(parent, field).withColumn("__known", F.lit(True))
    return counts.join(parents, "__key", "left").where(F.col("__known").isNull()).select(F.col("__key").alias("value"), "n_rows")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no non-NULL ``parent.field``.

    The orphan values are found on the pre-aggregated child, then the child
    rows are semi-joined to them; Spark broadcasts that side at run time only
    when its measured size allows.
    """
    orphans = orphan_values(child, column, parent, field).select(F.col("value").alias("__orphan"))
    return child.join(orphans, F.col(column) == F.col("__orphan"), "left_semi")


def source_quality_report(users: DataFrame, firms: DataFrame, events: DataFrame) -> DataFrame:
    """All fifteen declared checks: ``table_name, column_name, check_name, failures, passed``."""
    tables = {"users": users, "firms": firms, "query_events": events}
    parts = []
    for name, cols in NOT_NULL_RULES.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures")) for c in cols])
                ).alias("r")
            ).select(F.lit(name).alias("table_name"), "r.column_name", F.lit("not_null").alias("check_name"), "r.failures")
        )
    for name, col in UNIQUE_RULES:
        dupes = check_unique(tables[name], col)
        parts.append(
            dupes.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.lit("unique").alias("check_name"), "failures"
            )
        )
    for child, col, parent, field in RELATIONSHIP_RULES:
        orphans = orphan_values(tables[child], col, tables[parent], field)
        parts.append(
            orphans.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), F.lit("relationships").alias("check_name"), "failures"
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def event_check_report(events: DataFrame, users: DataFrame, firms: DataFrame) -> DataFrame:
    """The seven event-table rows of the source report (not-null and relationships)."""
    return source_quality_report(users, firms, events).where(F.col("table_name") == "query_events")


def duplicate_event_report(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct full rows that occur two or more times, with ``n_copies``.

    NULLs compare equal, as in grouping. Nothing is removed from the input.
    """
    cols = list(columns or events.columns)
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def deduplicated_events(stg_events: DataFrame) -> DataFrame:
    """One row per distinct staged event content, with the number of rows it stands for."""
    cols = ["created", "firm_id", "user_id", "event_type", "num_docs", "feedback_score"]
    return stg_events.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def feedback_range_check(events: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Events whose non-NULL feedback lies outside ``[low, high]``, unchanged."""
    s = F.col("feedback_score")
    return events.where(s.isNotNull() & ((s < low) | (s > high)))


def quarantine_reasons(events: DataFrame, required: Sequence[str] = EVENT_REQUIRED) -> DataFrame:
    """Add ``failed_columns``: the required columns that are NULL in each row."""
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return events.withColumn("failed_columns", reasons)
