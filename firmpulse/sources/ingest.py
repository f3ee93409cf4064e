"""Ingest of raw query-event files into a month-partitioned table.

The files are read as a stream with the declared schema; a file set whose
schema lacks a declared column fails the load before anything is written.
Rows missing a required value go to a quarantine table with the list of
failing columns; accepted rows are staged and appended, partitioned by
month. One streaming query reads each file once; every micro-batch writes
both outputs under an ``ingest_batch`` sub-partition with dynamic partition
overwrite, so when Spark replays a batch after a restart it replaces exactly
the partitions that batch wrote. With the stream checkpoint this means a
restart neither skips nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.functions import ids_as_text, month_start
from firmpulse.operators.quality import EVENT_REQUIRED, quarantine_reasons
from firmpulse.sources.raw import conform
from firmpulse.sources.tables import by_month
from firmpulse.streaming.events import event_stream, run_until_caught_up

ACCEPTED_COLUMNS = ("created", "firm_id", "user_id", "event_type", "num_docs", "feedback_score", "loaded_at", "month")


def check_declared_columns(spark: SparkSession, path: str) -> None:
    """Fail when any file at ``path`` lacks a declared column (reads the files' footers only)."""
    for file in spark.read.parquet(path).inputFiles():
        conform(spark.read.parquet(file), "query_events")


def ingest_query_events(spark: SparkSession, path: str, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every event file at ``path`` (a file, or a folder of files); returns the accepted table."""
    check_declared_columns(spark, path)
    raw = event_stream(spark, path, max_files_per_trigger)
    run_until_caught_up(raw.writeStream.foreachBatch(lambda batch, batch_id: write_ingest_batch(batch, batch_id, target)), f"{target}/_checkpoint")
    return read_accepted(spark, target)


def write_ingest_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch of raw events: accepted rows by month, rejected rows to quarantine.

    Writing the same ``batch_id`` again replaces what it wrote before.
    """
    checked = quarantine_reasons(batch, EVENT_REQUIRED).withColumn("ingest_batch", F.lit(batch_id))
    checked.persist()
    accepted = checked.where(F.size("failed_columns") == 0).select(
        "created",
        ids_as_text("firm_id").alias("firm_id"),
        ids_as_text("user_id").alias("user_id"),
        F.upper("event_type").alias("event_type"),
        "num_docs",
        "feedback_score",
        "loaded_at",
        month_start("created").alias("month"),
        "ingest_batch",
    )
    rejected = checked.where(F.size("failed_columns") > 0)
    outputs = ((accepted, f"{target}/accepted", ("month", "ingest_batch")), (rejected, f"{target}/quarantine", ("ingest_batch",)))
    for df, path, parts in outputs:
        if "month" in parts:
            df = by_month(df, "user_id")
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    checked.unpersist()


def read_accepted(spark: SparkSession, target: str) -> DataFrame:
    """The accepted events table in its declared column order."""
    return spark.read.parquet(f"{target}/accepted").select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected raw rows with their failing columns."""
    return spark.read.parquet(f"{target}/quarantine").drop("ingest_batch")
