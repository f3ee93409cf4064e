"""Runnable jobs that write tables or run streams.

Outputs and checkpoints go under the shared work root
(``spark.checkpoint.dir``), in a folder per job and source location, so
running a job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from firmpulse.jobs.marts import REPORT_DATE, _users, engagement_panel
from firmpulse.plans.build import build_all_marts as _build_all
from firmpulse.plans.build import publish_engagement
from firmpulse.plans.refresh import refresh_engagement
from firmpulse.sources import read_raw, work_root
from firmpulse.sources.raw import table_path
from firmpulse.sources.ingest import ingest_query_events as _ingest
from firmpulse.streaming import events as ev

# Raised when a job's stored state changes its form, so that a new release never continues an old one's.
STATE_VERSION = "state-2"


def job_dir(spark: SparkSession, job: str, location: str) -> str:
    """Stable folder for ``job`` over ``location`` under the shared work root."""
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/firmpulse/{STATE_VERSION}/{job}/{tag}"


def published_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Write the engagement panel partitioned by month and read it back."""
    return publish_engagement(spark, engagement_panel(spark, location), f"{job_dir(spark, 'published', location)}/user_engagement")


def build_all_marts(spark: SparkSession, location: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Full, resumable build of staged tables, source checks and marts."""
    return _build_all(spark, location, as_of, root=job_dir(spark, "marts", location))


def ingest_query_events(spark: SparkSession, location: str) -> DataFrame:
    """Ingest landed event files with quarantine; returns accepted rows."""
    return _ingest(spark, table_path(location, "query_events"), job_dir(spark, "ingest", location))


def incremental_engagement_refresh(spark: SparkSession, location: str, batch_days: int = 90) -> DataFrame:
    """Merge events batch by batch of arrival into the engagement state; returns the panel."""
    return refresh_engagement(
        spark,
        read_raw(spark, location, "query_events"),
        _users(spark, location),
        job_dir(spark, "refresh", location),
        batch=dt.timedelta(days=batch_days),
    )


def streaming_monthly_user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per-user monthly activity maintained from the event stream."""
    return ev.monthly_user_activity_stream(ev.event_stream(spark, table_path(location, "query_events")), job_dir(spark, "stream_activity", location))


def streaming_daily_firm_usage(spark: SparkSession, location: str) -> DataFrame:
    """Daily queries and users per firm maintained from the event stream."""
    return ev.daily_firm_usage_stream(ev.event_stream(spark, table_path(location, "query_events")), job_dir(spark, "stream_firm_daily", location))


def streaming_quality_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Running failures of the declared event checks."""
    return ev.quality_monitor_stream(
        ev.event_stream(spark, table_path(location, "query_events")),
        read_raw(spark, location, "users"),
        read_raw(spark, location, "firms"),
        job_dir(spark, "stream_quality", location),
    )


def streaming_power_user_alerts(spark: SparkSession, location: str) -> DataFrame:
    """One alert per user-month reaching the power-user bounds."""
    return ev.power_user_alerts_stream(
        ev.event_stream(spark, table_path(location, "query_events")), read_raw(spark, location, "users"), job_dir(spark, "stream_alerts", location)
    )


def streaming_double_write_removal(spark: SparkSession, location: str) -> DataFrame:
    """Event stream without exact double writes."""
    return ev.double_write_removal_stream(ev.event_stream(spark, table_path(location, "query_events")), job_dir(spark, "stream_dedup", location))
