"""Jobs that write tables or run streams: results match the reference SQL,
and a stopped run resumed later neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from firmpulse.jobs import streams
from firmpulse.plans.build import MartBuild
from firmpulse.plans.refresh import EngagementRefresh, refresh_engagement
from firmpulse.operators.staging import stage_users
from firmpulse.reference_sql import reference_sql
from firmpulse.sources import read_raw
from firmpulse.sources.ingest import ingest_query_events, read_quarantine
from firmpulse.sources.raw import MissingColumnError
from firmpulse.streaming import events as ev
from tests.compare import assert_same_rows
from tests.conftest import duck_for

STATEFUL = [
    "published_engagement",
    "build_all_marts",
    "ingest_query_events",
    "incremental_engagement_refresh",
    "streaming_monthly_user_activity",
    "streaming_daily_firm_usage",
    "streaming_quality_monitor",
    "streaming_power_user_alerts",
    "streaming_double_write_removal",
]


def _split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Cut the raw event file into ``parts`` files in arrival (loaded_at) order."""
    table = pq.read_table(os.path.join(src, "query_events.parquet")).sort_by("loaded_at")
    n = table.num_rows
    paths = []
    for k in range(parts):
        piece = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        path = os.path.join(folder, f"events-{k}.parquet")
        paths.append((path, piece))
    return paths


def test_stream_resumes_without_loss_or_repeat(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pieces = _split_feed(loc, feed, 4)
    out = os.path.join(scratch, "out")
    alerts = os.path.join(scratch, "alerts")
    users = read_raw(spark, loc, "users")
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    ev.monthly_user_activity_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), out).count()
    first_alerts = ev.power_user_alerts_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), users, alerts).count()
    for path, piece in pieces[2:]:
        pq.write_table(piece, path)
    got = ev.monthly_user_activity_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), out)
    con = duck_for(loc)
    assert_same_rows(got, con.execute(reference_sql("streaming_monthly_user_activity")))
    got_alerts = ev.power_user_alerts_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), users, alerts)
    assert_same_rows(got_alerts, con.execute(reference_sql("streaming_power_user_alerts")))
    raw_alerts = spark.read.parquet(os.path.join(alerts, "alerts"))
    assert raw_alerts.count() == raw_alerts.select("user_id", "month").distinct().count()
    assert raw_alerts.count() >= first_alerts


def test_ingest_resumes_and_quarantines(spark, data_root, scratch):
    loc = os.path.join(data_root, "odd")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pieces = _split_feed(loc, feed, 3)
    target = os.path.join(scratch, "ingested")
    pq.write_table(pieces[0][1], pieces[0][0])
    ingest_query_events(spark, feed, target, max_files_per_trigger=1).count()
    for path, piece in pieces[1:]:
        pq.write_table(piece, path)
    got = ingest_query_events(spark, feed, target, max_files_per_trigger=1)
    con = duck_for(loc)
    assert_same_rows(got, con.execute(reference_sql("ingest_query_events")))
    rejected = read_quarantine(spark, target)
    want = con.execute(
        "SELECT count(*) FROM query_events WHERE created IS NULL OR firm_id IS NULL OR user_id IS NULL OR event_type IS NULL OR num_docs IS NULL"
    ).fetchone()[0]
    assert rejected.count() == want
    assert rejected.where("size(failed_columns) = 0").count() == 0


def test_ingest_rejects_file_missing_a_declared_column(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(loc, "query_events.parquet")).drop(["num_docs"])
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pq.write_table(table, os.path.join(feed, "events.parquet"))
    with pytest.raises(MissingColumnError):
        ingest_query_events(spark, feed, os.path.join(scratch, "t"))


def test_incremental_refresh_resumes_to_full_rebuild(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    events = read_raw(spark, loc, "query_events")
    users = stage_users(read_raw(spark, loc, "users"))
    root = os.path.join(scratch, "refresh")
    refresh_engagement(spark, events, users, root, batch=dt.timedelta(days=60), max_batches=3)
    assert EngagementRefresh(spark, root).latest()[0] == 3
    got = refresh_engagement(spark, events, users, root, batch=dt.timedelta(days=60))
    assert_same_rows(got, duck_for(loc).execute(reference_sql("user_engagement")))


def test_build_replaces_half_written_table_and_skips_committed(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "marts")
    # A leftover from a stopped run: a table folder with foreign content and no commit marker.
    spark.range(3).write.parquet(os.path.join(root, "firm_usage_summary"))
    build = MartBuild(spark, loc, root, dt.date(2024, 6, 20))
    counts = {r["table_name"]: r["row_count"] for r in build.run().collect()}
    con = duck_for(loc)
    assert_same_rows(spark.read.parquet(os.path.join(root, "firm_usage_summary")), con.execute(reference_sql("firm_usage_summary")))
    marker = os.path.join(root, "_committed", "user_engagement")
    before = sorted(os.path.getmtime(os.path.join(marker, f)) for f in os.listdir(marker))
    again = {r["table_name"]: r["row_count"] for r in MartBuild(spark, loc, root, dt.date(2024, 6, 20)).run().collect()}
    after = sorted(os.path.getmtime(os.path.join(marker, f)) for f in os.listdir(marker))
    assert counts == again
    assert before == after
    assert_same_rows(build.run(), con.execute(reference_sql("build_all_marts")))


def test_replayed_ingest_batch_replaces_its_own_output(spark, data_root, scratch):
    from firmpulse.sources.ingest import read_accepted, write_ingest_batch

    loc = os.path.join(data_root, "odd")
    raw = read_raw(spark, loc, "query_events")
    target = os.path.join(scratch, "t")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    write_ingest_batch(first, 0, target)
    write_ingest_batch(second, 1, target)
    once = read_accepted(spark, target).count()
    write_ingest_batch(second, 1, target)
    assert read_accepted(spark, target).count() == once
    assert_same_rows(read_accepted(spark, target), duck_for(loc).execute(reference_sql("ingest_query_events")))


def test_late_event_rewrites_only_its_month(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    events = read_raw(spark, loc, "query_events")
    users = stage_users(read_raw(spark, loc, "users"))
    root = os.path.join(scratch, "refresh")
    refresh_engagement(spark, events, users, root, batch=dt.timedelta(days=120))
    job = EngagementRefresh(spark, root)
    version, through = job.latest()
    # A made-up late arrival: a query from March 2023 landing after everything else.
    late = events.where("user_id IS NOT NULL AND created IS NOT NULL").limit(1).select(
        F.lit(dt.datetime(2023, 3, 15, 10)).cast("timestamp_ntz").alias("created"),
        "firm_id",
        "user_id",
        "event_type",
        "num_docs",
        "feedback_score",
        F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz").alias("loaded_at"),
    )
    new_version = job.apply(late, dt.datetime(2030, 1, 2))
    manifest = spark.read.parquet(os.path.join(root, "_manifest")).where(F.col("version") == new_version)
    assert {r["part"] for r in manifest.where("table = 'activity'").collect()} == {"2023-03-01"}
    assert manifest.where("table = 'last_seen'").count() == 1
    want = duck_for(loc)
    panel = job.panel(users)
    before = want.execute(
        f"SELECT count(*) FROM query_events WHERE user_id = {late.first()['user_id']} AND created >= TIMESTAMP '2023-03-01' AND created < TIMESTAMP '2023-04-01'"
    ).fetchone()[0]
    row = panel.where((F.col("user_id") == str(late.first()["user_id"])) & (F.col("month") == dt.date(2023, 3, 1))).first()
    assert row["cnt_total_queries"] == before + 1


def test_dedup_and_firm_daily_streams_resume(spark, data_root, scratch):
    loc = os.path.join(data_root, "odd")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pieces = _split_feed(loc, feed, 3)
    dedup_out, daily_out = os.path.join(scratch, "dedup"), os.path.join(scratch, "daily")
    pq.write_table(pieces[0][1], pieces[0][0])
    ev.double_write_removal_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), dedup_out).count()
    ev.daily_firm_usage_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), daily_out).count()
    for path, piece in pieces[1:]:
        pq.write_table(piece, path)
    con = duck_for(loc)
    got = ev.double_write_removal_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), dedup_out)
    assert_same_rows(got, con.execute(reference_sql("streaming_double_write_removal")))
    got = ev.daily_firm_usage_stream(ev.event_stream(spark, feed, max_files_per_trigger=1), daily_out)
    assert_same_rows(got, con.execute(reference_sql("streaming_daily_firm_usage")))


def test_validated_read_rejects_missing_column(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(loc, "users.parquet")).drop(["title"])
    pq.write_table(table, os.path.join(scratch, "users.parquet"))
    with pytest.raises(MissingColumnError):
        read_raw(spark, scratch, "users")
    assert read_raw(spark, scratch, "users", validate=False).where("title IS NOT NULL").count() == 0


def test_change_log_compaction_keeps_latest_rows(spark, scratch):
    log = ev.ChangeLog(os.path.join(scratch, "changes"), compact_every=2)
    schema = "k string, v long"
    empty = spark.createDataFrame([], schema)
    # Made-up updates: key a changes in every batch, b only in batch 0, c appears in batch 3.
    batches = [[("a", 1), ("b", 10)], [("a", 2)], [("a", 3)], [("a", 4), ("c", 7)]]
    for i, rows in enumerate(batches[:3]):
        log.write(spark.createDataFrame(rows, schema), i)
    assert log.compact(spark, ["k"], empty)
    assert not log.compact(spark, ["k"], empty)
    # A snapshot folder without a commit row, as a stopped compaction would leave, is ignored.
    spark.createDataFrame([("a", 999)], schema).write.parquet(os.path.join(scratch, "changes_snapshot", "upto=99"))
    log.write(spark.createDataFrame(batches[3], schema), 3)
    got = sorted(map(tuple, log.latest(spark, ["k"], empty).collect()))
    assert got == [("a", 4), ("b", 10), ("c", 7)]


@pytest.mark.parametrize("bad", [0, 1])
def test_ingest_rejects_one_bad_file_among_good_ones(spark, data_root, scratch, bad):
    pieces = _split_feed(os.path.join(data_root, "sf0.001"), scratch, 2)
    for k, (path, piece) in enumerate(pieces):
        pq.write_table(piece.drop(["num_docs"]) if k == bad else piece, path)
    with pytest.raises(MissingColumnError):
        ingest_query_events(spark, scratch, os.path.join(scratch, "t"))


def test_refresh_takes_rows_that_land_later_in_the_same_step(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    events = read_raw(spark, loc, "query_events")
    users = stage_users(read_raw(spark, loc, "users"))
    root = os.path.join(scratch, "refresh")
    cut = F.lit("2024-05-03 12:00:00").cast("timestamp_ntz")
    refresh_engagement(spark, events.where(F.col("loaded_at") <= cut), users, root, batch=dt.timedelta(days=300))
    got = refresh_engagement(spark, events, users, root, batch=dt.timedelta(days=300))
    assert_same_rows(got, duck_for(loc).execute(reference_sql("user_engagement")))
    # A made-up repeat of the last row, landing at the very instant already taken.
    last = events.orderBy(F.desc("loaded_at")).limit(1)
    before = got.agg(F.sum("cnt_total_queries")).first()[0]
    again = refresh_engagement(spark, events.unionAll(last), users, root, batch=dt.timedelta(days=300))
    assert again.agg(F.sum("cnt_total_queries")).first()[0] == before + 1


def test_double_writes_are_found_in_any_order_of_files(spark, data_root, scratch):
    loc = os.path.join(data_root, "odd")
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed)
    for path, piece in reversed(_split_feed(loc, feed, 3)):
        pq.write_table(piece, path)
        got = ev.double_write_removal_stream(ev.event_stream(spark, feed), out)
    assert_same_rows(got, duck_for(loc).execute(reference_sql("streaming_double_write_removal")))


def test_jobs_read_event_tables_stored_as_folders(spark, data_root, scratch):
    loc = os.path.join(data_root, "odd")
    for table in ("users", "firms"):
        read_raw(spark, loc, table).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    read_raw(spark, loc, "query_events").repartition(3).write.parquet(os.path.join(scratch, "query_events.parquet"))
    con = duck_for(loc)
    for name in STATEFUL[2:]:
        assert_same_rows(getattr(streams, name)(spark, scratch), con.execute(reference_sql(name)))


def test_build_follows_new_data_and_other_dates(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    source, root = os.path.join(scratch, "raw"), os.path.join(scratch, "marts")
    for table in ("users", "firms", "query_events"):
        read_raw(spark, loc, table).write.parquet(os.path.join(source, f"{table}.parquet"))
    first = MartBuild(spark, source, root, dt.date(2024, 6, 20))
    first.run().collect()
    # A build for another date that stops after its first date-dependent table.
    other = MartBuild(spark, source, root, dt.date(2024, 1, 20))
    other.write("firm_usage_summary", spark.range(2))
    first.run().collect()
    assert_same_rows(first.read("firm_usage_summary"), duck_for(loc).execute(reference_sql("firm_usage_summary")))
    read_raw(spark, loc, "query_events").limit(50).write.mode("append").parquet(os.path.join(source, "query_events.parquet"))
    counts = {r["table_name"]: r["row_count"] for r in MartBuild(spark, source, root, dt.date(2024, 6, 20)).run().collect()}
    assert counts["stg_events"] == read_raw(spark, source, "query_events").count()


_ONE_SESSION = """
import sys
from pyspark.sql import SparkSession
from firmpulse.jobs import streams
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
print("FOLDER", streams.job_dir(spark, "marts", sys.argv[2]))
"""


def test_job_folders_are_the_same_in_every_session(data_root, scratch):
    run = [sys.executable, "-c", _ONE_SESSION, scratch, os.path.join(data_root, "sf0.001")]
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = {subprocess.run(run, capture_output=True, text=True, cwd=here, timeout=120).stdout.rpartition("FOLDER")[2].strip() for _ in range(2)}
    assert len(found) == 1 and found.pop().startswith(scratch)
