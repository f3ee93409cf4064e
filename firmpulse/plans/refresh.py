"""Incremental refresh of the engagement panel as events land.

Events are taken in batches of ``loaded_at``. The maintained state is the
panel's own building blocks, both mergeable:

* the (user, month) activity state of ``activity_state`` (counts, day mask,
  first/last date, feedback sum and count, typed counts), kept per month;
* the (user, firm) last-seen times that decide each user's firm, kept in
  buckets of ``user_id``.

Each batch aggregates only its own events and rewrites only the parts it
touches: the months its events fall in (a late event touches its old month)
and the user buckets it names. Those parts are read back, merged with the
batch by key (``merge_activity_state`` and ``max``) and written as a new
numbered version of just those parts; a manifest records which version holds
each part, and a commit row records the last ``loaded_at`` taken. Readers
use, per part, the newest version at or below the last commit, so a batch
cut short is invisible and is simply redone on restart. Rows that land later at
the last instant taken are still taken, exactly once. The panel is
finished from the current parts and equals a full rebuild over all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.operators.engagement import (
    activity_state,
    firms_from_last_seen,
    merge_activity_state,
    panel_from_state,
    user_firm_last_seen,
)
from firmpulse.operators.staging import stage_events
from firmpulse.sources.tables import is_missing, work_root

# Buckets of user ids for the last-seen state; a batch rewrites the buckets it names.
USER_BUCKETS = 64


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class EngagementRefresh:
    """Batch-by-batch maintenance of the engagement state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = USER_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        work_root(spark)

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def latest(self) -> tuple[int, dt.datetime | None]:
        """The latest committed version and the last ``loaded_at`` it covers."""
        commits = self._read("_commits")
        if commits is None:
            return 0, None
        row = commits.agg(F.max_by(F.struct("version", "loaded_through"), "version").alias("c")).first()
        if row is None or row["c"] is None:
            return 0, None
        return int(row["c"]["version"]), row["c"]["loaded_through"]

    def _parts(self, table: str, version: int) -> dict[str, int]:
        """For each part of ``table``, the newest version at or below ``version``."""
        manifest = self._read("_manifest")
        if manifest is None or version == 0:
            return {}
        rows = (
            manifest.where((F.col("table") == table) & (F.col("version") <= version))
            .groupBy("part")
            .agg(F.max("version").alias("version"))
            .collect()
        )
        return {r["part"]: int(r["version"]) for r in rows}

    def _load(self, table: str, parts: dict[str, int]) -> DataFrame | None:
        if not parts:
            return None
        paths = [f"{self.root}/{table}/v{v:06d}/part={p}" for p, v in sorted(parts.items())]
        return self.spark.read.parquet(*paths)

    def _write(self, table: str, df: DataFrame, part: F.Column, version: int, parts: set[str]) -> list[str]:
        """Write ``df``, whose rows fall in ``parts``, split by ``part`` as version ``version``."""
        if parts:
            df.withColumn("part", part.cast("string")).write.mode("overwrite").partitionBy("part").parquet(
                f"{self.root}/{table}/v{version:06d}"
            )
        return sorted(parts)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets))

    def pending(self, events: DataFrame) -> DataFrame:
        """Events not taken yet: those landed after the last one taken, and at its very instant those that are new.

        The rows taken at that instant are kept, so ones that land there later are told apart, equal rows by their number.
        """
        version, last = self.latest()
        if last is None:
            return events
        taken = self.spark.read.parquet(f"{self.root}/_last_instant/v{version:06d}")
        later = events.where(F.col("loaded_at") > _ntz(last))
        return later.unionByName(events.where(F.col("loaded_at") == _ntz(last)).exceptAll(taken.select(events.columns)))

    def apply(self, batch_events: DataFrame, loaded_through: dt.datetime) -> int:
        """Merge one batch of raw events, the last of which landed at ``loaded_through``; returns the new version."""
        version, last = self.latest()
        nxt = version + 1
        staged = stage_events(batch_events)
        batch_activity = activity_state(staged).withColumn("part", F.col("month").cast("string")).checkpoint()
        batch_seen = user_firm_last_seen(staged).withColumn("part", self._bucket().cast("string")).checkpoint()
        touched_months = {r["part"] for r in batch_activity.select("part").distinct().collect()}
        touched_buckets = {r["part"] for r in batch_seen.select("part").distinct().collect()}
        activity_parts = {p: v for p, v in self._parts("activity", version).items() if p in touched_months}
        seen_parts = {p: v for p, v in self._parts("last_seen", version).items() if p in touched_buckets}
        old_activity = self._load("activity", activity_parts)
        old_seen = self._load("last_seen", seen_parts)
        activity = batch_activity.drop("part")
        seen = batch_seen.drop("part")
        if old_activity is not None:
            activity = merge_activity_state(old_activity.unionByName(activity))
        if old_seen is not None:
            seen = old_seen.unionByName(seen).groupBy("user_id", "firm_id").agg(F.max("last_at").alias("last_at"))
        written = [("activity", p) for p in self._write("activity", activity, F.col("month"), nxt, touched_months)]
        written += [("last_seen", p) for p in self._write("last_seen", seen, self._bucket(), nxt, touched_buckets)]
        if written:
            manifest = self.spark.createDataFrame(written, "table string, part string").withColumn("version", F.lit(nxt))
            manifest.write.mode("append").parquet(f"{self.root}/_manifest")
        instant = batch_events.where(F.col("loaded_at") == _ntz(loaded_through))
        if last == loaded_through:
            instant = instant.unionByName(self.spark.read.parquet(f"{self.root}/_last_instant/v{version:06d}"))
        instant.write.mode("overwrite").parquet(f"{self.root}/_last_instant/v{nxt:06d}")
        commit = self.spark.range(1).select(F.lit(nxt).alias("version"), _ntz(loaded_through).alias("loaded_through"))
        commit.write.mode("append").parquet(f"{self.root}/_commits")
        return nxt

    def panel(self, stg_users: DataFrame) -> DataFrame:
        """The engagement panel from the latest committed state."""
        version, _ = self.latest()
        activity_parts = self._parts("activity", version)
        activity = self._load("activity", activity_parts)
        if activity is None:
            raise RuntimeError("no committed batch with events yet")
        seen = self._load("last_seen", self._parts("last_seen", version))
        months = F.array(*[F.lit(dt.date.fromisoformat(p)) for p in sorted(activity_parts)])
        return panel_from_state(stg_users, activity, months, firms_from_last_seen(seen))


def batch_bounds(pending: DataFrame, batch: dt.timedelta) -> list[dt.datetime]:
    """Upper ``loaded_at`` bounds of the batches still to take, on a fixed grid.

    Bounds are multiples of ``batch`` from a fixed origin, so a restart cuts
    the same batches. Only the minimum and maximum ``loaded_at`` reach the
    driver.
    """
    row = pending.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    origin = dt.datetime(1970, 1, 1)
    step = int(batch.total_seconds())
    first = int((row["lo"] - origin).total_seconds()) // step + 1
    last = int((row["hi"] - origin).total_seconds()) // step + 1
    return [origin + dt.timedelta(seconds=k * step) for k in range(first, last + 1)]


def refresh_engagement(
    spark: SparkSession,
    events: DataFrame,
    stg_users: DataFrame,
    root: str,
    batch: dt.timedelta = dt.timedelta(days=30),
    max_batches: int | None = None,
) -> DataFrame:
    """Take all pending batches of ``events`` (raw) into the state at ``root``; return the panel.

    ``max_batches`` stops early, as a stopped run would; calling again
    resumes after the last committed batch.
    """
    job = EngagementRefresh(spark, root)
    bounds = batch_bounds(job.pending(events), batch)
    if max_batches is not None:
        bounds = bounds[:max_batches]
    for upper in bounds:
        taken = job.pending(events).where(F.col("loaded_at") < _ntz(upper)).checkpoint()
        last = taken.agg(F.max("loaded_at")).first()[0]
        if last is not None:
            job.apply(taken, last)
    return job.panel(stg_users)
