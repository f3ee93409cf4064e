"""Structured Streaming jobs over the query-event feed.

Every job reads raw event files as a stream, keeps its running result in
Spark's checkpointed state store, and writes to a sink that is safe to replay:
either the file sink (exactly-once through its commit log) or a change log
written by ``foreachBatch`` into one folder per micro-batch id, replaced
whole when Spark replays that batch after a restart. The final result is read
back from the sink as a batch DataFrame.

No job sets a watermark, so late rows always count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.functions import day_bit, month_start
from firmpulse.operators.engagement import EVENT_TYPES, typed_count_column
from firmpulse.operators.quality import EVENT_REQUIRED
from firmpulse.operators.staging import stage_events
from firmpulse.sources.raw import RAW_SCHEMAS, conform
from firmpulse.sources.tables import is_missing


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw query events arriving as Parquet files at ``path`` (one file, or a folder of files), with the declared schema.

    A path without files, or whose files lack a declared column, is an error.
    """
    landed = spark.read.parquet(path)
    conform(landed, "query_events")
    reader = spark.readStream.schema(RAW_SCHEMAS["query_events"])
    folder, _, name = path.rstrip("/").rpartition("/")
    files = landed.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):  # a stream reads folders only
        path, reader = folder or "/", reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), "query_events")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; resumable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class ChangeLog:
    """Per-micro-batch snapshots of updated rows, replay-safe, with compaction.

    Batch ``n`` lands in ``<path>/batch=n`` and replaces that folder if Spark
    replays the batch. ``latest`` keeps, per key, the row of the highest
    batch. ``compact`` writes that view as ``<path>_snapshot/upto=n`` and then
    records ``n`` in ``<path>_snapshot_commits``; from then on ``latest``
    reads the committed snapshot plus only the batches after it, so reading
    does not cost the whole update history. A snapshot cut short has no
    commit row and is ignored.
    """

    def __init__(self, path: str, compact_every: int = 20):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshot"
        self.commits = f"{self.path}_snapshot_commits"
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        owned = not batch.is_cached
        if owned:
            batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        finally:
            if owned:
                batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def _snapshot_upto(self, spark: SparkSession) -> int:
        try:
            row = spark.read.parquet(self.commits).agg(F.max("upto")).first()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return -1
        return -1 if row is None or row[0] is None else int(row[0])

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        """Snapshot rows (as batch ``upto``) plus change rows of later batches."""
        upto = self._snapshot_upto(spark)
        log = self.read(spark)
        if log is not None and upto >= 0:
            log = log.where(F.col("batch") > upto)
        if upto < 0:
            return log
        base = spark.read.parquet(f"{self.snapshots}/upto={upto}").withColumn("batch", F.lit(upto))
        return base if log is None else base.unionByName(log)

    def latest(self, spark: SparkSession, keys: Sequence[str], empty: DataFrame) -> DataFrame:
        rows = self._rows(spark)
        if rows is None:
            return empty
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*keys, "v.*")

    def compact(self, spark: SparkSession, keys: Sequence[str], empty: DataFrame, force: bool = False) -> bool:
        """Snapshot the current view when enough batches have accumulated since the last one."""
        log = self.read(spark)
        if log is None:
            return False
        row = log.agg(F.max("batch")).first()
        last = -1 if row is None or row[0] is None else int(row[0])
        upto = self._snapshot_upto(spark)
        if last <= upto or (not force and last - upto < self.compact_every):
            return False
        self.latest(spark, keys, empty).write.mode("overwrite").parquet(f"{self.snapshots}/upto={last}")
        spark.range(1).select(F.lit(last).alias("upto")).write.mode("append").parquet(self.commits)
        return True


def monthly_user_activity_stream(stream: DataFrame, out: str, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Running per-user monthly activity; late rows update their own month.

    The state holds mergeable aggregates per (user, month); each micro-batch
    emits the groups it changed (update mode) into a change log.
    """
    staged = stage_events(stream).where(F.col("created").isNotNull() & F.col("user_id").isNotNull())
    day = F.to_date("created")
    agg = staged.groupBy("user_id", month_start("created").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt_total_queries"),
        F.bit_or(day_bit(day)).alias("day_mask"),
        F.sum(F.coalesce(F.col("num_docs"), F.lit(0)).cast("long")).alias("sum_docs"),
        *[F.count_if(F.col("event_type") == t).alias(typed_count_column(t)) for t in event_types],
        F.min(day).alias("first_active_date_in_month"),
        F.max(day).alias("last_active_date_in_month"),
        F.sum(F.col("feedback_score").cast("long")).alias("fb_sum"),
        F.count("feedback_score").alias("fb_n"),
    )
    log = ChangeLog(f"{out}/changes")
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(log.write), f"{out}/checkpoint")
    spark = stream.sparkSession
    empty = spark.createDataFrame([], agg.schema)
    log.compact(spark, ["user_id", "month"], empty)
    cur = log.latest(spark, ["user_id", "month"], empty)
    return cur.select(
        "user_id",
        "month",
        F.col("cnt_total_queries").cast("long").alias("cnt_total_queries"),
        F.bit_count("day_mask").cast("long").alias("cnt_active_days_in_month"),
        F.col("sum_docs").cast("long").alias("sum_docs"),
        *[F.col(typed_count_column(t)).cast("long").alias(typed_count_column(t)) for t in event_types],
        "first_active_date_in_month",
        "last_active_date_in_month",
        F.try_divide(F.col("fb_sum").cast("double"), F.col("fb_n")).alias("avg_feedback_score"),
    )


def daily_firm_usage_stream(stream: DataFrame, out: str) -> DataFrame:
    """Running daily queries and distinct users per firm named on the event.

    State is kept per (firm, date, user); the distinct count is taken when
    the result is read, so late rows update their own date.
    """
    staged = stage_events(stream).where(F.col("created").isNotNull() & F.col("firm_id").isNotNull())
    per_user = staged.groupBy("firm_id", F.to_date("created").alias("activity_date"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(f"{out}/changes")
    run_until_caught_up(per_user.writeStream.outputMode("update").foreachBatch(log.write), f"{out}/checkpoint")
    spark = stream.sparkSession
    keys, empty = ["firm_id", "activity_date", "user_id"], spark.createDataFrame([], per_user.schema)
    log.compact(spark, keys, empty)
    cur = log.latest(spark, keys, empty)
    return cur.groupBy("firm_id", "activity_date").agg(
        F.sum("n").cast("long").alias("queries"), F.count("user_id").alias("active_users")
    )


def quality_monitor_stream(stream: DataFrame, users: DataFrame, firms: DataFrame, out: str) -> DataFrame:
    """Running failure counts of the seven declared event checks.

    Parent ids are read as they stand and joined to each micro-batch
    (stream-static left join), so a relationship failure is decided on arrival.
    """
    user_ids = users.where(F.col("id").isNotNull()).select(F.col("id").alias("__uid"), F.lit(True).alias("__user_known")).distinct()
    firm_ids = firms.where(F.col("id").isNotNull()).select(F.col("id").alias("__fid"), F.lit(True).alias("__firm_known")).distinct()
    names = [*[f"not_null__{c}" for c in EVENT_REQUIRED], "relationships__firm_id", "relationships__user_id"]

    def failures(batch: DataFrame) -> DataFrame:
        """Failures in one micro-batch; ids are counted before they meet the parents, so no id is a hot key."""
        nulls = batch.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null__{c}") for c in EVENT_REQUIRED])
        for column, parents, key, known in (("firm_id", firm_ids, "__fid", "__firm_known"), ("user_id", user_ids, "__uid", "__user_known")):
            counts = batch.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            orphans = counts.join(parents, F.col(column) == F.col(key), "left").where(F.col(known).isNull())
            total = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select("n").scalar()
            nulls = nulls.withColumn(f"relationships__{column}", total)
        return nulls

    log = ChangeLog(f"{out}/changes")
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, n: log.write(failures(batch), n)), f"{out}/checkpoint")
    spark = stream.sparkSession
    got = log.read(spark)
    if got is None:
        got = spark.createDataFrame([tuple(0 for _ in names)], ", ".join(f"{n} long" for n in names))
    latest = got.agg(*[F.sum(n).alias(n) for n in names])
    rows = F.array(
        *[
            F.struct(
                F.lit(n.split("__")[1]).alias("column_name"),
                F.lit(n.split("__")[0]).alias("check_name"),
                F.col(n).cast("long").alias("failures"),
            )
            for n in names
        ]
    )
    return latest.select(F.explode(rows).alias("r")).select(
        F.lit("query_events").alias("table_name"), "r.column_name", "r.check_name", "r.failures", (F.col("r.failures") == 0).alias("passed")
    )


def power_user_alerts_stream(stream: DataFrame, users: DataFrame, out: str, min_days: int = 13, min_queries: int = 40) -> DataFrame:
    """Alert each (user, month) once, in the micro-batch where it first reaches both bounds.

    Alerts land in ``<out>/alerts/batch=n/month=m``; a batch's new alerts are
    those not already alerted in an earlier batch, looked up only in the
    months the batch reaches, so a replayed batch rewrites the same alerts and
    a restart repeats none. The result carries the final
    counts of each alerted pair.
    """
    known = users.where(F.col("id").isNotNull()).select(F.col("id").cast("string").alias("user_id")).distinct()
    staged = stage_events(stream).where(F.col("created").isNotNull()).join(known, "user_id", "left_semi")
    day = F.to_date("created")
    agg = staged.groupBy("user_id", month_start("created").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt_total_queries"), F.bit_or(day_bit(day)).alias("day_mask")
    )
    changes = ChangeLog(f"{out}/changes")
    alerts_path = f"{out}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            changes.write(batch, batch_id)
            record_alerts(batch, batch_id)
        finally:
            batch.unpersist()

    def record_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = batch.where(
            (F.col("cnt_total_queries") >= min_queries) & (F.bit_count("day_mask") >= min_days)
        ).select("user_id", "month")
        months = [r["month"] for r in hits.select("month").distinct().collect()]
        if not months:
            return
        try:
            earlier = (
                spark.read.parquet(alerts_path)
                .where((F.col("batch") < batch_id) & F.col("month").isin(months))
                .select("user_id", "month")
            )
            hits = hits.join(earlier, ["user_id", "month"], "left_anti")
        except AnalysisException as error:
            if not is_missing(error):
                raise
        if not hits.isEmpty():
            hits.write.mode("overwrite").partitionBy("month").parquet(f"{alerts_path}/batch={batch_id}")

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(on_batch), f"{out}/checkpoint")
    spark = stream.sparkSession
    empty = spark.createDataFrame([], agg.schema)
    changes.compact(spark, ["user_id", "month"], empty)
    final = changes.latest(spark, ["user_id", "month"], empty)
    try:
        alerted = spark.read.parquet(alerts_path).select("user_id", "month")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        alerted = spark.createDataFrame([], "user_id string, month date")
    return alerted.join(final, ["user_id", "month"]).select(
        "user_id",
        "month",
        F.col("cnt_total_queries").cast("long").alias("cnt_total_queries"),
        F.bit_count("day_mask").cast("long").alias("cnt_active_days_in_month"),
    )


def double_write_removal_stream(stream: DataFrame, out: str) -> DataFrame:
    """Drop rows identical in all seven columns to an earlier row; keep replays.

    A double write repeats its ``loaded_at`` exactly, so each micro-batch is
    compared with the stored rows of the dates it lands on, in whatever order
    files arrive. Nothing is kept in memory between batches, and a replayed
    batch replaces what it wrote.
    """
    cols = list(RAW_SCHEMAS["query_events"].fieldNames())
    rows = f"{out}/rows"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*cols).distinct().withColumn("loaded_date", F.to_date("loaded_at"))
        dates = [r["loaded_date"] for r in new.select("loaded_date").distinct().collect()]
        try:
            stored = spark.read.parquet(rows).where((F.col("batch") < batch_id) & F.col("loaded_date").isin(dates))
            new = new.subtract(stored.select(*new.columns))
        except AnalysisException as error:
            if not is_missing(error):
                raise
        by_date = new.repartition("loaded_date")
        by_date.write.mode("overwrite").partitionBy("loaded_date").parquet(f"{rows}/batch={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(on_batch), f"{out}/checkpoint")
    return stream.sparkSession.read.parquet(rows).select(*cols)
