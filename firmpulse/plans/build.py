"""The project's build: stage, check, build and write every mart, resumably.

Each table is written whole under ``<root>/<table>``; after Spark commits it,
a one-row marker ``<root>/_committed/<table>`` records its row count and the
build's parameters. A rerun (or a run resumed after a stop) skips tables
whose marker matches and rewrites the others in overwrite mode, so the end
state equals one clean run: nothing is written twice over and a half-written
table from a stopped run is replaced. The marts read the staged tables and
the engagement panel back from storage, which cuts lineage between stages
and builds the panel once for all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpulse.operators.engagement import PANEL_COLUMNS, power_users, user_engagement
from firmpulse.operators.firms import firm_usage_summary
from firmpulse.operators.quality import source_quality_report
from firmpulse.operators.retention import cohort_retention
from firmpulse.operators.staging import stage_events, stage_firms, stage_users
from firmpulse.sources import publish, read_raw, work_root
from firmpulse.sources.raw import table_path
from firmpulse.sources.tables import by_month, files_of, is_missing

BUILD_ORDER = (
    "stg_users",
    "stg_firms",
    "stg_events",
    "source_quality_report",
    "user_engagement",
    "firm_usage_summary",
    "cohort_retention",
    "power_users",
)


def publish_engagement(spark: SparkSession, ue: DataFrame, path: str) -> DataFrame:
    """Write the panel partitioned by month (replacing earlier content) and read it back.

    The read-back DataFrame has the panel's column order and types; the
    month partitions let later jobs prune to the months they need.
    """
    publish(by_month(ue, "user_id"), path, partition_by=("month",))
    return spark.read.parquet(path).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ue.schema.fields])


class MartBuild:
    """One build of all marts into ``root`` for a source location and reporting date."""

    def __init__(self, spark: SparkSession, location: str, root: str, as_of: dt.date):
        self.spark = spark
        self.location = location
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.key = f"{location}|{as_of.isoformat()}|{self._input_state()}"

    def _input_state(self) -> str:
        """A checksum of the source tables' files, so that new or changed data is built anew."""
        files = [files_of(self.spark, table_path(self.location, t)) for t in ("users", "firms", "query_events")]
        state = files[0].unionAll(files[1]).unionAll(files[2])
        row = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return f"{row[0]}-{row[1]}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _marker(self, table: str) -> str:
        return f"{self.root}/_committed/{table}"

    def committed_rows(self, table: str) -> int | None:
        """Row count recorded for ``table`` by an earlier run with the same parameters."""
        try:
            row = self.spark.read.parquet(self._marker(table)).first()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        if row is None or row["build_key"] != self.key:
            return None
        return int(row["row_count"])

    def write(self, table: str, df: DataFrame, partition_by=()) -> int:
        """Write ``table`` unless this build already committed it; returns its row count."""
        done = self.committed_rows(table)
        if done is not None:
            return done
        self._mark(table, 0, "being written")  # the old marker must not vouch for what replaces its table
        n = publish(df, self.path(table), partition_by)
        self._mark(table, n, self.key)
        return n

    def _mark(self, table: str, rows: int, key: str) -> None:
        marker = self.spark.range(1).select(
            F.lit(table).alias("table_name"), F.lit(rows).cast("long").alias("row_count"), F.lit(key).alias("build_key")
        )
        marker.coalesce(1).write.mode("overwrite").parquet(self._marker(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def run(self) -> DataFrame:
        """Build every table in order; returns ``table_name, row_count`` of the committed markers."""
        spark, loc = self.spark, self.location
        raw_users = read_raw(spark, loc, "users")
        raw_firms = read_raw(spark, loc, "firms")
        raw_events = read_raw(spark, loc, "query_events")
        self.write("stg_users", stage_users(raw_users))
        self.write("stg_firms", stage_firms(raw_firms))
        self.write("stg_events", stage_events(raw_events))
        self.write("source_quality_report", source_quality_report(raw_users, raw_firms, raw_events))
        ue = user_engagement(self.read("stg_users"), self.read("stg_events"))
        self.write("user_engagement", by_month(ue, "user_id"), partition_by=("month",))
        panel = self.read("user_engagement").select(*PANEL_COLUMNS)
        self.write("firm_usage_summary", firm_usage_summary(self.read("stg_firms"), panel, self.as_of))
        self.write("cohort_retention", cohort_retention(self.read("stg_firms"), panel).coalesce(1))
        self.write("power_users", power_users(panel))
        markers = [self._marker(t) for t in BUILD_ORDER]
        return spark.read.parquet(*markers).where(F.col("build_key") == self.key).select("table_name", "row_count")


def build_all_marts(spark: SparkSession, location: str, as_of: dt.date, root: str | None = None) -> DataFrame:
    """Run the full build into ``root`` (default: a folder under the shared work root)."""
    target = root or f"{work_root(spark)}/marts"
    return MartBuild(spark, location, target, as_of).run()
