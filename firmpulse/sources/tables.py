"""Writing tables that later jobs read, and where they go.

Tables are written under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints, the same in every session.

    That is the folder set in ``spark.checkpoint.dir``. (``checkpoint()`` puts
    its files in a subfolder that Spark names anew for each session, so that
    one is no place for what a later session continues.) When none is set and
    Spark runs in local mode, a fresh local folder is made; on a cluster a
    missing setting is an error, as a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="firmpulse-"))
    return (configured or sc.getCheckpointDir().rpartition("/")[0]).rstrip("/")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written at that path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of the files of a table or folder, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def by_month(df: DataFrame, key: str, month: str = "month", files: int = 8) -> DataFrame:
    """Deal rows so that a write partitioned by month makes at most ``files`` files for each."""
    return df.repartition(month, F.pmod(F.xxhash64(key), F.lit(files)))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet at ``path``, replacing earlier content.

    Returns the number of rows written, observed during the write itself so
    no second pass is needed. Spark's commit protocol publishes the files only
    when the job commits, so a stopped write leaves no committed ``_SUCCESS``
    and a rerun replaces whatever it left.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_published(spark: SparkSession, path: str, like: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a published table back with its original column order and types.

    Partition columns come back last from a partitioned Parquet table; pass
    the DataFrame that was written (or its column names) to restore order.
    """
    df = spark.read.parquet(path)
    if like is not None:
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
    if columns is not None:
        return df.select(*columns)
    return df
