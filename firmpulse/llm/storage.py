"""Where operators keep intermediate tables: the folder the cluster shares."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def use_checkpoints(spark: SparkSession) -> str:
    """Make ``checkpoint()`` usable and return its folder.

    The folder is the one set in the session or named in
    ``spark.checkpoint.dir``. Only a local session without either gets a
    temporary one; on a cluster that would hide files from other executors.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
