"""Raw source tables with their declared schemas.

Tables arrive as landed from the operational systems. The declared schema
fixes every column's type; a file that lacks a declared column fails the load
instead of silently reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("created", T.TimestampNTZType()),
            T.StructField("title", T.StringType()),
        ]
    ),
    "firms": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("created", T.DateType()),
            T.StructField("firm_size", T.IntegerType()),
            T.StructField("arr_in_thousands", T.IntegerType()),
        ]
    ),
    "query_events": T.StructType(
        [
            T.StructField("created", T.TimestampNTZType()),
            T.StructField("firm_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("num_docs", T.IntegerType()),
            T.StructField("feedback_score", T.IntegerType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
        ]
    ),
    "seat_roster": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("firm_id", T.LongType()),
            T.StructField("seat_role", T.StringType()),
            T.StructField("assigned_at", T.TimestampNTZType()),
            T.StructField("removed_at", T.TimestampNTZType()),
        ]
    ),
    "firm_contracts": T.StructType(
        [
            T.StructField("contract_id", T.LongType()),
            T.StructField("firm_id", T.LongType()),
            T.StructField("plan", T.StringType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
            T.StructField("arr_in_thousands", T.IntegerType()),
            T.StructField("signed_at", T.TimestampNTZType()),
        ]
    ),
}


class MissingColumnError(ValueError):
    """A raw file lacks a column of its declared schema."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in declared order and types.

    Raises ``MissingColumnError`` when a declared column is absent. Extra
    columns are dropped, so Spark prunes them from the scan.
    """
    schema = RAW_SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing declared column(s) {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(location: str, name: str) -> str:
    """Path of raw table ``name`` under ``location`` (``<location>/<name>.parquet``)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table from Parquet with its declared schema.

    The table's own schema is read first, and a missing declared column raises
    ``MissingColumnError``. Without ``validate`` the declared schema is handed
    to the reader as it is, and such a column reads as NULL.
    """
    path = table_path(location, name)
    if validate:
        return conform(spark.read.parquet(path), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def load_sources(spark: SparkSession, location: str, names=("users", "firms", "query_events")) -> dict[str, DataFrame]:
    """Read several raw tables; returns a dict keyed by table name."""
    return {n: read_raw(spark, location, n) for n in names}
