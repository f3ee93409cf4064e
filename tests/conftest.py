"""Shared fixtures: one local Spark session, the test-data folder and DuckDB."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("users", "firms", "query_events", "seat_roster", "firm_contracts")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("firmpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="firmpulse-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="firmpulse-test-")


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``location`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
