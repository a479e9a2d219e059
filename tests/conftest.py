"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tarmac-test-")


def as_bag(rows) -> Counter:
    """A multiset of plain tuples; lists become tuples so rows are hashable."""

    def plain(v):
        if isinstance(v, (list, tuple)):
            return tuple(plain(x) for x in v)
        return v

    return Counter(tuple(plain(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in ("flights_raw", "flight_records", "flight_lines", "aircraft_flights", "flight_deliveries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_bag(actual, expected):
    a, e = as_bag(actual), as_bag(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
