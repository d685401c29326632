"""Shared fixtures: one local Spark session and DuckDB comparisons against reference SQL."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["fastq_records", "annotations", "digit_records", "pool_timings", "mpi_timings", "network_weights", "training_log", "paired_reads", "pages"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", ROOT)
    session = (
        SparkSession.builder.master("local[*]")
        .appName("strandline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return path


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    got = rows_of(df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
