"""Shared fixtures: one local Spark session, the test table folders, and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["movies", "raters", "ratings", "trips", "match_stats", "review_lines", "places", "links"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("kestrel-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="kestrel-test-")


def kept_bytes(spark) -> int:
    """Size of all that jobs have written below the session's checkpoint folder so far."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view of the same name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value, digits: int = 9):
    """A comparable form of one value from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def as_bag(rows, digits: int = 9) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)
