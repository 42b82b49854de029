"""Shared fixtures: one local Spark session, the stored test tables, and a DuckDB checker."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["graph_edges", "adjacency_lists", "matrix_entries", "points", "centroids", "input_lines"]


def data_root(name: str) -> str:
    """A folder of stored tables under TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meshwork-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", warehouse)
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


class Oracle:
    """Runs SQL in DuckDB over the stored tables of one folder, registered under their names."""

    def __init__(self, root: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            self.con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")

    def rows(self, sql: str) -> list[tuple]:
        return rows_of(self.con.execute(sql).fetchall())


@pytest.fixture(scope="session")
def oracles() -> dict[str, Oracle]:
    return {}


def oracle_for(cache: dict[str, Oracle], name: str) -> Oracle:
    if name not in cache:
        cache[name] = Oracle(data_root(name))
    return cache[name]
