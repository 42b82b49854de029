"""Scans of the stored Parquet tables the jobs read.

Every table lives in ``<root>/<name>.parquet``.  Callers select the columns they need, so the
scan's ``ReadSchema`` only carries those and filters reach Parquet as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed edge list: edge_id, src, dst, created_at (repeated deliveries included)."""
    return read_table(spark, root, "graph_edges")


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency lines: line_id, file_id, line_no, vertex_id, adjacent."""
    return read_table(spark, root, "adjacency_lists")


def matrix_entries(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate entries of both operands: entry_id, matrix_name, i, j, v."""
    return read_table(spark, root, "matrix_entries")


def points(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional points: point_id, x, y, observed_at."""
    return read_table(spark, root, "points")


def centroids(spark: SparkSession, root: str) -> DataFrame:
    """Starting centroids: cid, x, y."""
    return read_table(spark, root, "centroids")


def input_lines(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Raw landing-file lines, optionally of one kind (the filter is pushed to the scan)."""
    lines = read_table(spark, root, "input_lines")
    if kind is not None:
        lines = lines.filter(F.col("kind") == F.lit(kind))
    return lines
