"""Readers of comma-separated text files, one per record kind.

Each reads the files under ``path`` and applies the matching line grammar.  Except for the lenient
edge reader, an invalid line fails the job with its file and line number, or goes to
``quarantine_path`` when one is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.sources.lines import (
    only_valid,
    parse_adjacency_lines,
    parse_edge_lines,
    parse_matrix_lines,
    parse_point_lines,
    read_edges_lenient as lenient_edges,
    read_plain_lines,
    read_text_lines,
    valid_rows,
)

_ID_RANGES = {"bigint": None, "int": (-(2**31), 2**31 - 1)}


def _strict(spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows under ``path``; lines are only numbered to name the first invalid one."""
    return only_valid(parse(read_plain_lines(spark, path)), lambda: parse(read_text_lines(spark, path)))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """(src, dst): strict scan; a bad or missing field fails the job, extra fields are ignored."""
    return _strict(spark, path, parse_edge_lines).select("src", "dst")


def read_edges_lenient(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """(src, dst) under a declared schema of ``id_type`` (``bigint`` or ``int``): a field that
    does not parse or does not fit becomes NULL; empty lines give no row."""
    edges = lenient_edges(read_plain_lines(spark, path))
    bounds = _ID_RANGES[id_type]
    if bounds is None:
        return edges.select("src", "dst")
    low, high = bounds

    def fit(c: str):
        return F.when(F.col(c).between(low, high), F.col(c)).cast("int").alias(c)

    return edges.select(fit("src"), fit("dst"))


def read_matrix(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """(i, j, v) of the ``i,j,v`` lines."""
    if quarantine_path is None:
        return _strict(spark, path, parse_matrix_lines).select("i", "j", "v")
    parsed = parse_matrix_lines(read_text_lines(spark, path))
    return valid_rows(parsed, quarantine_path).select("i", "j", "v")


def read_adjacency(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """(id, adjacent, file_name, line_no) of the ``id,n1,n2,...`` lines, keeping their position
    for seed selection."""
    parsed = parse_adjacency_lines(read_text_lines(spark, path))
    return valid_rows(parsed, quarantine_path).select("id", "adjacent", "file_name", "line_no")


def read_points(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """(x, y, file_name, line_no) of the ``x,y`` lines; for a centroid file the line order gives
    the cid."""
    parsed = parse_point_lines(read_text_lines(spark, path))
    return valid_rows(parsed, quarantine_path).select("x", "y", "file_name", "line_no")
