"""Degree counts and histograms of a directed edge list (``src``, ``dst``).

Every count is a ``groupBy`` with map-side partial aggregation, so a source that owns a large
share of the rows (a hot key) only sends one partial count per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def out_degree(edges: DataFrame) -> DataFrame:
    """(vertex, degree): rows per src; a NULL src is one vertex, as in SQL grouping."""
    return edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """(vertex, degree): rows per non-NULL dst."""
    return (
        edges.filter(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("vertex"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """(degree, n_vertices): how many vertices have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Out-degree histogram: duplicates and self-loops count, dst is not looked at."""
    return degree_histogram(out_degree(edges.select("src")))


def simple_graph(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with both ends present and no self-loops."""
    return (
        edges.select("src", "dst")
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def vertex_roles(edges: DataFrame) -> DataFrame:
    """(id, as_source, as_target) for every non-NULL id named by the edges."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("s"), F.lit(False).alias("t")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("s"), F.lit(True).alias("t")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("s").alias("as_source"), F.max("t").alias("as_target"))
    )


def vertex_ids(edges: DataFrame) -> DataFrame:
    """(id): distinct non-NULL ids appearing as src or dst."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


def top_by_degree(degrees: DataFrame, k: int) -> DataFrame:
    """(rank, vertex, degree): the ``k`` highest degrees, ties by vertex id ascending.

    ``orderBy().limit(k)`` plans as a per-task top-k followed by a merge of at most
    ``k * tasks`` rows, so no task sorts the whole input; the rank window runs over those k rows.
    """
    top = degrees.orderBy(F.col("degree").desc(), F.col("vertex").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("vertex").asc()))
    return top.select(rank.cast("int").alias("rank"), "vertex", "degree")
