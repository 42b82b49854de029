"""Weakly connected components by alternating large-star and small-star steps.

The edge set is kept as undirected pairs ``(u, v)`` with ``u > v``.  *Large-star* links every
neighbour larger than a vertex to the smallest id of that vertex's closed neighbourhood;
*small-star* links a vertex and its smaller neighbours to the smallest of them.  Both keep the
components and shrink their diameter, and the pair converges to one star per component centred
on its smallest id (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
in O(log^2 n) rounds rather than one round per hop of the diameter.

Each step is a ``groupBy`` (with partial aggregation) and a join.  The rows of a hub grow towards
the size of its component and compress so well that adaptive execution rarely splits them.  The join
therefore keeps the grouped table in memory, one row for each vertex, and lets the edges stream past
it unsorted.  The edge set is written to the checkpoint folder after every step, which cuts the lineage.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meshwork.operators.storage import materialize


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected pairs as (u, v) with u > v, self-loops dropped, duplicates removed.

    Pairs are dealt out before they are compared: the rows of a hub arrive in one task, and hardly
    any are equal, so that task would only gather all of them in memory.
    """
    return (
        pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .repartition("u", "v")
        .distinct()
    )


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = materialize(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")), path)
    larger = both.filter(F.col("y") > F.col("x"))
    return _normalise(larger.join(smallest.hint("shuffle_hash"), "x").select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    smallest = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), path)
    linked = edges.join(smallest.hint("shuffle_hash"), "u")
    neighbours = linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(neighbours.unionByName(centre))


def write_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write an edge set and return it with its size, observed during the write."""
    observation = Observation(f"edges_{uuid.uuid4().hex}")
    written = materialize(df.observe(observation, F.count(F.lit(1)).alias("n")), path)
    return written, int(observation.get["n"])


def connected_components(
    spark: SparkSession, edges: DataFrame, vertices: DataFrame, workdir: str
) -> DataFrame:
    """(id, component): the smallest id of each vertex's weakly connected component.

    ``edges`` has src/dst (rows with a NULL end are ignored); ``vertices`` has ``id`` and lists
    every vertex, including those without an edge, which form components of their own.
    """
    pairs = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.col("src").alias("a"), F.col("dst").alias("b")
    )
    current, size = write_counted(_normalise(pairs), f"{workdir}/step-0")
    for step in itertools.count(1):
        at = f"{workdir}/step-{step}"
        large = materialize(_large_star(current, f"{at}-large-min"), f"{at}-large")
        small, small_size = write_counted(_small_star(large, f"{at}-small-min"), f"{at}-small")
        unchanged = small_size == size and small.join(current, ["u", "v"], "left_anti").isEmpty()
        current, size = small, small_size
        if unchanged:
            break
    return vertices.join(current.select(F.col("u").alias("id"), F.col("v").alias("c")), "id", "left").select(
        "id", F.coalesce(F.col("c"), F.col("id")).alias("component")
    )
