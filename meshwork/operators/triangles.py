"""Triangles of an undirected graph.

Every edge points from its end with fewer neighbours to the other (ties by id).  A vertex then has at
most about ``sqrt(2 E)`` out-edges, however many neighbours it has, so pairing them stays small even
at a hub.  A pair of out-edges is a triangle when its far ends are joined too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.storage import materialize


def clustering_coefficients(edges: DataFrame, vertices: DataFrame, workdir: str) -> DataFrame:
    """(id, n_neighbours, n_triangles, coefficient) of every vertex in ``vertices`` (``id``).

    ``edges`` has src and dst; direction, repeats, self-loops and rows with a NULL end do not
    count.  ``coefficient`` is the share of pairs of neighbours that are joined, NULL with fewer
    than two neighbours.
    """
    pairs = materialize(
        edges.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
        f"{workdir}/pairs",
    )
    degrees = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")),
        f"{workdir}/degrees",
    )
    rank = lambda end: degrees.select(F.col("id").alias(end), F.struct("n", "id").alias(f"rank_{end}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    upward = materialize(ranked.select(low["id"].alias("low"), high.alias("high")), f"{workdir}/upward")
    wedges = upward.select("low", F.col("high").alias("v")).join(
        upward.select("low", F.col("high").alias("w")), "low"
    ).filter("v < w")
    closing = upward.select(F.col("low").alias("v_id"), F.col("high.id").alias("w_id"))
    triangles = wedges.select("low", F.col("v.id").alias("v_id"), F.col("w.id").alias("w_id")).join(
        closing, ["v_id", "w_id"]
    )
    counts = triangles.select(F.explode(F.array("low", "v_id", "w_id")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("t")
    )
    n, t = F.coalesce("n", F.lit(0)).cast("bigint"), F.coalesce("t", F.lit(0)).cast("bigint")
    return vertices.join(degrees, "id", "left").join(counts, "id", "left").select(
        "id",
        n.alias("n_neighbours"),
        t.alias("n_triangles"),
        F.when(n > 1, t / (n * (n - 1) / 2)).alias("coefficient"),
    )
