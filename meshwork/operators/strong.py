"""Strongly connected components by search from a hub, then by colouring.

Most graphs have one component that holds most of their edges.  A search along the edges and one
against them, from the vertex with the most edges both in and out, find it while every vertex sends
only once.  What remains are edges between vertices outside it that the same searches reached.

Among these, an edge can only lie on a cycle if its source has an edge coming in and its target one going out;
others are dropped until none is left to drop.  Then every vertex takes the smallest id that
reaches it as its colour.  The vertex that gave a colour its name forms a component with the
vertices of that colour from which it can be reached.  What remains -- edges within a colour, between
vertices without a component yet -- goes through the same steps again.

The loops send along edges only from vertices whose value changed, and each round's state is written,
which cuts the lineage and lets adaptive execution split the join at a hub.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.components import write_counted
from meshwork.operators.edgestore import build_edge_store
from meshwork.operators.partition import grow_from_seeds
from meshwork.operators.storage import materialize
from meshwork.sources.snapshots import RoundSnapshots


def spread_smallest(edges: DataFrame, start: DataFrame, workdir: str) -> DataFrame:
    """(id, value): the smallest ``value`` of ``start`` among the vertices that reach each vertex
    along ``edges`` (``src``, ``dst``), itself included."""
    state = materialize(start.select("id", "value", F.lit(True).alias("moved")), f"{workdir}/round-0")
    for r in itertools.count(1):
        senders = state.filter("moved").select(F.col("id").alias("src"), "value")
        offers = edges.join(senders, "src").groupBy(F.col("dst").alias("id")).agg(F.min("value").alias("offer"))
        lower = F.coalesce(F.col("offer") < F.col("value"), F.lit(False))
        heard = state.join(offers, "id", "left").select("id", F.least("value", "offer").alias("value"), lower.alias("moved"))
        state = materialize(heard, f"{workdir}/round-{r}")
        if state.filter("moved").isEmpty():
            return state.select("id", "value")


def _drop_dead_ends(edges: DataFrame, size: int, workdir: str) -> tuple[DataFrame, int]:
    """Edges left, and their number, when every source has an edge in and every target one out."""
    for r in itertools.count(1):
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        kept = edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi")
        before = size
        edges, size = write_counted(kept, f"{workdir}/trimmed-{r}")
        if size == before:
            return edges, size


def _split_at_hub(edges: DataFrame, workdir: str) -> tuple[DataFrame, DataFrame, int]:
    """The component (``id``, ``component``) of the vertex with the most edges both in and out, and
    the edges, with their number, that can still lie within another component."""
    spark = edges.sparkSession
    onward = build_edge_store(spark, edges, f"{workdir}/onward")
    ends = onward.edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        onward.edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    degrees = ends.groupBy("id").agg(F.least(F.sum("o"), F.sum("i")).alias("n"))
    hub = materialize(degrees.orderBy(F.desc("n"), "id").limit(1).select("id"), f"{workdir}/hub")
    reversed_edges = onward.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    back = build_edge_store(spark, reversed_edges, f"{workdir}/back")
    after, before = (
        grow_from_seeds(spark, store, hub, None, RoundSnapshots(spark, f"{workdir}/{name}")).reached().select("id")
        for store, name in ((onward, "after"), (back, "before"))
    )
    sides = after.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(2)))
    sides = materialize(sides.groupBy("id").agg(F.sum("side").alias("side")), f"{workdir}/sides")
    members = sides.filter("side = 3").select("id")
    found = members.join(F.broadcast(members.agg(F.min("id").alias("component"))))
    # 0 for vertices that neither search reached.
    rest = onward.edges.select("src", "dst")
    for end in ("src", "dst"):
        side_of = sides.select(F.col("id").alias(end), F.col("side").alias(f"{end}_side"))
        rest = rest.join(side_of.hint("shuffle_hash"), end, "left").fillna(0, [f"{end}_side"]).filter(f"{end}_side < 3")
    rest, size = write_counted(rest.filter("src_side = dst_side").select("src", "dst"), f"{workdir}/outside")
    return materialize(found, f"{workdir}/found"), rest, size


def strongly_connected_components(edges: DataFrame, vertices: DataFrame, workdir: str) -> DataFrame:
    """(id, component) of every vertex in ``vertices`` (``id``): the smallest id among the vertices
    that it reaches along ``edges`` and that reach it.

    Rows of ``edges`` with a NULL end, repeats and self-loops change nothing.
    """
    found, rest, size = _split_at_hub(edges.filter("src != dst").select("src", "dst").distinct(), f"{workdir}/hub")
    for step in itertools.count(1):
        at = f"{workdir}/step-{step}"
        rest, size = _drop_dead_ends(rest, size, at)
        if not size:
            return vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        ids = rest.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        colours = spread_smallest(rest, ids.withColumn("value", F.col("id")), f"{at}/colours")
        colour_of = lambda end: colours.select(F.col("id").alias(end), F.col("value").alias(f"{end}_colour"))
        inside = rest.join(colour_of("src"), "src").join(colour_of("dst"), "dst").filter("src_colour = dst_colour")
        inside = materialize(inside.select("src", "dst"), f"{at}/inside")
        # Backwards from the vertices that named a colour: 0 for those that reach them.
        backwards = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        names = colours.select("id", F.when(F.col("id") == F.col("value"), 0).otherwise(1).alias("value"))
        members = spread_smallest(backwards, names, f"{at}/members").filter("value = 0").select("id")
        found = found.unionByName(colours.join(members, "id").select("id", F.col("value").alias("component")))
        found = materialize(found, f"{at}/found")
        taken = lambda end: members.select(F.col("id").alias(end))
        rest, size = write_counted(
            inside.join(taken("src"), "src", "left_anti").join(taken("dst"), "dst", "left_anti"), f"{at}/rest"
        )
