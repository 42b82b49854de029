"""Seeded graph partitioning: breadth-first search, pruning and keep-every-vertex label spreading.

Edges follow their direction and labels advance one hop per round.

* **Frontier loop** (:func:`grow_from_seeds`) -- the vertices first reached in round ``r`` are
  the targets of the round ``r-1`` frontier that were not reached before; each takes the largest
  label among its frontier in-neighbours.  A still-unlabelled vertex can only hear from vertices
  labelled in the previous round, so this equals resending every label every round, but each
  round only touches the frontier's out-edges.  When few vertices are left without a label, the
  round is turned around: they ask the frontier, and only edges that lead to them are followed.  The label is the largest seed id among the seeds
  nearest to the vertex, and the round number is its hop distance.
* **Pruning loop** (:func:`pruning_partition`) -- a vertex survives a round only if it has an
  in-neighbour among the survivors.  Each vertex keeps count of these, and only vertices that just
  dropped out or just got a label tell their neighbours.

Edges are kept in an :class:`~meshwork.operators.edgestore.EdgeStore` (bucketed once, hot sources
salted), so a round shuffles only the senders.  Every round is written as a durable snapshot (:class:`~meshwork.sources.snapshots.RoundSnapshots`)
under the session's checkpoint folder, which cuts the lineage and lets a stopped job resume.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators.graph import (
    UNASSIGNED,
    initial_labels,
)
from meshwork.operators.edgestore import EdgeStore, build_edge_store
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir
from meshwork.sources.snapshots import RoundSnapshots


# Edges that turning a round around must save, to be worth a pass over the edges' targets.
LEAST_SAVING = 5_000_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) pairs; parallel edges do not change who hears from whom."""
    return edges.select("src", "dst").distinct()


@dataclass
class Frontier:
    """Result of a frontier loop: its snapshots and the last round written."""

    snapshots: RoundSnapshots
    last_round: int
    turned: list[int]  # rounds in which the unlabelled vertices asked the frontier

    def reached(self) -> DataFrame:
        """(id, cluster, depth) of every vertex reached, seeds at depth 0."""
        return self.snapshots.read_up_to(self.last_round)


def grow_from_seeds(
    spark: SparkSession,
    edges: EdgeStore,
    seeds: DataFrame,
    max_rounds: int | None,
    snapshots: RoundSnapshots,
    stop_after: int | None = None,
    least_saving: int = LEAST_SAVING,
) -> Frontier:
    """Multi-source breadth-first growth from ``seeds`` (column ``id``), one hop per round.

    Round 0 holds the distinct seeds labelled with their own id.  With ``max_rounds=None`` the
    loop runs until a round reaches no new vertex.  If complete snapshots already exist under
    ``snapshots`` the loop resumes after the latest one; rounds beyond ``max_rounds`` are unused.  ``stop_after`` ends the run once that
    round is durable (used to stop a job part-way).

    A round is turned around when that is estimated to save at least ``least_saving`` edges and the
    unlabelled vertices are few enough to broadcast.
    """
    latest = snapshots.latest()
    if latest is None:
        start = seeds.select("id").distinct().select(
            "id", F.col("id").alias("cluster"), F.lit(0).alias("depth")
        )
        size = reached = snapshots.write_counted(start, 0)
        latest = 0
    else:
        latest = latest if max_rounds is None else min(latest, max_rounds)
        size, reached = snapshots.read(latest).count(), snapshots.read_up_to(latest).count()
    r = latest
    unlabelled, turned = None, []
    while (max_rounds is None or r < max_rounds) and (stop_after is None or r < stop_after):
        if size == 0:
            break
        frontier = snapshots.read(r)
        reached_ids = snapshots.read_up_to(r).select("id")
        left = max(0, edges.targets - reached)
        followed, asked = size / max(1, edges.sources), left / max(1, edges.targets)
        if (followed - asked) * edges.rows >= least_saving and edges.fits_broadcast(spark, left):
            if unlabelled is None:
                unlabelled = edges.edges.select(F.col("dst").alias("id")).distinct()
            unlabelled = materialize(
                unlabelled.join(reached_ids, "id", "left_anti"), fresh_dir(spark, "unlabelled")
            )
            turned.append(r + 1)
            messages = edges.towards(unlabelled).out_edges(frontier.select("id", "cluster"))
            new = messages.groupBy(F.col("dst").alias("id")).agg(F.max("cluster").alias("cluster"))
        else:
            messages = edges.out_edges(frontier.select("id", "cluster"))
            new = messages.groupBy(F.col("dst").alias("id")).agg(F.max("cluster").alias("cluster"))
            new = new.join(reached_ids, "id", "left_anti")
        size = snapshots.write_counted(new.withColumn("depth", F.lit(r + 1)), r + 1)
        reached += size
        r += 1
    return Frontier(snapshots, r, turned)


def bfs_assignment(line_ids: DataFrame, reached: DataFrame) -> DataFrame:
    """(id, cluster, depth) for vertices with a line or reached; unreached get -1 and NULL."""
    return line_ids.join(reached, "id", "full").select(
        "id",
        F.coalesce(F.col("cluster"), F.lit(UNASSIGNED)).cast("bigint").alias("cluster"),
        F.col("depth").cast("int").alias("depth"),
    )


def keep_every_vertex(vertices: DataFrame, reached: DataFrame) -> DataFrame:
    """(id, cluster) for every vertex; unreached ones keep -1."""
    return vertices.join(reached.select("id", "cluster"), "id", "left").select(
        "id", F.coalesce(F.col("cluster"), F.lit(UNASSIGNED)).cast("bigint").alias("cluster")
    )


def pruning_partition(
    spark: SparkSession,
    line_ids: DataFrame,
    edges: EdgeStore,
    seeds: DataFrame,
    rounds: int,
    snapshots: RoundSnapshots,
) -> int:
    """Label propagation in which a vertex without a message from a survivor drops out.

    Round 0 is the initial labelling of the vertices that have a line.  In each round survivors
    that have another survivor's edge stay, keep a label other than -1, and otherwise take the
    largest label among these neighbours.  Returns the last round written; round ``r`` is
    ``snapshots.read(r)``.  The loop never stops early, because vertices keep dropping out after
    the labels settle.

    ``heard`` counts the surviving in-neighbours of each vertex and ``since`` is the round of its
    label.  A neighbour labelled earlier than in the last round has been heard already, so a round's
    messages follow the vertices that changed, not the edges.
    """
    latest = snapshots.latest()
    if latest is None:
        in_edges = edges.out_edges(line_ids.select("id")).groupBy(F.col("dst").alias("id")).agg(
            F.count(F.lit(1)).alias("heard")
        )
        start = initial_labels(line_ids, seeds).join(in_edges, "id", "left")
        snapshots.write(
            start.select("id", "cluster", F.coalesce("heard", F.lit(0)).alias("heard"), F.lit(0).alias("since")), 0
        )
        latest = 0
    for r in range(latest + 1, rounds + 1):
        state = snapshots.read(r - 1)
        merged = pruning_news(state, snapshots.read(r - 2) if r > 1 else None, edges, r)
        told = state.join(merged, "id", "left").withColumn("heard", F.col("heard") - F.coalesce("lost", F.lit(0)))
        is_new = (F.col("cluster") == UNASSIGNED) & F.col("label").isNotNull()
        snapshots.write(
            told.filter("heard > 0").select(
                "id",
                F.when(is_new, F.col("label")).otherwise(F.col("cluster")).alias("cluster"),
                "heard",
                F.when(is_new, r).otherwise(F.col("since")).alias("since"),
            ),
            r,
        )
    return max(latest, rounds)


def pruning_news(state: DataFrame, before: DataFrame | None, edges: EdgeStore, r: int) -> DataFrame:
    """(id, label, lost): what round ``r`` of the pruning loop tells each vertex: the largest label
    that an in-neighbour got in the last round, and how many of them dropped out in it."""
    news = state.filter((F.col("since") == r - 1) & (F.col("cluster") != UNASSIGNED)).select(
        "id", F.col("cluster").alias("label"), F.lit(0).alias("lost")
    )
    if before is not None:
        dropped = before.select("id").join(state.select("id"), "id", "left_anti")
        news = news.unionByName(dropped.select("id", F.lit(None).cast("long").alias("label"), F.lit(1).alias("lost")))
    return edges.out_edges(news).groupBy(F.col("dst").alias("id")).agg(
        F.max("label").alias("label"), F.sum("lost").alias("lost")
    )


def propagate(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame | EdgeStore,
    initial: Column,
    send: Callable[[], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    rounds: int | None,
    snapshots: RoundSnapshots | None = None,
    initial_message: Column | None = None,
    resend: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Repeated neighbour aggregation over a vertex table.

    ``vertices`` has an ``id`` column; ``initial`` gives each vertex its starting ``value``.  An
    ``initial_message`` passes through ``update`` at every vertex before round 1.
    Each round every vertex sends ``send()`` (an expression over its ``id`` and ``value``, and the
    payload of the edge) along its out-edges, each receiver folds its messages with the aggregate ``merge(msg)``, and
    ``update(value, merged)`` gives its new value.  A vertex without messages keeps its value.
    Every round is written to a snapshot, so the plan does not grow with the round count.

    ``resend(old, new)`` tells whether a vertex must send again after its value went from old to
    new; settled vertices then send nothing, and the loop ends when all are, with ``rounds=None``
    only then.  Use it where hearing a message once is enough, as with ``max`` or the union of
    sets: a merged message that was heard before must leave the value as it is.
    """
    if rounds is None and resend is None:
        raise ValueError("a loop without a number of rounds needs a resend rule to end")
    if snapshots is None:
        snapshots = RoundSnapshots(spark, fresh_dir(spark, "propagate"))
    if not isinstance(edges, EdgeStore):
        edges = build_edge_store(spark, edges, snapshots.root + "/edges")
    start = vertices.select("id", initial.alias("value"))
    if initial_message is not None:
        start = start.select("id", update(F.col("value"), initial_message).alias("value"))
    state = snapshots.write(start.withColumn("sends", F.lit(True)), 0)
    for r in itertools.count(1) if rounds is None else range(1, rounds + 1):
        senders = state.filter("sends").drop("sends")
        messages = edges.out_edges(senders).select(F.col("dst").alias("id"), send().alias("msg"))
        merged = messages.groupBy("id").agg(merge(F.col("msg")).alias("merged"))
        updated = F.when(F.col("merged").isNull(), F.col("value")).otherwise(update(F.col("value"), F.col("merged")))
        nxt = state.join(merged, "id", "left").select("id", "value", updated.alias("new"))
        sends = F.lit(True) if resend is None else F.coalesce(resend(F.col("value"), F.col("new")), F.lit(True))
        sending = snapshots.write_counted(
            nxt.select("id", F.col("new").alias("value"), sends.alias("sends")), r, F.col("sends")
        )
        state = snapshots.read(r)
        if sending == 0:
            break
    return state.drop("sends")


def label_spreading_rules() -> tuple[Callable[[], Column], Callable[[Column], Column], Callable[[Column, Column], Column]]:
    """send/merge/update for keep-every-vertex spreading: largest label wins, labels stay."""

    def send() -> Column:
        return F.col("value")

    def merge(msg: Column) -> Column:
        return F.max(msg)

    def update(value: Column, merged: Column) -> Column:
        return F.when(value != UNASSIGNED, value).otherwise(merged)

    return send, merge, update


def _label_votes(edges: EdgeStore, state: DataFrame) -> DataFrame:
    """(id, best, held): per vertex the most votes with their label, and the votes for its own."""
    votes = (
        edges.out_edges(state)
        .groupBy(F.col("dst").alias("id"), F.col("label"))
        .agg(F.sum("w").alias("votes"))
        .join(state.withColumnRenamed("label", "own"), "id")
    )
    return votes.groupBy("id").agg(
        F.max(F.struct("votes", (-F.col("label")).alias("neg"))).alias("best"),
        F.sum(F.when(F.col("label") == F.col("own"), F.col("votes")).otherwise(0)).alias("held"),
    )


def label_propagation_communities(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    joint_rounds: int,
    snapshots: RoundSnapshots,
) -> DataFrame:
    """(id, community): seedless label propagation over the undirected graph.

    Every vertex starts with its own id and adopts the label that most of its neighbours carry
    (parallel edges weigh more, self-loops are ignored, ties go to the smallest label) when that
    label has more votes than its own; a vertex without neighbours keeps its own.  The loop ends
    when no vertex wants to change.

    In the first ``joint_rounds`` rounds all of them change at once, which is fast but can swing
    to and fro.  After that a vertex waits while a neighbour that also wants to change has a
    higher priority, drawn anew each round.  No two neighbours then change together, so every change
    adds to the weight of edges within communities, and the loop must end.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    weighted = build_edge_store(
        spark, both.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")), snapshots.root + "/links"
    )
    wishes = RoundSnapshots(spark, snapshots.root + "/wishes")
    state = snapshots.write(vertices.select("id", F.col("id").alias("label")), 0)
    for r in itertools.count(1):
        priority = F.struct(F.xxhash64("id", F.lit(r)), "id").alias("priority")
        wanted = _label_votes(weighted, state).filter(F.col("best.votes") > F.col("held"))
        if not wishes.write_counted(wanted.select("id", (-F.col("best.neg")).alias("wish"), priority), r):
            return state.select("id", F.col("label").alias("community"))
        moves = wishes.read(r)
        if r > joint_rounds:
            rivals = weighted.out_edges(moves.select("id", "priority")).groupBy(F.col("dst").alias("id")).agg(
                F.max("priority").alias("rival")
            )
            moves = moves.join(rivals, "id", "left").filter("rival IS NULL OR priority > rival")
        state = snapshots.write(
            state.join(moves.select("id", "wish"), "id", "left").select("id", F.coalesce("wish", "label").alias("label")), r
        )
