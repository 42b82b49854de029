"""Graph building blocks over adjacency lines and edge lists.

Adjacency lines carry ``vertex_id`` and an ``adjacent`` array; a vertex may have several lines,
whose edges are merged.  Edge lists carry ``src`` and ``dst``.  Labels are BIGINT cluster ids
with ``-1`` meaning unassigned; every id from 0 up is a valid vertex and seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNASSIGNED = -1


def adjacency_to_edges(adj: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """(src, dst, *keep): one edge per neighbour entry; repeats and self-loops each give a row,
    empty lists give none."""
    kept = [c for c in keep if c in adj.columns]
    return adj.select(
        F.col("vertex_id").alias("src"), F.explode("adjacent").alias("dst"), *kept
    )


def graph_edges_of(adj: DataFrame) -> DataFrame:
    """(src, dst) edges of an adjacency table (the edge multiset of all lines)."""
    return adjacency_to_edges(adj, keep=())


def add_self_loops(adj: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges plus one ``id -> id`` edge per adjacency line, so a vertex without neighbours still
    appears in the edge list (duplicates kept).  Line columns that ``edges`` carries, such as
    ``line_id``, are filled for the loops too."""
    kept = [c for c in edges.columns if c not in ("src", "dst")]
    loops = adj.select(F.col("vertex_id").alias("src"), F.col("vertex_id").alias("dst"), *kept)
    return edges.select("src", "dst", *kept).unionByName(loops)


def line_vertices(adj: DataFrame) -> DataFrame:
    """(id): distinct vertices that have at least one line."""
    return adj.select(F.col("vertex_id").alias("id")).distinct()


def all_vertices(adj: DataFrame) -> DataFrame:
    """(id): distinct vertices with a line or named as a neighbour."""
    heads = adj.select(F.col("vertex_id").alias("id"))
    tails = adj.select(F.explode("adjacent").alias("id"))
    return heads.unionByName(tails).distinct()


def adjacency_vertex_set(adj: DataFrame) -> DataFrame:
    """(id, has_line, n_lines, out_edges, in_edges) for every vertex of the adjacency graph."""
    heads = adj.select(
        F.col("vertex_id").alias("id"),
        F.lit(1).cast("bigint").alias("n_lines"),
        F.size("adjacent").cast("bigint").alias("out_edges"),
        F.lit(0).cast("bigint").alias("in_edges"),
    )
    tails = adj.select(
        F.explode("adjacent").alias("id"),
        F.lit(0).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("out_edges"),
        F.lit(1).cast("bigint").alias("in_edges"),
    )
    return (
        heads.unionByName(tails)
        .groupBy("id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("out_edges").alias("out_edges"),
            F.sum("in_edges").alias("in_edges"),
        )
        .select(
            "id",
            (F.col("n_lines") > 0).alias("has_line"),
            "n_lines",
            "out_edges",
            "in_edges",
        )
    )


def select_seeds(
    lines: DataFrame,
    k: int,
    group: str | None = "file_id",
    order_by: Sequence[str] = ("line_no", "line_id"),
    id_col: str = "vertex_id",
) -> DataFrame:
    """(group, id): distinct vertices of the first ``k`` lines of each group; with
    ``group=None``, (id) of the first ``k`` lines overall.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before the shuffle, so
    each task forwards at most ``k`` lines per group and no task sorts a whole file; the overall
    form is a per-task top-k merged by ``limit``.  Ties in ``order_by`` are broken by the
    remaining columns, so the result never depends on splits.
    """
    order = [F.col(c).asc() for c in order_by if c in lines.columns]
    if group is None:
        return lines.orderBy(*order).limit(k).select(F.col(id_col).alias("id")).distinct()
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (
        lines.withColumn("_rank", rank)
        .filter(F.col("_rank") <= k)
        .select(F.col(group), F.col(id_col).alias("id"))
        .distinct()
    )


def initial_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, cluster): a seed is labelled with its own id, every other vertex with -1."""
    seed_ids = seeds.select("id").distinct().withColumn("_seed", F.lit(True))
    return vertices.join(seed_ids, "id", "left").select(
        "id",
        F.when(F.col("_seed"), F.col("id")).otherwise(F.lit(UNASSIGNED)).cast("bigint").alias("cluster"),
    )


def send_labels(state: DataFrame, adj: DataFrame) -> DataFrame:
    """Messages (id, cluster, depth) of one hop: every labelled vertex offers its label, one hop
    deeper, once per neighbour entry of its lines.

    Lines are joined whole and unfolded afterwards, so a vertex with very many neighbours is a
    few rows in the shuffle.
    """
    senders = state.filter(F.col("cluster") != UNASSIGNED).select(
        F.col("id").alias("vertex_id"), "cluster", (F.col("depth") + 1).alias("depth")
    )
    return adj.select("vertex_id", "adjacent").join(senders, "vertex_id").select(
        F.explode("adjacent").alias("id"), "cluster", "depth"
    )


def merge_max_label(messages: DataFrame) -> DataFrame:
    """(id, cluster): the largest label received by each vertex."""
    return messages.groupBy("id").agg(F.max("cluster").alias("cluster"))


def merge_nearest_label(messages: DataFrame) -> DataFrame:
    """(id, cluster, depth): the smallest depth received, and the largest label at that depth."""
    best = F.min(F.struct(F.col("depth"), (-F.col("cluster")).alias("neg")))
    return (
        messages.groupBy("id")
        .agg(best.alias("b"))
        .select("id", (-F.col("b.neg")).alias("cluster"), F.col("b.depth").alias("depth"))
    )


def adopt_labels(state: DataFrame, merged: DataFrame, how: str = "left") -> DataFrame:
    """Keep an existing label, otherwise take the merged message; ``depth`` goes with the label
    when ``state`` has it.

    ``inner`` drops vertices with no message, ``left`` keeps them unchanged, ``full`` also adds
    vertices that only appear in ``merged``.
    """
    payload = ["cluster", "depth"] if "depth" in state.columns else ["cluster"]
    old = state.select("id", F.struct(*payload).alias("_old"))
    new = merged.select("id", F.struct(*payload).alias("_msg"))
    label = F.when(F.col("_old.cluster") != UNASSIGNED, F.col("_old")).otherwise(
        F.coalesce(F.col("_msg"), F.col("_old"))
    )
    return old.join(new, "id", how).select("id", *[label[c].alias(c) for c in payload])


def cluster_sizes(state: DataFrame) -> DataFrame:
    """(cluster, size): vertices per label, -1 included."""
    return state.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
