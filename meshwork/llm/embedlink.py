"""Near-duplicate embeddings through a forest of random-projection trees.

Every tree splits the vectors again and again by a random direction at the median; vectors close
to a split go to both sides.  Near vectors end in a common leaf of some tree almost surely, so only
vectors that share a leaf are compared, by exact cosine.  Each split parts some near vectors, so a
larger table, whose trees are deeper, gets more of them.  Split points come from a bounded sample,
and their number doesn't grow with the table; every vector is then sent to its leaves.  A node whose
sample hardly spreads along the direction is a clump of near copies and stays whole.

A pair may share leaves in several trees.  It is counted only in the first leaf it shares, so link
counts add up over leaves, and each leaf passes on one link per vector instead of all its pairs.

A clump can hold a large share of all vectors.  A leaf above ``SPLIT_ROWS`` is dealt into blocks,
and every pair of blocks is compared by a task of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.components import connected_components
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir

# Trees of a forest without splits; each level of splits adds one.
TREES = 8
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
# Half-width of the band around a split that goes to both sides, and the spread (middle half of
# the projections of unit vectors) below which a node is a clump.
SPILL = 0.015
CLUMP = 0.05
# Rows compared at a time in a leaf.
BLOCK_ROWS = 1_024
# Rows of a leaf that one task compares with each other; larger leaves are dealt into blocks.
SPLIT_ROWS = 8_192


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions and unit vectors of the usable rows: not NULL, not zero, all components finite."""
    rows = [(i, v) for i, v in enumerate(column.to_pylist()) if v and None not in v]
    size = max((len(v) for _, v in rows), default=0)
    data = np.zeros((len(rows), size))
    for k, (_, v) in enumerate(rows):
        data[k, : len(v)] = v
    with np.errstate(over="ignore", invalid="ignore"):
        # Scaling by the largest component first keeps the norm of extreme vectors finite.
        largest = np.abs(data).max(axis=1, initial=0)
        good = np.isfinite(largest) & (largest > 0)
        data = data[good] / largest[good, None]
    at = np.array([i for i, _ in rows], np.int64)[good]
    return at, data / np.linalg.norm(data, axis=1, keepdims=True)


@dataclass
class Forest:
    """Directions per tree and level, the split point of every node that the sample reaches, and
    below the last of these one split point for each further level."""

    directions: np.ndarray
    splits: list[dict[int, float]]
    deeper: list[dict[int, np.ndarray]]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) pairs; leaf ids are unique over the forest."""
        found = []
        for tree, splits in enumerate(self.splits):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            deeper, above = self.deeper[tree], np.zeros(len(vectors), np.int64)
            last_sampled = np.fromiter(deeper, np.int64, len(deeper))
            along = vectors @ self.directions[tree].T
            for level in range(along.shape[1]):
                above = np.where((above == 0) & np.isin(node, last_sampled), node, above)
                known, at = np.unique(np.where(above > 0, -above, node), return_inverse=True)
                points = [splits.get(k, np.nan) if k > 0 else deeper[-k][level] for k in known.tolist()]
                point = np.array(points)[at]
                away = along[row, level] - point
                left, right, stay = away < SPILL, away >= -SPILL, np.isnan(point)
                row = np.concatenate([row[stay], row[left], row[right]])
                above = np.concatenate([above[stay], above[left], above[right]])
                node = np.concatenate([node[stay], 2 * node[left], 2 * node[right] + 1])
            found.append((row, node * len(self.splits) + tree))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def grow_forest(sample: np.ndarray, rows: int, trees: int | None = None, seed: int = 5) -> Forest:
    """Split a sample that stands for ``rows`` vectors until leaves hold about ``LEAF_ROWS``.

    Nodes with too few sample rows to place a median, and all below them, split where their parent's
    rows would.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / LEAF_ROWS))))
    trees = TREES + depth if trees is None else trees
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, [], [])
    for tree in range(trees):
        nodes, points, deeper = {1: sample}, {}, {}
        for direction in directions[tree]:
            below = {}
            for node, members in nodes.items():
                along = members @ direction
                low, middle, high = np.percentile(along, [25, 50, 75])
                if high - low < CLUMP:
                    continue
                points[node] = float(middle)
                for child, side in ((2 * node, along < middle), (2 * node + 1, along >= middle)):
                    if side.sum() >= 16:
                        below[child] = members[side]
                    else:
                        low, middles, high = np.percentile(members @ directions[tree].T, [25, 50, 75], axis=0)
                        deeper[child] = np.where(high - low < CLUMP, np.nan, middles)
            nodes = below
        forest.splits.append(points)
        forest.deeper.append(deeper)
    return forest


def _first_shared(leaf: int, leaves: list[list[int]]) -> np.ndarray:
    """Per row, flags of the smaller leaves it is in, for leaves that hold several of the rows."""
    row = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    other = np.concatenate([np.asarray(x, np.int64) for x in leaves])
    row, other = row[other < leaf], other[other < leaf]
    known, at, n = np.unique(other, return_inverse=True, return_counts=True)
    column = np.cumsum(n > 1) - 1
    flags = np.zeros((len(leaves), int((n > 1).sum())), np.float32)
    shared = n[at] > 1
    flags[row[shared], column[at[shared]]] = 1
    return flags


def block_pairs(ids: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal rows of split leaves to pairs of blocks: (row, pair, side).

    ``blocks`` is the number of blocks of each row's leaf.  A row meets its own block on side 0,
    and every other block on side 1 or 2, where only rows of different sides are compared.
    """
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    own = ((mixed >> np.uint64(33)) % blocks.astype(np.uint64)).astype(np.int64)
    row = np.repeat(np.arange(len(ids)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low, high = np.minimum(own[row], other), np.maximum(own[row], other)
    return row, low * blocks[row] + high, np.where(low == high, 0, np.where(own[row] == low, 1, 2))


def compare_leaf(
    leaf: int, ids: np.ndarray, vectors: np.ndarray, leaves: list[list[int]], sides: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its links counted in this leaf, and the smallest id it is connected to here."""
    earlier = _first_shared(leaf, leaves)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids)
    vectors, earlier, sides = vectors[order], earlier[order], sides[order]
    for at in range(0, len(ids), BLOCK_ROWS):
        block = slice(at, at + BLOCK_ROWS)
        near = vectors[block] @ vectors.T >= cosine
        near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
        if sides.any():
            near &= sides[block, None] != sides
        counted = near & (earlier[block] @ earlier.T == 0) if earlier.shape[1] else near
        links[block] = counted.sum(axis=1)
        for i in np.nonzero(near.any(axis=1))[0]:
            joined = np.unique(group[np.append(np.nonzero(near[i])[0], at + i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return links[back], ids[order][group][back]


def large_leaves(embeddings: DataFrame, forest: Broadcast[Forest], rows: int) -> dict[int, int]:
    """Leaves with more than ``rows`` vectors and the blocks to deal them into.  There are fewer of
    them than nodes in the forest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                _, vectors = unit_vectors(batch.column("embedding").slice(start, 2_000))
                leaf, n = np.unique(forest.value.leaves(vectors)[1], return_counts=True)
                yield pa.record_batch({"leaf": pa.array(leaf), "n": pa.array(n)})

    counted = embeddings.select("embedding").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    return {row["leaf"]: -(-row["n"] // rows) for row in counted.filter(F.col("n") > rows).collect()}


def link_embeddings(embeddings: DataFrame, cosine: float = 0.9, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.  Returns per
    vector ``n_links`` and ``component_id``, the smallest ``vec_id`` reachable through links.
    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing.
    """
    spark = embeddings.sparkSession
    workdir = fresh_dir(spark, "embeddings")
    embeddings = embeddings.select("vec_id", "embedding")
    sample = embeddings.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    _, vectors = unit_vectors(sample.column("embedding").combine_chunks())
    if not len(vectors):
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    forest = spark.sparkContext.broadcast(grow_forest(vectors, embeddings.count()))
    split = spark.sparkContext.broadcast(large_leaves(embeddings, forest, split_rows))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                at, found = unit_vectors(part.column("embedding"))
                row, leaf = forest.value.leaves(found)
                order = np.argsort(row, kind="stable")
                row, leaf = row[order], leaf[order]
                own = np.split(leaf, np.nonzero(np.diff(row))[0] + 1) if len(row) else []
                ids = part.column("vec_id").to_numpy()[at]
                blocks = np.array([split.value.get(x, 1) for x in leaf.tolist()], np.int64)
                dealt, pair, side = block_pairs(ids[row], blocks)
                row, leaf = row[dealt], leaf[dealt]
                yield pa.record_batch(
                    {
                        "vec_id": pa.array(ids[row]),
                        "leaf": pa.array(leaf),
                        "pair": pa.array(pair),
                        "side": pa.array(side),
                        "leaves": pa.array([own[r] for r in row], pa.list_(pa.int64())),
                        "vector": pa.array([found[r].tobytes() for r in row], pa.binary()),
                    }
                )

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        ids = table.column("vec_id").to_numpy()
        found = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        leaves, sides = table.column("leaves").to_pylist(), table.column("side").to_numpy()
        links, smallest = compare_leaf(key[0].as_py(), ids, found, leaves, sides, cosine)
        kept = links.astype(bool) | (smallest != ids)
        yield pa.record_batch(
            {"vec_id": pa.array(ids[kept]), "links": pa.array(links[kept]), "smallest": pa.array(smallest[kept])}
        )

    placed = embeddings.mapInArrow(send, "vec_id long, leaf long, pair long, side long, leaves array<long>, vector binary")
    linked = materialize(
        placed.groupBy("leaf", "pair").applyInArrow(compare, "vec_id long, links long, smallest long"), f"{workdir}/links"
    )
    edges = linked.filter("vec_id != smallest").select(F.col("vec_id").alias("src"), F.col("smallest").alias("dst")).distinct()
    groups = connected_components(spark, edges, embeddings.select(F.col("vec_id").alias("id")), f"{workdir}/components")
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return groups.select(F.col("id").alias("vec_id"), F.col("component").alias("component_id")).join(
        counts, "vec_id", "left"
    ).select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id")
