"""Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are the leaves of one hash tree per group, in ascending order of their key, and the roots of
these trees are the leaves of a last one.  No leaf is ever sorted: each group's keys are kept as a
bitmap of its non-empty 64-bit words, with a directory of how many keys lie before each word, so a
row's place follows from counting bits.  Places then deal the digests into arrays of ``SLOTS``
neighbours, each of which is reduced to one digest, until a single one is left.

Every two neighbours are hashed together; one left over at the end is hashed alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir

# Neighbours reduced in one step, as a power of two.
SLOT_BITS = 10
SLOTS = 1 << SLOT_BITS
# Entries of the directory counted in one step, as a power of two.
DIRECTORY_BITS = 20

NO_KEY_WORD = -(1 << 57) - 1  # sorts before the word of every key


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value;
    NULL is written as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    spelled = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*spelled), 256)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["left"], d, step["right"]), 256))


def sibling_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, from the leaf upwards."""
    siblings = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _before(nodes: DataFrame, bits: int) -> DataFrame:
    """Add ``before`` to (tree, node, n): how many keys the earlier nodes of the tree hold.  Nodes
    are numbered with ``bits`` bits and counted in runs, and so are the runs."""
    last = bits <= DIRECTORY_BITS
    run = F.lit(0) if last else F.shiftright("node", DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", run).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    counted = nodes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if last:
        return counted
    runs = _before(nodes.groupBy("tree", run.alias("node")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    runs = runs.select("tree", F.col("node").alias("run"), F.col("before").alias("before_run"))
    joined = counted.withColumn("run", run).join(runs, ["tree", "run"])
    return joined.withColumn("before", F.col("before") + F.col("before_run")).drop("run", "before_run")


def _place_leaves(leaves: DataFrame, workdir: str) -> DataFrame:
    """Add ``place`` and the tree's ``total`` to (tree, key, digest, claimed)."""
    node = F.coalesce(F.shiftright("key", 6), F.lit(NO_KEY_WORD))
    bit = F.coalesce(F.col("key").bitwiseAND(63), F.lit(0)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = leaves.groupBy("tree", node.alias("node")).agg(F.bit_or(one).alias("bits"), F.count("*").alias("n"))
    words = materialize(words, f"{workdir}/bitmap")
    totals = words.groupBy("tree").agg(F.sum("n").alias("total"))
    directory = _before(words, 58).join(totals, "tree")

    found = leaves.withColumn("node", node)
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    rank = F.bit_count(F.col("bits").bitwiseAND(below))
    columns = ["tree", "key", "digest", "claimed", "total"]
    unique = F.col("n") == F.bit_count("bits")
    placed = found.join(directory.filter(unique), ["tree", "node"])
    placed = placed.select(*columns, (F.col("before") + rank).alias("place"))
    if words.filter(~unique).isEmpty():
        return placed
    # Words with a repeated key count their rows instead of their bits, equal rows as one.
    row = ["key", "digest", "claimed"]
    equal = found.groupBy("tree", "node", *row).agg(F.count("*").alias("copies"))
    earlier = Window.partitionBy("tree", "node").orderBy(*row).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    repeated = equal.withColumn("first", first).join(directory.filter(~unique), ["tree", "node"])
    first = F.col("before") + F.col("first")
    places = F.explode(F.sequence(first, first + F.col("copies") - 1))
    return placed.unionByName(repeated.select(*columns, places.alias("place")))


def _levels(digests: Column, total: Column) -> Column:
    """The digests of an array of neighbours, then of every level above up to a single one; the
    tree has ``total`` nodes on the array's own level."""

    def pairs(level: Column) -> Column:
        left = F.filter(level, lambda _, i: i % 2 == 0)
        return F.transform(
            left, lambda d, i: F.sha2(F.concat(d, F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256)
        )

    height = F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0)
    steps = F.slice(F.sequence(F.lit(1), F.lit(SLOT_BITS)), 1, F.least(height, F.lit(SLOT_BITS)))
    return F.aggregate(
        steps, F.array(digests), lambda levels, _: F.concat(levels, F.array(pairs(F.element_at(levels, -1))))
    )


def _arrays(nodes: DataFrame, path: str) -> DataFrame:
    """Deal (tree, place, total, digest, ...) into arrays of neighbours, by place."""
    others = [c for c in nodes.columns if c not in ("tree", "place", "total")]
    slot = F.col("place").bitwiseAND(SLOTS - 1).cast("int")
    dealt = nodes.groupBy("tree", F.shiftright("place", SLOT_BITS).alias("array"), "total").agg(
        F.array_sort(F.collect_list(F.struct(slot.alias("slot"), *others))).alias("nodes")
    )
    return materialize(dealt, path)


def _build(nodes: DataFrame, workdir: str) -> tuple[list[DataFrame], DataFrame]:
    """All steps of the trees over ``nodes``, lowest first, and their roots (tree, digest)."""
    steps = []
    while True:
        arrays = _arrays(nodes, f"{workdir}-{len(steps)}")
        steps.append(arrays)
        top = F.element_at(_levels(F.col("nodes.digest"), F.col("total")), -1)
        total = F.ceil(F.col("total") / SLOTS).cast("long")
        nodes = arrays.select("tree", F.col("array").alias("place"), total.alias("total"), top[0].alias("digest"))
        if nodes.filter("total > 1").isEmpty():
            return steps, nodes.select("tree", "digest")


def _paths(arrays: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``arrays`` with their paths, given (tree, array, path, ...) of the arrays."""
    carried = [c for c in above.columns if c not in ("tree", "array", "path")]
    joined = arrays.join(above, ["tree", "array"]).withColumn("levels", _levels(F.col("nodes.digest"), F.col("total")))

    def step(slot: Column, level: int) -> Column:
        index = F.shiftright(slot, level)
        sibling = F.coalesce(F.get(F.get("levels", F.lit(level)), index.bitwiseXOR(F.lit(1))), F.lit(""))
        odd = index.bitwiseAND(F.lit(1)) == 1
        none = F.lit("")
        return F.struct(F.when(odd, sibling).otherwise(none).alias("left"), F.when(odd, none).otherwise(sibling).alias("right"))

    nodes = joined.select("tree", "array", "levels", "path", *carried, F.explode("nodes").alias("node"))
    steps = F.array(*(step(F.col("node.slot"), level) for level in range(SLOT_BITS)))
    path = F.concat(F.slice(steps, F.lit(1), F.size("levels") - 1), F.col("path"))
    place = F.shiftleft("array", SLOT_BITS) + F.col("node.slot")
    others = [f.name for f in arrays.schema["nodes"].dataType.elementType if f.name != "slot"]
    return nodes.select("tree", place.alias("place"), path.alias("path"), *carried, *(f"node.{c}" for c in others))


def build_manifest(
    rows: DataFrame, group: str, key: str, digest: Column, claimed: Column | None = None
) -> DataFrame:
    """(group, key, place, digest, claimed, path, subroot, root) of every row of ``rows``.

    ``group`` names a string column (NULL is the first group), ``key`` an integer one.  ``digest``
    is a row's leaf, ``place`` its place within the group and ``path`` the siblings up to ``root``.
    ``claimed`` is carried along, for checking another version of a row with :func:`fold_path`; it
    is the leaf itself where not given.

    Rows without a key come first in their group.  Rows that share a key follow each other by
    digest, and equal rows are leaves each.  Other columns are ignored, and an empty table has an
    empty manifest.
    """
    workdir = fresh_dir(rows.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    claimed = digest if claimed is None else claimed
    leaves = rows.select(
        tree.alias("tree"), F.col(key).cast("long").alias("key"), digest.alias("digest"), claimed.alias("claimed")
    )
    steps, subroots = _build(_place_leaves(leaves, workdir), f"{workdir}/group")

    # One row a group: the last tree has few leaves, numbered in the order of their groups.
    subroots = materialize(subroots, f"{workdir}/subroots")
    numbered = subroots.withColumn("place", F.row_number().over(Window.orderBy("tree")).cast("long") - 1)
    nodes = numbered.select(
        F.lit("").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("total"), "digest",
        F.col("tree").alias("name"),
    )
    top_steps, root = _build(nodes.drop("name"), f"{workdir}/top")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    start = root.select("tree", F.lit(0).cast("long").alias("array"), no_path.alias("path"), F.col("digest").alias("root"))

    def descend(above: DataFrame, arrays: DataFrame) -> DataFrame:
        found = _paths(arrays, above)
        return found.withColumnRenamed("place", "array").drop("digest")

    top = reduce(descend, reversed(top_steps), start).select(F.col("array").alias("place"), "path", "root")
    above = numbered.join(top, "place").select(
        "tree", F.lit(0).cast("long").alias("array"), "path", F.col("digest").alias("subroot"), "root"
    )
    above = reduce(descend, reversed(steps[1:]), above)
    found = _paths(steps[0], above)
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return found.select(
        name.alias(group), F.col("key").alias(key), "place", "digest", "claimed", "path", "subroot", "root"
    )
