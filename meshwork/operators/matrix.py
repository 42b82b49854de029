"""Sparse matrix products over coordinate entries (``i``, ``j``, ``v``).

The product joins M's column index to N's row index and sums the products per output cell.
Spark plans the multiply and a partial ``sum`` in the same stage as the join, so the partial
products are never stored.  No shape is checked; entries without a partner index vanish and a
cell whose products sum to zero is still returned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.combine import single_row
from meshwork.operators.heavy import count_keys


def operands(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(M, N) from a table with ``matrix_name``; rows with NULL v are ignored."""
    usable = entries.filter(F.col("v").isNotNull())
    m = usable.filter(F.col("matrix_name") == "M").select("i", "j", "v")
    n = usable.filter(F.col("matrix_name") == "N").select("i", "j", "v")
    return m, n


def products_per_index(m: DataFrame, n: DataFrame) -> DataFrame:
    """(k, cm, cn): entries of M and of N on every inner index that both have; they form
    ``cm * cn`` products."""
    m_keys = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("cm"))
    n_keys = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("cn"))
    return m_keys.join(n_keys, "k")


def hot_indices(m: DataFrame, n: DataFrame, parts: int) -> list[tuple[int, int, int]]:
    """(k, rows, cols): inner indices that form more than one ``parts``-th of all products, with
    the grid of ``rows x cols`` blocks to cut their products into.

    There are fewer than ``parts`` such indices.  The grid gives every block about ``total /
    parts`` products and cuts the longer side more often.  The counts come from a sketch of each
    side, which one job takes in one pass; they steer how even the tasks are, never the result.
    """
    left, right = count_keys((m, "j"), (n, "i"))
    counts = {
        k: (left.frequent.get(k, left.typical), right.frequent.get(k, right.typical))
        for k in left.frequent.keys() | right.frequent.keys()
    }
    others = max(0, min(left.distinct, right.distinct) - len(counts))
    total = sum(cm * cn for cm, cn in counts.values()) + others * left.typical * right.typical
    hot = []
    for k, (cm, cn) in sorted(counts.items()):
        blocks = math.ceil(parts * cm * cn / total) if total else 0
        if blocks > 1:
            rows = min(math.ceil(cm), max(1, math.ceil(math.sqrt(blocks * cm / cn))))
            hot.append((k, rows, min(math.ceil(cn), math.ceil(blocks / rows))))
    return hot


def partial_products(m: DataFrame, n: DataFrame) -> DataFrame:
    """(i, k, j, v): one row per M entry (i, k, a) and N entry (k, j, b), with v = a * b.

    A hot inner index is cut into a grid of blocks (see :func:`hot_indices`): an M entry has one
    grid row and is repeated for every grid column, an N entry the other way round, so each pair
    meets in exactly one block and the index's products are formed by many tasks.
    """
    spark = m.sparkSession
    left = m.select("i", F.col("j").alias("k"), F.col("v").alias("a"))
    right = n.select(F.col("i").alias("k"), "j", F.col("v").alias("b"))
    product = (F.col("a") * F.col("b")).alias("v")
    grid = hot_indices(m, n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if not grid:
        return left.join(right, "k").select("i", "k", "j", product)
    hot = F.broadcast(spark.createDataFrame(grid, "k long, rows int, cols int"))

    def blocks(entries: DataFrame, other: str, own: str, fixed: str, spread: str) -> DataFrame:
        every = F.sequence(F.lit(0), F.coalesce(F.col(spread), F.lit(1)) - 1)
        mine = F.coalesce(F.pmod(F.xxhash64(other), F.col(fixed)), F.lit(0)).cast("int")
        return entries.join(hot, "k", "left").select(
            "k", other, own, mine.alias(f"_{fixed}"), F.explode(every).alias(f"_{spread}")
        )

    left = blocks(left, "i", "a", "rows", "cols")
    right = blocks(right, "j", "b", "cols", "rows")
    return left.join(right, ["k", "_rows", "_cols"]).select("i", "k", "j", product)


def sum_cells(entries: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """One row per key with the sum of its values (zero sums kept)."""
    return entries.groupBy(*keys).agg(F.sum("v").alias("v"))


def matmul(m: DataFrame, n: DataFrame) -> DataFrame:
    """(i, j, v): the sparse product M x N."""
    return sum_cells(partial_products(m, n).select("i", "j", "v"))


def product_summary(m: DataFrame, n: DataFrame) -> DataFrame:
    """One row: m_entries, n_entries, inner_keys, products, cells, total.

    The per-index counts of both sides are joined once; products per shared index is the
    product of the two counts, so the full product is never formed for the count.
    """
    shared = products_per_index(m, n)
    cells = matmul(m, n)
    return single_row(
        [
            m.agg(F.count(F.lit(1)).alias("m_entries")),
            n.agg(F.count(F.lit(1)).alias("n_entries")),
            shared.agg(
                F.count(F.lit(1)).alias("inner_keys"),
                F.coalesce(F.sum(F.col("cm") * F.col("cn")), F.lit(0)).cast("bigint").alias("products"),
            ),
            cells.agg(
                F.count(F.lit(1)).alias("cells"),
                F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"),
            ),
        ]
    )
