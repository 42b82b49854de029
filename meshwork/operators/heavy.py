"""Frequent keys of a table, counted with a mergeable sketch in one pass.

Every task keeps a fixed number of counters (Spark's ``approx_top_k``), and only these travel to be
merged, so neither memory nor shuffle grows with the number of keys.  A key's count is never too
low, and too high by at most about ``3.5 / TRACKED`` of all rows; it is exact while a table has
fewer keys than counters.  Keys within that error of nothing are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACKED = 8_000
MOST = 2_000


@dataclass
class KeyCounts:
    """How the rows of a table are spread over its keys."""

    rows: int
    distinct: int
    frequent: dict[int, int]

    @property
    def typical(self) -> float:
        """Mean count of the keys that aren't among the frequent ones; 0 when there are none."""
        others = self.distinct - len(self.frequent)
        left = self.rows - sum(self.frequent.values())
        return left / others if others > 0 and left > 0 else 0.0


def count_keys(*keys: tuple[DataFrame, str | Column]) -> list[KeyCounts]:
    """:class:`KeyCounts` of each (table, key), all in one job; NULL keys don't count."""
    sketches = [
        table.select((F.col(key) if isinstance(key, str) else key).alias("key")).filter("key IS NOT NULL").agg(
            F.lit(number).alias("table"),
            F.count("key").alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("key", 14)).alias("distinct"),
            F.expr(f"approx_top_k(key, {MOST}, {TRACKED})").alias("top"),
        )
        for number, (table, key) in enumerate(keys)
    ]
    counted = []
    for row in sorted(reduce(DataFrame.unionByName, sketches).collect(), key=lambda row: row["table"]):
        frequent = {item["item"]: item["count"] for item in row["top"] or []}
        complete = sum(frequent.values()) == row["rows"]
        counted.append(KeyCounts(row["rows"], len(frequent) if complete else row["distinct"], frequent))
    return counted
