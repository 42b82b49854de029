"""Assemble one-row reports from separately computed scalars without joining them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row.

    The parts are stacked with ``unionByName(allowMissingColumns=True)`` and folded with ``max``;
    each column has one non-NULL value, so no join (and no cross product) is needed.  Column
    order follows ``parts``.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])
