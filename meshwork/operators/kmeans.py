"""Lloyd's k-means in two dimensions from given starting centroids.

Each round is one pass over the points: every point is assigned to its nearest centroid by an
expression compiled from the current centroids (no join, no shuffle of the points; see
:func:`meshwork.functions.geometry.nearest_centre`), and one ``groupBy(cid)`` with partial
aggregation returns per-centroid sums, counts and squared-distance cost.  Only those ``k`` rows come back to the driver, where they become the next
centroids.  Ties go to the smallest cid; a centroid that receives no point disappears; cids are
kept from round to round.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.functions.geometry import Centre, nearest_centre

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.LongType(), False),
        T.StructField("x", T.DoubleType(), False),
        T.StructField("y", T.DoubleType(), False),
        T.StructField("n", T.LongType(), False),
    ]
)

def usable_points(points: DataFrame) -> DataFrame:
    """Rows whose x and y are both present; repeated rows stay (each counts)."""
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def collect_centres(centroids: DataFrame) -> list[Centre]:
    """The starting centroids as (cid, x, y), ordered by cid."""
    rows = centroids.select("cid", "x", "y").orderBy("cid").collect()
    return [(int(r["cid"]), float(r["x"]), float(r["y"])) for r in rows]


def assign_nearest(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add ``cid`` and ``distance`` of the nearest centre (ties to the smallest cid)."""
    return nearest_centre(points, sorted(centres))


def update_centroids(assigned: DataFrame) -> DataFrame:
    """(cid, x, y, n, cost): mean position, point count and squared-distance sum per centroid."""
    return assigned.groupBy("cid").agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count(F.lit(1)).alias("n"),
        F.sum("squared").alias("cost"),
    )


@dataclass
class RoundResult:
    round: int
    k: int
    cost: float
    centres: list[Centre]
    counts: dict[int, int]


@dataclass
class KMeansRun:
    rounds: list[RoundResult] = field(default_factory=list)

    @property
    def final(self) -> RoundResult:
        return self.rounds[-1]


def lloyd_round(points: DataFrame, centres: list[Centre], round_no: int) -> RoundResult:
    """One assignment and update; returns the moved centroids of the non-empty clusters."""
    rows = update_centroids(assign_nearest(points.select("x", "y"), centres)).collect()
    rows = sorted(rows, key=lambda r: r["cid"])
    return RoundResult(
        round=round_no,
        k=len(centres),
        cost=float(sum(r["cost"] for r in rows)),
        centres=[(int(r["cid"]), float(r["x"]), float(r["y"])) for r in rows],
        counts={int(r["cid"]): int(r["n"]) for r in rows},
    )


def moved_centres(before: list[Centre], after: list[Centre], tolerance: float) -> list[int]:
    """cids in ``after`` that lie more than ``tolerance`` from their place in ``before``, in x or y."""
    old = {cid: (x, y) for cid, x, y in before}
    return [
        cid for cid, x, y in after
        if abs(x - old[cid][0]) > tolerance or abs(y - old[cid][1]) > tolerance
    ]


def run_kmeans(
    points: DataFrame,
    centres: list[Centre],
    rounds: int | None = 5,
    tolerance: float | None = None,
) -> KMeansRun:
    """Run Lloyd rounds; with ``tolerance`` stop after the first round that moves no centroid
    by more than ``tolerance`` in either coordinate (``rounds`` is then the cap, None for none).

    The points are persisted for the loop (memory and disk) and released afterwards.
    """
    usable = usable_points(points).select("x", "y").persist()
    try:
        run = KMeansRun()
        current = centres
        for r in itertools.count(1) if rounds is None else range(1, rounds + 1):
            result = lloyd_round(usable, current, r)
            run.rounds.append(result)
            if tolerance is not None and not moved_centres(current, result.centres, tolerance):
                break
            current = result.centres
            if not current:
                break
        return run
    finally:
        usable.unpersist()


def centres_frame(spark: SparkSession, result: RoundResult) -> DataFrame:
    """(cid, x, y, n) of a round's moved centroids."""
    rows = [(cid, x, y, result.counts[cid]) for cid, x, y in result.centres]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)
