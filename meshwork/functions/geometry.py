"""Distance and nearest-centre computations for two-dimensional points.

The nearest centre is the one at the smallest ``sqrt(dx^2 + dy^2)``; a tie goes to the smallest
cid.  The square root is kept because it can round two different squared distances to the same
value, which then counts as a tie.

The assignment runs as ``mapInPandas`` over Arrow batches with NumPy broadcasting.  Built-in
expressions are slower here: a literal centre array with ``transform``/``array_min`` is evaluated
without code generation, and per-centre ``least``/``CASE`` expressions must be recompiled every
k-means round because the centres change.  NumPy's elementwise subtract, multiply, add and
``sqrt`` round exactly like the JVM's, so the results are the same.

Points are compared in groups of neighbours.  A centre that is farther from a group's bounding box
than some other centre is from the box's farthest corner can't be nearest to any of its points, so
most points skip most centres, and none of the skipped ones could have won or tied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Centre = tuple[int, float, float]

# Up to so many centres are compared with every point: finding out which to skip costs more.
FEW_CENTRES = 256
# Points in a group of neighbours, and centres compared with it at a time.
ROW_CHUNK = 128
CENTRE_BLOCK = 2048
# Relative allowance for rounding when a centre is skipped.
ROUNDING = 1e-9


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """dx^2 + dy^2 in double precision."""
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy


def euclidean(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt(dx^2 + dy^2) in double precision."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def neighbour_groups(px: np.ndarray, py: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in groups of at most ``ROW_CHUNK`` that lie close together: strips
    along x, each cut along y."""
    strips = max(1, round((len(px) / ROW_CHUNK) ** 0.5))
    strip = np.empty(len(px), np.int64)
    strip[np.argsort(px, kind="stable")] = np.arange(len(px)) * strips // max(1, len(px))
    order = np.lexsort((py, strip))
    return [order[at : at + ROW_CHUNK] for at in range(0, len(order), ROW_CHUNK)]


def possible_centres(px: np.ndarray, py: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Positions of the centres that may be nearest to one of the points; all of them where a
    coordinate isn't finite."""
    box = np.array([[px.min(), px.max()], [py.min(), py.max()]])
    if not np.isfinite(box).all():
        return np.arange(len(cx))
    centres = np.stack([cx, cy])
    near = np.clip(centres, box[:, :1], box[:, 1:]) - centres
    far = np.maximum(abs(centres - box[:, :1]), abs(centres - box[:, 1:]))
    reach = (far * far).sum(axis=0).min() * (1 + ROUNDING)
    return np.flatnonzero(~((near * near).sum(axis=0) > reach))


def nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add ``cid``, ``distance`` and ``squared`` (the squared distance) of each point's nearest
    centre.  ``points`` needs non-NULL ``x`` and ``y``; ``centres`` must be sorted by cid.

    Each group of neighbouring points is compared with blocks of ``CENTRE_BLOCK`` of its possible
    centres, keeping the running best; ``argmin`` returns the first minimum and
    a later block only wins when strictly nearer, so a tie keeps the smallest cid.  The centre
    set travels with the task closure; it is the model being fitted, one row per centre.  With
    no centres the three columns are NULL.
    """
    if not centres:
        return points.select(
            *points.columns,
            F.lit(None).cast("bigint").alias("cid"),
            F.lit(None).cast("double").alias("distance"),
            F.lit(None).cast("double").alias("squared"),
        )
    ids = np.array([c for c, _, _ in centres], dtype=np.int64)
    cx = np.array([c[1] for c in centres], dtype=np.float64)
    cy = np.array([c[2] for c in centres], dtype=np.float64)
    schema = T.StructType(
        points.schema.fields
        + [
            T.StructField("cid", T.LongType()),
            T.StructField("distance", T.DoubleType()),
            T.StructField("squared", T.DoubleType()),
        ]
    )

    def nearest_in(px: np.ndarray, py: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.arange(len(px))
        best_d = np.full(len(px), np.inf)
        best_s = np.full(len(px), np.inf)
        best_k = np.zeros(len(px), dtype=np.int64)
        for start in range(0, len(possible), CENTRE_BLOCK):
            block = possible[start : start + CENTRE_BLOCK]
            dx = px[:, None] - cx[None, block]
            dy = py[:, None] - cy[None, block]
            sq = dx * dx + dy * dy
            d = np.sqrt(sq)
            k = np.argmin(d, axis=1)
            better = d[rows, k] < best_d
            best_d = np.where(better, d[rows, k], best_d)
            best_s = np.where(better, sq[rows, k], best_s)
            best_k = np.where(better, block[k], best_k)
        return ids[best_k], best_d, best_s

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            px = batch["x"].to_numpy(dtype=np.float64)
            py = batch["y"].to_numpy(dtype=np.float64)
            cid, distance, squared = np.zeros(len(px), np.int64), np.zeros(len(px)), np.zeros(len(px))
            few = len(ids) <= FEW_CENTRES
            groups = np.split(np.arange(len(px)), range(4096, len(px), 4096)) if few else neighbour_groups(px, py)
            for group in groups:
                gx, gy = px[group], py[group]
                possible = np.arange(len(ids)) if few else possible_centres(gx, gy, cx, cy)
                cid[group], distance[group], squared[group] = nearest_in(gx, gy, possible)
            yield batch.assign(cid=cid, distance=distance, squared=squared)

    return points.mapInPandas(nearest, schema)
