"""Streaming jobs over arriving points: nearest-centroid assignment and online k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import kmeans as km
from meshwork.plans.kmeans import _rounds_sql
from meshwork.runtime import fresh_dir
from meshwork.sources import tables
from meshwork.streaming.common import EpochLog, run_to_end, table_stream, with_event_time

def deduplicated_points(
    spark: SparkSession, root: str, lateness: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The point stream with repeated deliveries (same point_id) dropped.

    Without ``lateness`` the deduplication state keeps every point_id (exact for any arrival
    order); with it, state is bounded by an ``observed_at`` watermark of that delay.
    """
    stream = table_stream(spark, root, "points", max_files)
    if lateness is None:
        return stream.dropDuplicates(["point_id"])
    return with_event_time(stream, "observed_at", lateness).dropDuplicatesWithinWatermark(["point_id"])


STREAM_POINT_ASSIGNMENT_SQL = (
    _rounds_sql(1).replace(
        "SELECT row_number() OVER () AS rid, point_id, x, y FROM points",
        "SELECT row_number() OVER () AS rid, point_id, x, y FROM (SELECT DISTINCT point_id, x, y FROM points)",
    )
    + "\nSELECT point_id, cid, distance FROM a1"
)


def assign_arriving_points(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append the assignment of every new point to the table ``out`` and return it.  Calling
    again with the same two folders assigns only what has arrived since."""
    centres = km.collect_centres(tables.centroids(spark, root))
    points = km.usable_points(deduplicated_points(spark, root, max_files=max_files))
    assigned = km.assign_nearest(points.select("point_id", "x", "y"), centres)
    run_to_end(
        assigned.select("point_id", "cid", "distance").writeStream.format("parquet"), checkpoint, out
    )
    return spark.read.parquet(out)


def stream_point_assignment(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(point_id, cid, distance) of each distinct arriving point with both coordinates, against
    the fixed starting centroids (a bounded lookup compiled into the plan)."""
    return assign_arriving_points(
        spark, root, fresh_dir(spark, "point-assign"), fresh_dir(spark, "point-assign-ck"), max_files
    )


CENTRE_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def maintain_centroids(
    spark: SparkSession, root: str, table_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Bring the centroids under ``table_root`` up to date with the point stream and return them.

    Each batch assigns its distinct usable points to the current centroids and moves every
    centroid to the running mean of all points it has been given so far (n counts them); a
    centroid that has received no point yet stays where it started.  The centroid table after
    each batch is written to an epoch log, so a replayed batch recomputes from the state before
    it, and a call with the same two folders goes on where the last one stopped.
    """
    start = km.collect_centres(tables.centroids(spark, root))
    log = EpochLog(spark, table_root, CENTRE_SCHEMA)

    def state_before(epoch: int) -> list[tuple[int, float, float, int]]:
        earlier = log.read(before=epoch)
        last = earlier.agg(F.max("_epoch")).first()[0]
        if last is None:
            return [(cid, x, y, 0) for cid, x, y in start]
        rows = earlier.filter(F.col("_epoch") == last).collect()
        return sorted((int(r["cid"]), r["x"], r["y"], int(r["n"])) for r in rows)

    def apply(batch: DataFrame, epoch: int) -> None:
        state = state_before(epoch)
        centres = [(cid, x, y) for cid, x, y, _ in state]
        sums = {
            int(r["cid"]): r
            for r in km.assign_nearest(km.usable_points(batch).select("x", "y"), centres)
            .groupBy("cid")
            .agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("m"))
            .collect()
        }
        moved = []
        for cid, x, y, n in state:
            r = sums.get(cid)
            if r is None:
                moved.append((cid, x, y, n))
                continue
            total = n + int(r["m"])
            moved.append((cid, (x * n + r["sx"]) / total, (y * n + r["sy"]) / total, total))
        log.write(spark.createDataFrame(moved, CENTRE_SCHEMA), epoch)

    run_to_end(
        deduplicated_points(spark, root, max_files=max_files).select("x", "y").writeStream.foreachBatch(apply),
        checkpoint,
    )
    last = log.read().agg(F.max("_epoch")).first()[0]
    if last is None:
        return spark.createDataFrame([(c, x, y, 0) for c, x, y in start], CENTRE_SCHEMA)
    return log.read().filter(F.col("_epoch") == last).select("cid", "x", "y", "n")


def stream_kmeans_online(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(cid, x, y, n): centroids updated online, batch by batch, from the starting centroids."""
    return maintain_centroids(
        spark, root, fresh_dir(spark, "online-kmeans"), fresh_dir(spark, "online-kmeans-ck"), max_files
    )
