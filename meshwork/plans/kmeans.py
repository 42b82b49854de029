"""K-means jobs over the point set: assignments, Lloyd rounds, costs, text output, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import kmeans as km
from meshwork.operators.combine import single_row
from meshwork.runtime import fresh_dir
from meshwork.sources import files, sinks, tables

_POINTS_SQL = """
WITH pts AS (SELECT row_number() OVER () AS rid, point_id, x, y FROM points
             WHERE x IS NOT NULL AND y IS NOT NULL)
"""


def _assign_sql(step: int, centres: str) -> str:
    return f"""
, a{step} AS (
  SELECT rid, point_id, x, y, cid, distance, squared FROM (
    SELECT p.rid, p.point_id, p.x, p.y, c.cid,
           sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance,
           (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS squared,
           row_number() OVER (PARTITION BY p.rid
             ORDER BY sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid) AS rn
    FROM pts p, {centres} c) WHERE rn = 1)
, c{step} AS (SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n, sum(squared) AS cost,
                     (SELECT count(*) FROM {centres}) AS k
              FROM a{step} GROUP BY cid)"""


def _rounds_sql(rounds: int) -> str:
    sql = _POINTS_SQL + ", c0 AS (SELECT cid, x, y FROM centroids)"
    for r in range(1, rounds + 1):
        sql += _assign_sql(r, f"c{r - 1}")
    return sql


NEAREST_CENTROID_SQL = _rounds_sql(1) + "\nSELECT point_id, cid, distance FROM a1"

KMEANS_ONE_ROUND_SQL = _rounds_sql(1) + "\nSELECT cid, x, y, n FROM c1"

KMEANS_CENTROIDS_SQL = _rounds_sql(5) + "\nSELECT cid, x, y, n FROM c5"

KMEANS_ASSIGNMENTS_SQL = _rounds_sql(5) + "\nSELECT point_id, cid FROM a5"

KMEANS_COST_BY_ROUND_SQL = _rounds_sql(5) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INTEGER) AS round, max(k) AS k, sum(cost) AS cost FROM c{r}"
    for r in range(1, 6)
)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return km.usable_points(tables.points(spark, root).select("point_id", "x", "y"))


def _centres(spark: SparkSession, root: str) -> list[km.Centre]:
    return km.collect_centres(tables.centroids(spark, root))


def nearest_centroid(spark: SparkSession, root: str) -> DataFrame:
    """(point_id, cid, distance) of every usable point row."""
    assigned = km.assign_nearest(_points(spark, root), _centres(spark, root))
    return assigned.select("point_id", "cid", "distance")


def kmeans_one_round(spark: SparkSession, root: str) -> DataFrame:
    """(cid, x, y, n): one Lloyd update from the starting centroids."""
    run = km.run_kmeans(_points(spark, root), _centres(spark, root), rounds=1)
    return km.centres_frame(spark, run.final)


def kmeans_centroids(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """(cid, x, y, n): centroids surviving exactly ``rounds`` Lloyd rounds."""
    run = km.run_kmeans(_points(spark, root), _centres(spark, root), rounds=rounds)
    return km.centres_frame(spark, run.final)


def kmeans_assignments(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """(point_id, cid): the assignment made in the last of ``rounds`` rounds."""
    points = _points(spark, root)
    centres = _centres(spark, root)
    if rounds > 1:
        centres = km.run_kmeans(points, centres, rounds=rounds - 1).final.centres
    return km.assign_nearest(points, centres).select("point_id", "cid")


COST_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType(), False),
        T.StructField("k", T.LongType(), False),
        T.StructField("cost", T.DoubleType(), False),
    ]
)


def kmeans_cost_by_round(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """(round, k, cost): centroids entering each round and the squared-distance cost of that
    round's assignment."""
    run = km.run_kmeans(_points(spark, root), _centres(spark, root), rounds=rounds)
    rows = [(r.round, r.k, r.cost) for r in run.rounds]
    return spark.createDataFrame(rows, COST_SCHEMA)


def kmeans_until_converged(
    spark: SparkSession, root: str, max_rounds: int = 100, tolerance: float = 1e-9
) -> DataFrame:
    """(cid, x, y, n, rounds): Lloyd rounds until no centroid moves by more than ``tolerance``."""
    run = km.run_kmeans(_points(spark, root), _centres(spark, root), max_rounds, tolerance)
    return km.centres_frame(spark, run.final).withColumn(
        "rounds", F.lit(len(run.rounds)).cast("int")
    )


CONVERGENCE_SCHEMA = "round int, k bigint, cost double, n_moved bigint, vanished array<bigint>"


def convergence_report(points: DataFrame, centres: list, tolerance: float = 1e-9) -> DataFrame:
    """(round, k, cost, n_moved, vanished): one row per round of k-means run until no centroid
    moves by more than ``tolerance`` in x or y, with no limit on the rounds.

    ``k`` counts the centroids entering the round, ``cost`` the squared distances to them, and
    ``vanished`` the centroids that got no point.
    """
    run = km.run_kmeans(points, centres, rounds=None, tolerance=tolerance)
    rows = []
    for result in run.rounds:
        gone = sorted({cid for cid, _, _ in centres} - set(result.counts))
        moved = km.moved_centres(centres, result.centres, tolerance)
        rows.append((result.round, result.k, result.cost, len(moved), gone))
        centres = result.centres
    return points.sparkSession.createDataFrame(rows, CONVERGENCE_SCHEMA)


def kmeans_cost_convergence_report(spark: SparkSession, root: str) -> DataFrame:
    """The convergence report of the stored points (those with finite x and y) from the stored
    centroids."""
    infinite = F.array(F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan")))
    finite = _points(spark, root).filter(
        ~F.array_contains(infinite, F.col("x")) & ~F.array_contains(infinite, F.col("y"))
    )
    return convergence_report(finite, _centres(spark, root))


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """(cid, line): ``(x,y)`` text of each centroid."""
    return centroids.select("cid", sinks.tuple_text(F.col("x"), F.col("y")).alias("line"))


def centroid_tuple_lines(spark: SparkSession, root: str) -> DataFrame:
    """(cid, line): the final centroids as ``(x,y)`` lines, also written as a text folder."""
    lines = centroid_lines(kmeans_centroids(spark, root))
    sinks.write_lines(lines, "line", fresh_dir(spark, "centroid-lines"), order_by=["cid"])
    return lines


POINTS_PROFILE_SQL = """
SELECT (SELECT count(*) FROM points) AS n_rows,
       (SELECT count(DISTINCT point_id) FROM points) AS n_point_ids,
       (SELECT count(*) FROM points WHERE x IS NULL OR y IS NULL) AS n_null,
       (SELECT count(*) FROM points WHERE x IS NOT NULL AND y IS NOT NULL) AS n_usable,
       (SELECT count(*) FROM (SELECT DISTINCT x, y FROM points
                              WHERE x IS NOT NULL AND y IS NOT NULL)) AS n_distinct_xy,
       (SELECT min(x) FROM points WHERE x IS NOT NULL AND y IS NOT NULL) AS min_x,
       (SELECT max(x) FROM points WHERE x IS NOT NULL AND y IS NOT NULL) AS max_x,
       (SELECT min(y) FROM points WHERE x IS NOT NULL AND y IS NOT NULL) AS min_y,
       (SELECT max(y) FROM points WHERE x IS NOT NULL AND y IS NOT NULL) AS max_y
"""


def points_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: counts, NULLs, distinct positions and extent of the point set."""
    pts = tables.points(spark, root).select("point_id", "x", "y")
    usable = km.usable_points(pts)
    return single_row(
        [
            pts.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("x").isNull() | F.col("y").isNull(), 1)).alias("n_null"),
            ),
            pts.select("point_id").distinct().agg(F.count(F.lit(1)).alias("n_point_ids")),
            usable.agg(
                F.count(F.lit(1)).alias("n_usable"),
                F.min("x").alias("min_x"),
                F.max("x").alias("max_x"),
                F.min("y").alias("min_y"),
                F.max("y").alias("max_y"),
            ),
            usable.select("x", "y").distinct().agg(F.count(F.lit(1)).alias("n_distinct_xy")),
        ]
    ).select(
        "n_rows", "n_point_ids", "n_null", "n_usable", "n_distinct_xy",
        "min_x", "max_x", "min_y", "max_y",
    )


def kmeans_free_init(
    spark: SparkSession, root: str, k: int = 100, seed: int = 42, max_rounds: int = 500
) -> DataFrame:
    """(cid, x, y, n, converged): k clusters fitted without given centroids.

    Uses Spark ML's k-means with k-means|| initialisation (a distributed k-means++ variant), so
    both the seeding and the Lloyd iterations run as Spark jobs.  ``converged`` tells whether the
    centroids had settled before ``max_rounds`` iterations were over.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    usable = km.usable_points(tables.points(spark, root).select("x", "y"))
    finite = usable.filter((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(finite)
    model = KMeans(k=k, seed=seed, initMode="k-means||", maxIter=max_rounds).fit(features)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    counts = (
        model.transform(features)
        .groupBy(F.col("prediction").cast("bigint").alias("cid"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = spark.createDataFrame(centres, "cid bigint, x double, y double")
    return frame.join(counts, "cid", "left").select(
        "cid",
        "x",
        "y",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.lit(model.summary.numIter < max_rounds).alias("converged"),
    )


def kmeans_job(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    rounds: int = 5,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Five Lloyd rounds from ``x,y`` point and centroid files; centroids take their cid from
    line order.  Writes the final centroids as ``(x,y)`` lines and returns (cid, x, y, n).  An
    invalid line fails the job; with a ``quarantine_path`` those of the points go there instead."""
    pts = files.read_points(spark, points_path, quarantine_path)
    pts = pts.filter(~F.isnan("x") & ~F.isnan("y") & ~F.col("x").isin(float("inf"), float("-inf"))
                     & ~F.col("y").isin(float("inf"), float("-inf")))
    ordered = files.read_points(spark, centroids_path).orderBy("file_name", "line_no").collect()
    centres = [(cid, float(r["x"]), float(r["y"])) for cid, r in enumerate(ordered)]
    run = km.run_kmeans(pts, centres, rounds=rounds)
    final = km.centres_frame(spark, run.final)
    sinks.write_lines(centroid_lines(final), "line", output_path, order_by=["cid"])
    return final
