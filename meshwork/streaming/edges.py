"""Streaming jobs over arriving edges: deduplication, running degrees, hourly counts, first
sightings, and the report of out-of-order arrivals.

Edges are delivered at least once: a repeated delivery has the same ``edge_id`` and is an
identical row.  By default repeats are dropped with ``dropDuplicates`` on ``edge_id``, whose state
(spread over the state-store partitions) remembers every id, so the result does not depend on
arrival order at all.  Passing ``lateness`` bounds that state instead: repeats are dropped with
``dropDuplicatesWithinWatermark`` on a ``created_at`` watermark, which is exact as long as no row
arrives more than ``lateness`` after a later-created row.  The hourly counts keep their edges in a
log by hour instead, so they accept edges however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import degrees as deg
from meshwork.runtime import fresh_dir
from meshwork.sources import tables
from meshwork.streaming.common import EpochLog, run_to_end, table_stream, with_event_time



def deduplicated_edges(
    spark: SparkSession, root: str, lateness: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The edge stream with repeated deliveries dropped (streaming DataFrame)."""
    stream = table_stream(spark, root, "graph_edges", max_files)
    if lateness is None:
        return stream.dropDuplicates(["edge_id"])
    return with_event_time(stream, "created_at", lateness).dropDuplicatesWithinWatermark(["edge_id"])


# ----------------------------------------------------------------------------------------------

STREAM_DEDUPE_EDGES_SQL = "SELECT DISTINCT edge_id, src, dst, created_at FROM graph_edges"


def forward_edges_once(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Forward each edge_id once into the table ``out`` (exactly-once file sink) and return it.
    Calling again with the same two folders forwards only what has arrived since."""
    edges = deduplicated_edges(spark, root, max_files=max_files).select("edge_id", "src", "dst", "created_at")
    run_to_end(edges.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    return spark.read.parquet(out)


def stream_dedupe_edges(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(edge_id, src, dst, created_at): each edge once, forwarded from the stream."""
    return forward_edges_once(
        spark, root, fresh_dir(spark, "edges-once"), fresh_dir(spark, "edges-once-ck"), max_files
    )


# ----------------------------------------------------------------------------------------------

DEGREE_LOG_SCHEMA = T.StructType(
    [T.StructField("vertex", T.LongType()), T.StructField("degree", T.LongType())]
)

STREAM_OUT_DEGREE_SQL = (
    "SELECT src AS vertex, count(DISTINCT edge_id) AS degree FROM graph_edges GROUP BY src"
)


def maintain_out_degree(
    spark: SparkSession, root: str, table_root: str, checkpoint: str, max_files: int | None = None
) -> EpochLog:
    """Keep a running out-degree per source: each batch upserts the new totals of the sources
    it touched (a NULL source is one vertex)."""
    log = EpochLog(spark, table_root, DEGREE_LOG_SCHEMA)
    counts = (
        deduplicated_edges(spark, root, max_files=max_files)
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    run_to_end(
        counts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: log.write(df, epoch)),
        checkpoint,
    )
    return log


def stream_out_degree(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(vertex, degree): distinct edge_ids per source, maintained over the stream."""
    log = maintain_out_degree(
        spark, root, fresh_dir(spark, "out-degree"), fresh_dir(spark, "out-degree-ck"), max_files
    )
    return log.latest_by_key(["vertex"])


STREAM_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS n_vertices FROM ({STREAM_OUT_DEGREE_SQL}) GROUP BY degree
"""


def stream_degree_distribution(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(degree, n_vertices) of the maintained out-degree table: a source whose degree grew
    counts only under its current degree."""
    return deg.degree_histogram(stream_out_degree(spark, root, max_files))


# ----------------------------------------------------------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("n_edges", T.LongType()),
    ]
)

STREAM_FIRST_SEEN_VERTICES_SQL = """
SELECT id, min(created_at) AS first_seen, count(DISTINCT edge_id) AS n_edges
FROM (SELECT src AS id, edge_id, created_at FROM graph_edges WHERE src IS NOT NULL
      UNION SELECT dst, edge_id, created_at FROM graph_edges WHERE dst IS NOT NULL)
GROUP BY id
"""


def maintain_first_seen(
    spark: SparkSession, root: str, table_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Bring the first sightings under ``table_root`` up to date with the edge stream and return
    them.  Calling again with the same two folders goes on where the last call stopped."""
    log = EpochLog(spark, table_root, FIRST_SEEN_SCHEMA)
    ends = deduplicated_edges(spark, root, max_files=max_files).select(
        F.explode(F.array_distinct(F.filter(F.array("src", "dst"), lambda x: x.isNotNull()))).alias("id"),
        "created_at",
    )
    seen = ends.groupBy("id").agg(
        F.min("created_at").alias("first_seen"), F.count(F.lit(1)).alias("n_edges")
    )
    run_to_end(
        seen.writeStream.outputMode("update").foreachBatch(lambda df, epoch: log.write(df, epoch)),
        checkpoint,
    )
    return log.latest_by_key(["id"])


def stream_first_seen_vertices(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(id, first_seen, n_edges): earliest created_at of each vertex (late rows included) and
    the number of distinct edges naming it."""
    return maintain_first_seen(
        spark, root, fresh_dir(spark, "first-seen"), fresh_dir(spark, "first-seen-ck"), max_files
    )


# ----------------------------------------------------------------------------------------------

HOUR_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("edge_id", T.LongType()),
        T.StructField("src", T.LongType()),
    ]
)

STREAM_HOURLY_EDGE_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT edge_id) AS n_edges, count(DISTINCT src) AS n_sources
FROM graph_edges GROUP BY 1, 2
"""


def maintain_hourly_edge_counts(
    spark: SparkSession, root: str, log_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Bring the hourly counts under ``log_path`` up to date with the edge stream and return them.

    Each batch logs the edges not logged before, by hour; copies of an edge share their
    created_at, so only the batch's own hours are read back.  Every edge counts once in its hour,
    however late or in whatever order files arrive.  Calling again with the same two folders goes
    on where the last call stopped.
    """
    log = EpochLog(spark, log_path, HOUR_EDGE_SCHEMA)

    def apply(batch: DataFrame, epoch: int) -> None:
        hour = F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz")
        rows = batch.select(hour.alias("hour"), "edge_id", "src").dropDuplicates(["hour", "edge_id"])
        span = rows.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
        if span["lo"] is None:
            return
        hours = F.col("hour").between(F.lit(span["lo"]), F.lit(span["hi"]))
        seen = log.read(before=epoch).filter(hours).select("hour", "edge_id")
        log.write(rows.join(seen, ["hour", "edge_id"], "left_anti").sortWithinPartitions("hour"), epoch)

    stream = table_stream(spark, root, "graph_edges", max_files)
    run_to_end(stream.select("edge_id", "src", "created_at").writeStream.foreachBatch(apply), checkpoint)
    return (
        log.read()
        .groupBy(F.col("hour").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_edges"), F.countDistinct("src").alias("n_sources"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_edges", "n_sources")
    )


def stream_hourly_edge_counts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(window_start, window_end, n_edges, n_sources) per tumbling UTC hour of created_at."""
    return maintain_hourly_edge_counts(
        spark, root, fresh_dir(spark, "hour-edges"), fresh_dir(spark, "hour-edges-ck"), max_files
    )


# ----------------------------------------------------------------------------------------------

STREAM_LATE_EDGES_SQL = """
WITH d AS (SELECT DISTINCT edge_id, created_at FROM graph_edges),
s AS (SELECT edge_id, created_at,
             max(created_at) OVER (ORDER BY edge_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS seen_before
      FROM d)
SELECT edge_id, created_at, seen_before,
       CAST(floor(epoch_us(seen_before - created_at) / 1000000) AS BIGINT) AS lag_seconds
FROM s WHERE seen_before - created_at > INTERVAL 1 HOUR
"""

ID_BLOCK = 1 << 20


def late_edges(edges: DataFrame, tolerance_seconds: int = 3600, block: int = ID_BLOCK) -> DataFrame:
    """(edge_id, created_at, seen_before, lag_seconds) of edges that arrived out of order.

    ``seen_before`` is the latest created_at among edges with a smaller edge_id (arrival order).
    The running maximum is computed in two levels so no task sees the whole stream: inside
    blocks of ``block`` consecutive ids (a window partitioned by block), and across blocks from
    a small table of per-block maxima (one row per block).
    """
    once = edges.dropDuplicates(["edge_id"]).select(
        "edge_id", "created_at", F.floor(F.col("edge_id") / block).alias("blk")
    )
    inside = Window.partitionBy("blk").orderBy("edge_id").rowsBetween(Window.unboundedPreceding, -1)
    running = once.withColumn("in_block", F.max("created_at").over(inside))
    earlier = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        once.groupBy("blk")
        .agg(F.max("created_at").alias("block_max"))
        .withColumn("before_block", F.max("block_max").over(earlier))
        .select("blk", "before_block")
    )
    joined = running.join(blocks, "blk").withColumn(
        "seen_before", F.greatest("in_block", "before_block")
    )
    # Wall-clock difference, independent of the session's time zone.
    lag = F.col("seen_before") - F.col("created_at")
    seconds = sum(F.extract(F.lit(part), lag) * size for part, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return joined.filter(seconds > tolerance_seconds).select(
        "edge_id", "created_at", "seen_before", F.floor(seconds).cast("bigint").alias("lag_seconds")
    )


def stream_late_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose created_at lies more than an hour behind an edge that arrived earlier."""
    return late_edges(tables.graph_edges(spark, root).select("edge_id", "created_at"))
