"""An edge list stored once for loops that send along out-edges every round.

The edges are written bucketed by ``src``, so a round's join shuffles only the senders, never
the edge list.  A hot source -- one with more than ``E / buckets`` of the ``E`` edges -- would
make one bucket, and so one task, as large as its whole edge set (a single source may own a
third of all edges).  When some source is hot the layout becomes ``(src, salt)``: ordinary
sources keep salt 0, a hot source's edges are spread over up to ``buckets`` salts by a hash of
the target, and a sender that is hot is replicated once per salt before the join.  The hot
table has at most ``buckets`` rows (each hot source owns more than ``E / buckets`` edges), which
is the bound that lets it be broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators.heavy import KeyCounts, count_keys
from meshwork.operators.storage import bucketed_by_columns, materialize
from meshwork.runtime import committed_attempt, new_attempt

HOT_SCHEMA = T.StructType(
    [T.StructField("src", T.LongType()), T.StructField("fanout", T.IntegerType())]
)


# Bytes per stored vertex-state row (an id and a label) used to judge whether a vertex table
# stays under Spark's broadcast threshold.
STATE_ROW_BYTES = 16


@dataclass
class EdgeStore:
    """Stored edges (``src``, ``salt``, ``dst`` and payload columns) and the hot-source table, with
    the number of edges and about how many different sources and targets they have."""

    edges: DataFrame
    hot: DataFrame
    has_hot: bool
    buckets: int
    rows: int
    sources: int
    targets: int

    def state_layout(self, spark: SparkSession) -> list[str] | None:
        """``["id"]`` when vertex state joined to these edges should be stored bucketed like
        them, else None.  Bucketing pays only when the state is too large to broadcast (the
        edge count bounds the vertices that can send or receive) and no source is salted."""
        return None if self.has_hot or self.fits_broadcast(spark, self.rows) else ["id"]

    @staticmethod
    def fits_broadcast(spark: SparkSession, vertices: int) -> bool:
        """Whether a table of so many vertices stays under the session's broadcast threshold."""
        threshold = int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
        return vertices * STATE_ROW_BYTES <= threshold

    def towards(self, targets: DataFrame) -> EdgeStore:
        """The edges that end in ``targets`` (column ``id``), a set small enough to broadcast; the
        others are dropped while they are read."""
        ends = F.broadcast(targets.select(F.col("id").alias("dst")))
        return replace(self, edges=self.edges.join(ends, "dst", "left_semi"))

    def out_edges(self, senders: DataFrame) -> DataFrame:
        """Join ``senders`` (``id`` plus payload) to their out-edges: rows of ``dst`` plus the
        sender's payload and the edge's payload columns."""
        stored = self.edges.withColumnRenamed("src", "id")
        if not self.has_hot:
            return senders.join(stored, "id")
        fanout = F.broadcast(self.hot.select(F.col("src").alias("id"), "fanout"))
        tagged = senders.join(fanout, "id", "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("fanout"), F.lit(1)) - 1))
        ).drop("fanout")
        return tagged.join(stored, ["id", "salt"]).drop("salt")


def hot_sources(counts: KeyCounts, buckets: int) -> list[tuple[int, int]]:
    """(src, fanout) of the sources owning more than ``E / buckets`` of the ``E`` edges."""
    limit = max(1, math.ceil(counts.rows / buckets))
    hot = {src: n for src, n in counts.frequent.items() if n > limit}
    return [(src, min(buckets, math.ceil(n / limit))) for src, n in sorted(hot.items())]


def build_edge_store(
    spark: SparkSession, edges: DataFrame, path: str, buckets: int | None = None
) -> EdgeStore:
    """Store ``edges`` (``src``, ``dst`` and payload) under ``path``; an already committed store
    there is reused.

    The edges are computed once, into a plain copy; the hot sources and the bucketed layout are
    derived from that copy.
    """
    plain = f"{path}-plain"
    location = committed_attempt(spark, plain)
    edges = materialize(edges, new_attempt(plain)) if location is None else spark.read.parquet(location)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources, targets = count_keys((edges, "src"), (edges, "dst"))
    sizes = (buckets, sources.rows, sources.distinct, targets.distinct)
    hot_rows = hot_sources(sources, buckets)
    hot = spark.createDataFrame(hot_rows, HOT_SCHEMA)
    if not hot_rows:
        return EdgeStore(bucketed_by_columns(edges, ["src"], path, buckets), hot, False, *sizes)
    salt = (
        F.when(F.col("fanout").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("dst"), F.col("fanout")))
        .cast("int")
    )
    salted = edges.join(F.broadcast(hot), "src", "left").select(
        "src", salt.alias("salt"), *[c for c in edges.columns if c != "src"]
    )
    stored = bucketed_by_columns(salted, ["src", "salt"], f"{path}-salted", buckets)
    return EdgeStore(stored, hot, True, *sizes)
