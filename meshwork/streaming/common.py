"""Shared pieces of the streaming jobs: sources, the epoch log, and running a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from meshwork.runtime import committed_attempt, list_children, new_attempt
from meshwork.sources.tables import table_path

EVENT_TIME = "_event_time"


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` (new files are picked up)."""
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The source takes folders or patterns; this pattern matches the table's own name only.
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def with_event_time(stream: DataFrame, column: str, delay: str) -> DataFrame:
    """Add an event-time column (the stored UTC wall-clock as a TIMESTAMP) with a watermark."""
    return stream.withColumn(EVENT_TIME, F.col(column).cast("timestamp")).withWatermark(EVENT_TIME, delay)


def run_to_end(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()


class EpochLog:
    """Append-only micro-batch output, one Parquet folder per batch id.

    Each write of a batch goes to a fresh attempt folder under that batch's folder; readers take
    one committed attempt per batch, so a batch replayed after a failure is counted once and an
    interrupted write is never read (and never deleted).
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch:012d}"

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            "_epoch", F.lit(epoch).cast("bigint")
        ).write.mode("errorifexists").parquet(new_attempt(self._path(epoch)))

    def epochs(self) -> dict[int, str]:
        """Committed batches and the attempt folder holding each."""
        found = {}
        for name in list_children(self.spark, self.root):
            if name.startswith("epoch="):
                epoch = int(name.split("=", 1)[1])
                committed = committed_attempt(self.spark, self._path(epoch))
                if committed is not None:
                    found[epoch] = committed
        return dict(sorted(found.items()))

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every committed batch (only those before ``before`` when given)."""
        epochs = [path for e, path in self.epochs().items() if before is None or e < before]
        if not epochs:
            empty = T.StructType(self.schema.fields + [T.StructField("_epoch", T.LongType())])
            return self.spark.createDataFrame([], empty)
        return self.spark.read.schema(
            T.StructType(self.schema.fields + [T.StructField("_epoch", T.LongType())])
        ).parquet(*epochs)

    def latest_by_key(self, keys: list[str]) -> DataFrame:
        """For each key, the values written by the latest batch that wrote it."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        latest = F.max_by(F.struct(*values), F.col("_epoch")).alias("_v")
        return self.read().groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
