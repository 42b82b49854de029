"""Durable intermediate tables for iterative jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meshwork.runtime import committed_attempt, new_attempt


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the written copy (lineage
    ends at the files).  Its schema is known, so reading it back starts no job."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _table_name() -> str:
    return f"meshwork_bucketed_{uuid.uuid4().hex}"


def _detached(spark: SparkSession, name: str) -> DataFrame:
    """The registered table ``name`` as a DataFrame that keeps its layout, with the catalog entry
    removed again (the table is external, so its files stay)."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def write_bucketed(
    df: DataFrame, keys: list[str], location: str, buckets: int, is_dealt: bool = False
) -> DataFrame:
    """Write ``df`` to the new folder ``location`` bucketed by ``keys`` and return it as a
    table that keeps that layout.  Rows are dealt by the same keys first, so each bucket is one
    file however many tasks write; ``is_dealt`` says that they already are."""
    name = _table_name()
    dealt = (df if is_dealt else df.repartition(buckets, *keys)).write.mode("errorifexists")
    dealt.bucketBy(buckets, *keys).option("path", location).saveAsTable(name)
    return _detached(df.sparkSession, name)


def read_bucketed(
    spark: SparkSession, schema: T.StructType, keys: list[str], location: str, buckets: int
) -> DataFrame:
    """Register committed bucketed files at ``location`` again, with their layout."""
    name = _table_name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    quoted = ", ".join(f"`{k}`" for k in keys)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({quoted}) "
        f"INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return _detached(spark, name)


def bucketed_by_columns(
    df: DataFrame, keys: list[str], path: str, buckets: int | None = None
) -> DataFrame:
    """Store ``df`` once as Parquet bucketed by ``keys`` and return the stored table.

    Loops join a changing, smaller table to the same large edge list every round.  Stored with
    its bucket layout, the edge list keeps its hash partitioning on ``keys``, so each round's
    join shuffles only the other side instead of re-shuffling every edge.  The bucket count
    defaults to ``spark.sql.shuffle.partitions`` and is part of the folder name; an already
    committed copy is registered again (with the same layout) instead of being rewritten.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{path}-b{buckets}"
    location = committed_attempt(spark, folder)
    if location is not None:
        return read_bucketed(spark, df.schema, keys, location, buckets)
    return write_bucketed(df, keys, new_attempt(folder), buckets)
