"""Catalog tables that are reloaded from files and then replaced by a query over themselves.

A table's data lives in a version folder under ``<warehouse>/<table>__versions/``.  Loading writes
a new version; replacing computes the new contents into another fresh version folder, waits for
that write to commit, and only then points the table at it with ``ALTER TABLE ... SET LOCATION``.
A failure at any step leaves the table on its previous, complete version, never empty or half
written.  Old version folders are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _version_dir(spark: SparkSession, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name.replace('.', '__')}__versions/v-{uuid.uuid4().hex}"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to the table by position and cast them to its types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}"
        )
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def _point_to(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_quote(name)}")


def load_table(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType) -> None:
    """Drop and recreate table ``name`` with ``schema``, then fill it with ``df`` (by position)."""
    location = _version_dir(spark, name)
    _conform(df, schema).write.mode("errorifexists").parquet(location)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet LOCATION '{location}'")


def overwrite_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace the contents of ``name`` with ``df``, which may read ``name`` itself."""
    schema = spark.table(name).schema
    location = _version_dir(spark, name)
    _conform(df, schema).write.mode("errorifexists").parquet(location)
    _point_to(spark, name, location)
