"""Text sinks for results, and readers for the same formats.

* delimited key/count lines, e.g. ``degree<TAB>n_vertices`` or ``degree,n_vertices``;
* matrix cells as ``i j<TAB>v``;
* tuples as ``(a,b)``.

Ordered sinks sort globally with a range-partitioned shuffle, so the part files hold ascending
keys in part-file order and each file is itself sorted; no single task receives all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(col: Column) -> Column:
    return col.cast("string")


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` string per row: the columns joined by ``sep`` in column order."""
    return df.select(F.concat_ws(sep, *[_text(F.col(c)) for c in df.columns]).alias("value"))


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", order_by: Sequence[str] | None = None
) -> None:
    """Write rows as delimited text lines, sorted by ``order_by`` when given (no header)."""
    if order_by:
        df = df.orderBy(*order_by)
    delimited_lines(df, sep).write.mode("errorifexists").text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t"
) -> DataFrame:
    """Read delimited text lines back into typed columns (by position)."""
    fields = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(
        *[
            F.get(fields, k).cast(f.dataType).alias(f.name)
            for k, f in enumerate(schema.fields)
        ]
    )


def matrix_lines(cells: DataFrame) -> DataFrame:
    """``i j<TAB>v`` text for each cell; v in Spark's round-trip decimal notation."""
    return cells.select(
        F.concat(
            _text(F.col("i")), F.lit(" "), _text(F.col("j")), F.lit("\t"), _text(F.col("v"))
        ).alias("value")
    )


def write_matrix(cells: DataFrame, path: str) -> None:
    """Write product cells as ``i j<TAB>v`` lines ordered by i then j."""
    matrix_lines(cells.orderBy("i", "j")).write.mode("errorifexists").text(path)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i j<TAB>v`` lines back by splitting on white space."""
    fields = F.split(F.trim(F.col("value")), r"\s+", -1)
    return spark.read.text(path).select(
        F.get(fields, 0).cast("bigint").alias("i"),
        F.get(fields, 1).cast("bigint").alias("j"),
        F.get(fields, 2).cast("double").alias("v"),
    )


def tuple_text(*cols: Column) -> Column:
    """``(a,b,...)`` with no spaces."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text(c) for c in cols]), F.lit(")"))


def format_tuples(df: DataFrame) -> DataFrame:
    """One ``value`` line ``(a,b,...)`` per row, from the columns in order."""
    return df.select(tuple_text(*[F.col(c) for c in df.columns]).alias("value"))


def write_lines(df: DataFrame, column: str, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write one string column as text lines."""
    if order_by:
        df = df.orderBy(*order_by)
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def parse_tuple_lines(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read ``(a,b,...)`` lines back as DOUBLE columns named ``names``."""
    inner = F.regexp_extract(F.col("value"), r"^\((.*)\)$", 1)
    fields = F.split(inner, ",", -1)
    return spark.read.text(path).select(
        *[F.get(fields, k).cast("double").alias(n) for k, n in enumerate(names)]
    )
