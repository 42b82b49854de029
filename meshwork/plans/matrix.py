"""Sparse matrix jobs over coordinate entries: product, partial products, summaries, text I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import matrix as mx
from meshwork.runtime import fresh_dir
from meshwork.sources import files, sinks, tables


def _operands(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return mx.operands(tables.matrix_entries(spark, root).select("matrix_name", "i", "j", "v"))


_OPERANDS_SQL = """
WITH m AS (SELECT i, j AS k, v FROM matrix_entries WHERE matrix_name = 'M' AND v IS NOT NULL),
     n AS (SELECT i AS k, j, v FROM matrix_entries WHERE matrix_name = 'N' AND v IS NOT NULL)
"""

SPARSE_MATRIX_PRODUCT_SQL = _OPERANDS_SQL + """
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n USING (k) GROUP BY m.i, n.j
"""


def sparse_matrix_product(spark: SparkSession, root: str) -> DataFrame:
    """(i, j, v): C = M x N; zero sums kept, unpartnered entries contribute nothing."""
    m, n = _operands(spark, root)
    return mx.matmul(m, n)


PARTIAL_PRODUCTS_SQL = _OPERANDS_SQL + """
SELECT m.i, k, n.j, m.v * n.v AS v FROM m JOIN n USING (k)
"""


def partial_products(spark: SparkSession, root: str) -> DataFrame:
    """(i, k, j, v): every product before summation."""
    m, n = _operands(spark, root)
    return mx.partial_products(m, n)


SUM_DUPLICATE_CELLS_SQL = """
SELECT matrix_name, i, j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL
GROUP BY matrix_name, i, j
"""


def sum_duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """(matrix_name, i, j, v): one entry per coordinate of each matrix."""
    entries = tables.matrix_entries(spark, root).filter(F.col("v").isNotNull())
    return mx.sum_cells(entries.select("matrix_name", "i", "j", "v"), ("matrix_name", "i", "j"))


SPARSE_PRODUCT_SUMMARY_SQL = _OPERANDS_SQL + """
, c AS (SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n USING (k) GROUP BY m.i, n.j)
SELECT (SELECT count(*) FROM m) AS m_entries,
       (SELECT count(*) FROM n) AS n_entries,
       (SELECT count(DISTINCT k) FROM m WHERE k IN (SELECT k FROM n)) AS inner_keys,
       (SELECT count(*) FROM m JOIN n USING (k)) AS products,
       (SELECT count(*) FROM c) AS cells,
       (SELECT coalesce(sum(v), 0.0) FROM c) AS total
"""


def sparse_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: m_entries, n_entries, inner_keys, products, cells, total."""
    m, n = _operands(spark, root)
    return mx.product_summary(m, n)


MATRIX_PRODUCT_TEXT_SQL = SPARSE_MATRIX_PRODUCT_SQL


def matrix_product_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the product as ordered ``i j<TAB>v`` lines to a fresh folder and read it back."""
    folder = fresh_dir(spark, "matrix-product")
    sinks.write_matrix(sparse_matrix_product(spark, root), folder)
    return sinks.read_matrix(spark, folder)


MATRIX_ENTRIES_PROFILE_SQL = """
SELECT e.matrix_name, n_rows, n_entry_ids, n_null_v, n_zero, n_cells,
       min_i, max_i, min_j, max_j, max_row_entries
FROM (SELECT matrix_name, count(*) AS n_rows, count(DISTINCT entry_id) AS n_entry_ids,
             count(*) FILTER (WHERE v IS NULL) AS n_null_v,
             count(*) FILTER (WHERE v = 0) AS n_zero,
             min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
      FROM matrix_entries GROUP BY matrix_name) e
JOIN (SELECT matrix_name, count(*) AS n_cells
      FROM (SELECT DISTINCT matrix_name, i, j FROM matrix_entries WHERE v IS NOT NULL)
      GROUP BY matrix_name) c ON c.matrix_name = e.matrix_name
JOIN (SELECT matrix_name, max(c) AS max_row_entries
      FROM (SELECT matrix_name, i, count(*) AS c FROM matrix_entries GROUP BY matrix_name, i)
      GROUP BY matrix_name) r ON r.matrix_name = e.matrix_name
"""


def matrix_entries_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per matrix: sizes, extent, NULL and zero values, distinct cells, densest row."""
    entries = tables.matrix_entries(spark, root)
    base = entries.groupBy("matrix_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_null_v"),
        F.count(F.when(F.col("v") == 0.0, 1)).alias("n_zero"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
    )
    ids = entries.select("matrix_name", "entry_id").distinct().groupBy("matrix_name").agg(
        F.count(F.lit(1)).alias("n_entry_ids")
    )
    cells = (
        entries.filter(F.col("v").isNotNull())
        .select("matrix_name", "i", "j")
        .distinct()
        .groupBy("matrix_name")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )
    rows = (
        entries.groupBy("matrix_name", "i")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("matrix_name")
        .agg(F.max("c").alias("max_row_entries"))
    )
    joined = base.join(ids, "matrix_name").join(cells, "matrix_name", "left").join(rows, "matrix_name")
    return joined.select(
        "matrix_name",
        "n_rows",
        "n_entry_ids",
        "n_null_v",
        "n_zero",
        F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"),
        "min_i",
        "max_i",
        "min_j",
        "max_j",
        "max_row_entries",
    )


def matrix_product_job(
    spark: SparkSession, m_path: str, n_path: str, output_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read M and N from their own text files, write ``i j<TAB>v`` lines of M x N ordered by
    i then j, and return the cells read back.  An invalid line fails the job unless there is a
    ``quarantine_path`` for it."""
    m = files.read_matrix(spark, m_path, quarantine_path and quarantine_path + "/M")
    n = files.read_matrix(spark, n_path, quarantine_path and quarantine_path + "/N")
    sinks.write_matrix(mx.matmul(m, n), output_path)
    return sinks.read_matrix(spark, output_path)
