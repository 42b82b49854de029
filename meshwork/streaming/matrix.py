"""The sparse product M x N maintained as matrix entries arrive on a stream.

Repeated deliveries are dropped by streaming state keyed by ``entry_id`` (matrix entries carry no
event time, so the state keeps every id).  For a batch of new entries dM and dN the product
changes by dM x (N + dN) + M x dN, where M and N are the entries of earlier batches.  Each batch stores its new entries and that change in
epoch logs; the product is the per-cell sum of all changes, so arrival order and batch cuts do
not matter, and zero sums stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import matrix as mx
from meshwork.runtime import fresh_dir
from meshwork.streaming.common import EpochLog, run_to_end, table_stream

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("matrix_name", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
CELL_SCHEMA = T.StructType(
    [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.DoubleType())]
)

STREAM_MATRIX_PRODUCT_SQL = """
WITH d AS (SELECT DISTINCT entry_id, matrix_name, i, j, v FROM matrix_entries WHERE v IS NOT NULL),
m AS (SELECT i, j AS k, v FROM d WHERE matrix_name = 'M'),
n AS (SELECT i AS k, j, v FROM d WHERE matrix_name = 'N')
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n USING (k) GROUP BY m.i, n.j
"""


def maintain_matrix_product(
    spark: SparkSession, root: str, table_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Bring the product under ``table_root`` up to date with the entry stream and return it.
    Calling again with the same two folders goes on where the last call stopped."""
    entries = EpochLog(spark, f"{table_root}/entries", ENTRY_SCHEMA)
    changes = EpochLog(spark, f"{table_root}/changes", CELL_SCHEMA)

    def apply(batch: DataFrame, epoch: int) -> None:
        earlier = entries.read(before=epoch).drop("_epoch")
        entries.write(batch.filter(F.col("v").isNotNull()), epoch)
        fresh = entries.read().filter(F.col("_epoch") == epoch).drop("_epoch")
        m_old, n_old = mx.operands(earlier)
        dm, dn = mx.operands(fresh)
        products = mx.partial_products(dm, n_old.unionByName(dn)).unionByName(
            mx.partial_products(m_old, dn)
        )
        changes.write(mx.sum_cells(products.select("i", "j", "v")), epoch)

    arriving = table_stream(spark, root, "matrix_entries", max_files).dropDuplicates(["entry_id"])
    run_to_end(arriving.writeStream.foreachBatch(apply), checkpoint)
    return mx.sum_cells(changes.read().select("i", "j", "v"))


def stream_matrix_product(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(i, j, v) of the product of the distinct entries received."""
    return maintain_matrix_product(
        spark, root, fresh_dir(spark, "stream-product"), fresh_dir(spark, "stream-product-ck"), max_files
    )
