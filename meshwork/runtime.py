"""Session-level helpers: where iterative jobs keep durable intermediate data.

Iterative jobs (graph partitioning, k-means, components, PageRank) cut their lineage every round
by writing the round's state as Parquet.  The state must live on storage that every executor can
reach and that survives the loss of an executor, so it goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a fresh temporary
folder of its own; a cluster session without it is refused instead of silently writing to one
machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediate data of this session."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="meshwork-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder for their round "
        "state on a cluster"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root (nothing is created yet)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used for commit records)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def new_attempt(folder: str, tag: str = "") -> str:
    """A fresh attempt folder under ``folder`` for one write of a logical output; ``tag`` names
    its layout."""
    return f"{folder.rstrip('/')}/attempt-{tag}{uuid.uuid4().hex}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt under ``folder`` (by name), or None.

    Writers never replace an earlier attempt, so an interrupted write leaves an uncommitted
    attempt folder that readers skip, and nothing written by another run is deleted.
    """
    for name in sorted(list_children(spark, folder)):
        if name.startswith("attempt-"):
            path = f"{folder.rstrip('/')}/{name}"
            if is_complete(spark, path):
                return path
    return None
