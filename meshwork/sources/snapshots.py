"""Durable per-round snapshots for iterative jobs.

Round ``r`` is written to a fresh attempt folder under ``<root>/round=<r>`` as Parquet.  Spark's
file committer writes the ``_SUCCESS`` marker only after every task committed, so an attempt
without the marker was only partly written; readers never use it, and a rerun writes a new
attempt beside it instead of deleting anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators.storage import read_bucketed, write_bucketed
from meshwork.runtime import committed_attempt, list_children, new_attempt, write_marker

_CLAIM = "input-"
# Rounds, and then runs of rounds, that are merged into one.
MERGED = 8


class RoundSnapshots:
    """Snapshots of one iterative job under one root folder.

    With ``bucket_by`` every round is written bucketed by those columns into ``buckets``
    buckets, so a round joined on those columns with another table of the same layout needs no
    shuffle.  The bucket count is part of the attempt's name only: a restart with another layout
    still finds every finished round.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_by: list[str] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_by = bucket_by
        if bucket_by and buckets is None:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets
        self._written: dict[int, T.StructType] = {}  # rounds of this run, whose schema is known

    def folder(self, round_no: int) -> str:
        return f"{self.root}/round={round_no:05d}"

    def claim(self, fingerprint: str) -> None:
        """Tie this folder to one input: the first call records ``fingerprint``, and a later call
        with another one raises ValueError instead of resuming from a different input's rounds."""
        names = [n for n in list_children(self.spark, self.root) if n.startswith(_CLAIM)]
        if not names and self.latest() is None:
            write_marker(self.spark, f"{self.root}/{_CLAIM}{fingerprint}")
        elif names != [f"{_CLAIM}{fingerprint}"]:
            raise ValueError(f"{self.root} holds the rounds of another input")

    def path(self, round_no: int) -> str:
        """The committed attempt of round ``round_no``."""
        committed = committed_attempt(self.spark, self.folder(round_no))
        if committed is None:
            raise FileNotFoundError(f"round {round_no} has no complete snapshot under {self.root}")
        return committed

    def _write(self, df: DataFrame, round_no: int) -> None:
        folder = self.folder(round_no)
        if self.bucket_by:
            write_bucketed(df, self.bucket_by, new_attempt(folder, f"b{self.buckets}-"), self.buckets)
        else:
            df.write.mode("errorifexists").parquet(new_attempt(folder))
        self._written[round_no] = df.schema

    def write(self, df: DataFrame, round_no: int) -> DataFrame:
        """Write round ``round_no`` and return it read back."""
        self._write(df, round_no)
        return self.read(round_no)

    def write_counted(self, df: DataFrame, round_no: int, where: Column | None = None) -> int:
        """Write round ``round_no`` and return its number of rows, or of those for which ``where``
        is true, observed during the write itself (no second pass over the data)."""
        observation = Observation(f"round_{uuid.uuid4().hex}")
        counted = F.count(F.lit(1) if where is None else F.when(where, 1))
        self._write(df.observe(observation, counted.alias("rows")), round_no)
        return int(observation.get["rows"])

    def read(self, round_no: int) -> DataFrame:
        return self._read([self.path(round_no)], self._written.get(round_no))

    def read_up_to(self, round_no: int) -> DataFrame:
        """All rows of the rounds 0 to ``round_no``.

        Every ``MERGED`` rounds are merged into a run, every ``MERGED`` runs into a longer one, and so
        on, when they are first read.  A loop that reads all earlier rounds in each of ``n`` rounds
        so opens about ``n log n`` folders instead of ``n * n / 2``, and rewrites a row ``log n`` times.
        """
        paths, first = [], 0
        while first <= round_no:
            length = 1
            while first % (length * MERGED) == 0 and first + length * MERGED <= round_no + 1:
                length *= MERGED
            paths.append(self._run(first, length))
            first += length
        return self._read(paths, self._written.get(round_no))

    def _run(self, first: int, length: int) -> str:
        """The folder of the rounds from ``first`` on, merged if that hasn't been done yet."""
        if length == 1:
            return self.path(first)
        folder = f"{self.root}/run={first:05d}-{length}"
        if committed_attempt(self.spark, folder) is None:
            step = length // MERGED
            parts = [self._run(at, step) for at in range(first, first + length, step)]
            merged = self._read(parts, self._written.get(first))
            merged.hint("rebalance").write.parquet(new_attempt(folder))
        return committed_attempt(self.spark, folder)

    def _read(self, paths: list[str], schema: T.StructType | None) -> DataFrame:
        plain = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)
        if len(paths) > 1 or not self.bucket_by or f"/attempt-b{self.buckets}-" not in paths[0]:
            return plain
        return read_bucketed(self.spark, plain.schema, self.bucket_by, paths[0], self.buckets)

    def is_complete(self, round_no: int) -> bool:
        return committed_attempt(self.spark, self.folder(round_no)) is not None

    def complete_rounds(self) -> list[int]:
        """Rounds 0..r that are all complete, for the largest such r."""
        present = set(list_children(self.spark, self.root))
        done = []
        r = 0
        while self.folder(r).rsplit("/", 1)[1] in present and self.is_complete(r):
            done.append(r)
            r += 1
        return done

    def latest(self) -> int | None:
        """The latest round whose snapshot and all earlier ones are complete."""
        done = self.complete_rounds()
        return done[-1] if done else None
