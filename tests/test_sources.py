"""Readers, sinks, snapshots and catalog tables: malformed lines, round trips, restarts and
failures part-way through a replace."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meshwork.plans import degrees as pd
from meshwork.plans import partition as pp
from meshwork.runtime import fresh_dir
from meshwork.sources import catalog, sinks
from meshwork.sources.snapshots import MERGED, RoundSnapshots
from tests.conftest import data_root, oracle_for, rows_of


def lines_df(spark, texts):
    rows = [(k, "f.csv", k + 1, t) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_degree_job_over_text_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "part-0.csv").write_text("1,2\n1,2\n1,1\n2,3\n4,3\nx,1\n\n")
    out = str(tmp_path / "out")
    got = pd.degree_distribution_job(spark, str(folder), out)
    assert sorted(map(tuple, got.collect())) == [(1, 3), (3, 1)]
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "1\t3\n3\t1\n"


def test_matrix_text_round_trip(spark, tmp_path):
    cells = spark.createDataFrame(
        [(2, 1, 12345678.5), (0, 3, -0.25), (0, 1, float("nan")), (1, 1, 1e-300)], "i bigint, j bigint, v double"
    )
    out = str(tmp_path / "m")
    sinks.write_matrix(cells, out)
    back = rows_of(sinks.read_matrix(spark, out).collect())
    assert back == rows_of(cells.collect())
    first = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [ln for f in first for ln in open(os.path.join(out, f)).read().splitlines()]
    assert [ln.split("\t")[0] for ln in lines] == ["0 1", "0 3", "1 1", "2 1"]


def test_snapshots_ignore_partial_rounds(spark):
    snaps = RoundSnapshots(spark, fresh_dir(spark, "snaps"))
    for r in range(3):
        snaps.write(spark.range(r + 1), r)
    os.remove(snaps.path(1).replace("file:", "") + "/_SUCCESS")
    assert snaps.latest() == 0


def test_earlier_rounds_are_read_in_merged_runs(spark):
    snaps = RoundSnapshots(spark, fresh_dir(spark, "runs"))
    for r in range(2 * MERGED + 3):
        snaps.write(spark.range(r, r + 1).repartition(1), r)
        assert sorted(row["id"] for row in snaps.read_up_to(r).collect()) == list(range(r + 1))
    folders = {path.rsplit("/", 3)[1].split("=")[0] for path in snaps.read_up_to(2 * MERGED).inputFiles()}
    assert folders == {"run", "round"} and len(snaps.read_up_to(2 * MERGED).inputFiles()) == 3
    # A restart finds the merged runs, and a round of its own where it stops in between.
    again = RoundSnapshots(spark, snaps.root)
    assert again.latest() == 2 * MERGED + 2 and again.read_up_to(MERGED - 2).count() == MERGED - 1


@pytest.mark.parametrize("stop", [0, 1, 3, 8])
def test_bfs_resume_gives_the_uninterrupted_answer(spark, oracles, stop):
    root = data_root("sf0.001")
    expected = oracle_for(oracles, "sf0.001").rows(pp.BFS_PARTITION_SQL)
    assert rows_of(pp.bfs_partition_resume(spark, root, stop).collect()) == expected


def test_catalog_rerun_and_failed_replace(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src bigint, dst bigint")
    first = pd.degree_distribution_through_table(spark, edges, "t_degrees").collect()
    second = pd.degree_distribution_through_table(spark, edges, "t_degrees").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second)) == [(1, 1), (2, 1)]
    before = sorted(map(tuple, spark.table("t_degrees").collect()))
    assert before == [(1, 2), (2, 1)]
    broken = spark.table("t_degrees").select(
        F.col("vertex"), F.when(F.col("vertex") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("degree"))
    )
    with pytest.raises(Exception):
        catalog.overwrite_table(spark, "t_degrees", broken)
    assert sorted(map(tuple, spark.table("t_degrees").collect())) == before
