"""Entry points over text files and output folders."""

from __future__ import annotations

import os

import pytest

from meshwork.plans import kmeans as pk
from meshwork.plans import matrix as pm
from meshwork.plans import partition as pp
from meshwork.sources import sinks


def write(tmp_path, name, text, part="part-00000.csv"):
    folder = tmp_path / name
    folder.mkdir(exist_ok=True)
    (folder / part).write_text(text)
    return str(folder)


def lines_in(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [ln for f in parts for ln in open(os.path.join(folder, f)).read().splitlines()]


def test_matrix_product_job(spark, tmp_path):
    m = write(tmp_path, "m", "0,0,1\n0,1,2\n1,0,3\n1,0,1\n2,5,7\nbad line\n")
    n = write(tmp_path, "n", "0,0,4\n1,0,-2\n0,1,0.5\n")
    out = str(tmp_path / "out")
    got = pm.matrix_product_job(spark, m, n, out, quarantine_path=str(tmp_path / "q"))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 0.0), (0, 1, 0.5), (1, 0, 16.0), (1, 1, 2.0)]
    assert lines_in(out) == ["0 0\t0.0", "0 1\t0.5", "1 0\t16.0", "1 1\t2.0"]
    assert spark.read.parquet(str(tmp_path / "q" / "M")).count() == 1


def test_kmeans_job(spark, tmp_path):
    points = write(tmp_path, "p", "0,0\n2,0\n5,0\n8,0\n10,0\n")
    centroids = write(tmp_path, "c", "0,0\n10,0\n10,0\n99,99\n")
    out = str(tmp_path / "out")
    got = {r["cid"]: (r["x"], r["y"], r["n"]) for r in pk.kmeans_job(spark, points, centroids, out).collect()}
    assert set(got) == {0, 1}
    assert got[0][0] == pytest.approx(7 / 3) and got[0][2] == 3 and got[1] == (9.0, 0.0, 2)
    parsed = sorted(map(tuple, sinks.parse_tuple_lines(spark, out, ["x", "y"]).collect()))
    assert parsed[0][0] == pytest.approx(7 / 3) and parsed[1] == (9.0, 0.0)


GRAPH = "1,3,4\n2,3\n3,5\n4,5,9\n5\n6,7\n7,6\n8\n"


def test_partition_jobs_over_files(spark, tmp_path):
    graph = write(tmp_path, "g", GRAPH)
    bfs_out = str(tmp_path / "bfs")
    pp.bfs_partition_job(spark, graph, str(tmp_path / "state"), bfs_out, seeds_per_file=2, rounds=8)
    assert sorted(lines_in(bfs_out)) == sorted(["-1\t3", "1\t3", "2\t3"])
    pregel_out = str(tmp_path / "pregel")
    pp.pregel_partition_job(spark, graph, pregel_out)
    assert sorted(lines_in(pregel_out)) == sorted(["(-1,3)", "(1,1)", "(2,1)", "(3,1)", "(4,2)", "(5,1)"])
    pruning_out = str(tmp_path / "pruning")
    pp.pruning_partition_job(spark, graph, pruning_out)
    assert sorted(lines_in(pruning_out)) == ["(-1,2)"]
