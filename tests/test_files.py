"""File-level readers and small helpers from text written by the test."""

from __future__ import annotations

import pytest

from meshwork.operators import graph as gr
from meshwork.operators.degrees import degree_distribution
from meshwork.sources import files, sinks


def write(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0.csv").write_text(text)
    return str(folder)


def test_lenient_edges_as_int_and_bigint(spark, tmp_path):
    path = write(tmp_path, "e", "1,3,9\nx,4\n5\n3000000000,1\n")
    as_long = [tuple(r) for r in files.read_edges_lenient(spark, path).collect()]
    as_int = [tuple(r) for r in files.read_edges_lenient(spark, path, "int").collect()]
    assert sorted(as_long, key=repr) == sorted([(1, 3), (None, 4), (5, None), (3000000000, 1)], key=repr)
    assert sorted(as_int, key=repr) == sorted([(1, 3), (None, 4), (5, None), (None, 1)], key=repr)


def test_strict_file_read_fails_on_a_bad_line(spark, tmp_path):
    path = write(tmp_path, "e", "1,2\n3,x\n")
    with pytest.raises(Exception, match="at line 2"):
        files.read_edges(spark, path).count()


def test_matrix_adjacency_and_point_files(spark, tmp_path):
    m = files.read_matrix(spark, write(tmp_path, "m", "0,0,1\n1,0,2.5\nbad\n"), str(tmp_path / "bad-m"))
    assert sorted(map(tuple, m.collect())) == [(0, 0, 1.0), (1, 0, 2.5)]
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "bad-m")).collect()] == ["bad"]
    lines = write(tmp_path, "a", "4,5,6,\n7\n8,,9\n")
    adj = files.read_adjacency(spark, lines, str(tmp_path / "bad-a")).orderBy("line_no").collect()
    assert [(r["id"], r["adjacent"], r["line_no"]) for r in adj] == [(4, [5, 6], 1), (7, [], 2)]
    pts = files.read_points(spark, write(tmp_path, "p", "1,2\n3.5,-4\n")).orderBy("line_no").collect()
    assert [(r["x"], r["y"]) for r in pts] == [(1.0, 2.0), (3.5, -4.0)]


@pytest.mark.parametrize(
    "reader,text",
    [(files.read_matrix, "0,0,1\n1,0\n"), (files.read_points, "1,2\n3,y\n"), (files.read_adjacency, "1,2\n3,,4\n")],
)
def test_strict_scans_deliver_no_row_of_a_bad_file(spark, tmp_path, reader, text):
    with pytest.raises(Exception, match="at line 2"):
        reader(spark, write(tmp_path, "f", text)).take(1)


def test_degree_job_plans_one_scan_and_no_join(spark, tmp_path):
    edges = files.read_edges_lenient(spark, write(tmp_path, "e", "1,2\n1,3\n"))
    plan = degree_distribution(edges)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Join" not in plan


def test_format_tuples_and_self_loops(spark):
    sizes = spark.createDataFrame([(1, 7), (-1, 2)], "cluster bigint, size bigint")
    assert sorted(r["value"] for r in sinks.format_tuples(sizes).collect()) == ["(-1,2)", "(1,7)"]
    adj = spark.createDataFrame([(1, [2]), (3, [])], "vertex_id bigint, adjacent array<bigint>")
    edges = gr.add_self_loops(adj, gr.graph_edges_of(adj))
    assert sorted(map(tuple, edges.collect())) == [(1, 1), (1, 2), (3, 3)]


def test_overall_seed_selection(spark):
    rows = [(0, 1, 3, 10), (1, 1, 1, 11), (2, 2, 2, 12), (3, 2, 1, 11)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, vertex_id bigint")
    got = sorted(r["id"] for r in gr.select_seeds(lines, 2, group=None).collect())
    assert got == [11]
