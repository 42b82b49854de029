"""Streaming jobs give the batch answer whatever the batch cuts, arrival order and restarts."""

from __future__ import annotations

import datetime
import os
import shutil

import pyarrow.parquet as pq
import pytest

from meshwork.plans import degrees as pd
from meshwork.streaming import edges as se
from meshwork.streaming import matrix as sm
from meshwork.streaming import points as sp
from tests.conftest import data_root, oracle_for, rows_of


def split_table(source_root: str, target_root: str, name: str, pieces: int, reverse: bool = False):
    """Write table ``name`` as a folder of ``pieces`` Parquet files (rows in file order)."""
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    folder = os.path.join(target_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    chunks = [table.slice(k * step, step) for k in range(pieces)]
    if reverse:
        chunks.reverse()
    for k, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


@pytest.mark.parametrize("reverse", [False, True])
def test_edge_streams_in_many_batches(spark, oracles, tmp_path, reverse):
    root = str(tmp_path)
    split_table(data_root("sf0.001"), root, "graph_edges", 5, reverse)
    oracle = oracle_for(oracles, "sf0.001")
    assert rows_of(se.stream_out_degree(spark, root, max_files=1).collect()) == oracle.rows(se.STREAM_OUT_DEGREE_SQL)
    assert rows_of(se.stream_dedupe_edges(spark, root, max_files=1).collect()) == oracle.rows(se.STREAM_DEDUPE_EDGES_SQL)
    assert rows_of(se.stream_first_seen_vertices(spark, root, max_files=1).collect()) == oracle.rows(
        se.STREAM_FIRST_SEEN_VERTICES_SQL
    )


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [3, 0, 4, 2, 1]])
def test_hourly_counts_in_any_file_order(spark, oracles, tmp_path, order):
    root = str(tmp_path)
    folder = split_table(data_root("sf0.001"), root, "graph_edges", 5)
    for age, k in enumerate(order):  # files are read by modification time
        os.utime(os.path.join(folder, f"part-{k:03d}.parquet"), (1_700_000_000 + age, 1_700_000_000 + age))
    got = rows_of(se.stream_hourly_edge_counts(spark, root, max_files=1).collect())
    assert got == oracle_for(oracles, "sf0.001").rows(se.STREAM_HOURLY_EDGE_COUNTS_SQL)


def test_hourly_counts_go_on_after_a_restart(spark, oracles, tmp_path):
    source, root = tmp_path / "all", tmp_path / "landing"
    folder = split_table(data_root("sf0.001"), str(source), "graph_edges", 3)
    os.makedirs(root / "graph_edges.parquet")
    for k in range(3):
        shutil.copy(os.path.join(folder, f"part-{k:03d}.parquet"), root / "graph_edges.parquet")
        got = se.maintain_hourly_edge_counts(spark, str(root), str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    assert rows_of(got.collect()) == oracle_for(oracles, "sf0.001").rows(se.STREAM_HOURLY_EDGE_COUNTS_SQL)


@pytest.mark.parametrize(
    "job,table,sql",
    [
        (se.forward_edges_once, "graph_edges", se.STREAM_DEDUPE_EDGES_SQL),
        (se.maintain_first_seen, "graph_edges", se.STREAM_FIRST_SEEN_VERTICES_SQL),
        (sp.assign_arriving_points, "points", sp.STREAM_POINT_ASSIGNMENT_SQL),
        (sm.maintain_matrix_product, "matrix_entries", sm.STREAM_MATRIX_PRODUCT_SQL),
        (sp.maintain_centroids, "points", None),
    ],
)
def test_streams_go_on_after_a_restart(spark, oracles, tmp_path, job, table, sql):
    source, root = tmp_path / "all", tmp_path / "landing"
    folder = split_table(data_root("sf0.001"), str(source), table, 2)
    split_table(data_root("sf0.001"), str(root), "centroids", 1)
    os.makedirs(root / f"{table}.parquet")
    for k in range(2):
        shutil.copy(os.path.join(folder, f"part-{k:03d}.parquet"), root / f"{table}.parquet")
        got = job(spark, str(root), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    if sql is None:
        usable = spark.read.parquet(str(root / f"{table}.parquet")).dropna(subset=["x", "y"])
        assert sum(r["n"] for r in got.collect()) == usable.dropDuplicates(["point_id"]).count()
    else:
        assert rows_of(got.collect()) == oracle_for(oracles, "sf0.001").rows(sql)


def test_degree_table_takes_later_days(spark, tmp_path):
    day = lambda d, src: (src, datetime.datetime(2026, 3, d))
    edges = lambda rows: spark.createDataFrame(rows, "src long, created_at timestamp_ntz")
    first = [day(1, 5), day(1, 5), day(1, None)]
    pd.upsert_degrees_by_day(spark, edges(first), str(tmp_path)).collect()
    got = pd.upsert_degrees_by_day(spark, edges([*first, day(2, 5), day(3, 8)]), str(tmp_path))
    assert rows_of(got.collect()) == rows_of([(5, 3), (8, 1), (None, 1)])


def test_degree_table_takes_late_edges_of_counted_days(spark, tmp_path):
    day = lambda d, src: (src, datetime.datetime(2026, 3, d))
    edges = lambda rows: spark.createDataFrame(rows, "src long, created_at timestamp_ntz")
    first, late = [day(1, 5), day(1, None), day(2, 5)], [day(1, 5), day(1, 7), day(1, None)]
    for rows in (first, [*first, *late], [*first, *late], [day(3, 7)]):
        got = pd.upsert_degrees_by_day(spark, edges(rows), str(tmp_path))
    assert rows_of(got.collect()) == rows_of([(5, 3), (7, 2), (None, 2)])


def test_degree_table_takes_batches_of_only_late_edges(spark, tmp_path):
    edges = lambda rows: spark.createDataFrame([(s, datetime.datetime(2026, 3, 1)) for s in rows], "src long, created_at timestamp_ntz")
    for batch, rows in [("a", [5, 5, None]), ("late", [5]), ("late", [5]), ("a", [5, 5, None]), ("b", [7])]:
        got = pd.upsert_degrees_by_day(spark, edges(rows), str(tmp_path), batch)
    assert rows_of(got.collect()) == rows_of([(5, 3), (7, 1), (None, 1)])


def test_late_edges_do_not_depend_on_the_time_zone(spark):
    # A clock change in New York lies between the two times.
    rows = [(1, datetime.datetime(2026, 3, 8, 3, 30)), (2, datetime.datetime(2026, 3, 8, 1, 40))]
    edges = spark.createDataFrame(rows, "edge_id long, created_at timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [(r["edge_id"], r["lag_seconds"]) for r in se.late_edges(edges).collect()] == [(2, 6600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_out_degree_restart_neither_loses_nor_double_counts(spark, oracles, tmp_path):
    root = str(tmp_path / "landing")
    folder = split_table(data_root("sf0.001"), root, "graph_edges", 4)
    held_back = sorted(os.listdir(folder))[-1]
    os.rename(os.path.join(folder, held_back), str(tmp_path / held_back))
    table_root, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")
    se.maintain_out_degree(spark, root, table_root, checkpoint, max_files=1)
    se.maintain_out_degree(spark, root, table_root, checkpoint, max_files=1)
    os.rename(str(tmp_path / held_back), os.path.join(folder, held_back))
    log = se.maintain_out_degree(spark, root, table_root, checkpoint, max_files=1)
    got = rows_of(log.latest_by_key(["vertex"]).collect())
    assert got == oracle_for(oracles, "sf0.001").rows(se.STREAM_OUT_DEGREE_SQL)


def test_matrix_stream_in_many_batches(spark, oracles, tmp_path):
    root = str(tmp_path)
    split_table(data_root("odd"), root, "matrix_entries", 4, reverse=True)
    got = rows_of(sm.stream_matrix_product(spark, root, max_files=1).collect())
    assert got == oracle_for(oracles, "odd").rows(sm.STREAM_MATRIX_PRODUCT_SQL)


def test_point_stream_in_many_batches(spark, oracles, tmp_path):
    root = str(tmp_path)
    split_table(data_root("sf0.001"), root, "points", 3)
    split_table(data_root("sf0.001"), root, "centroids", 1)
    got = rows_of(sp.stream_point_assignment(spark, root, max_files=1).collect())
    assert got == oracle_for(oracles, "sf0.001").rows(sp.STREAM_POINT_ASSIGNMENT_SQL)


def test_online_kmeans_counts_every_distinct_point(spark, tmp_path):
    root = str(tmp_path)
    split_table(data_root("sf0.001"), root, "points", 3)
    split_table(data_root("sf0.001"), root, "centroids", 1)
    got = sp.stream_kmeans_online(spark, root, max_files=1).collect()
    usable = spark.read.parquet(os.path.join(root, "points.parquet")).dropna(subset=["x", "y"])
    assert sum(r["n"] for r in got) == usable.dropDuplicates(["point_id"]).count()


def test_degree_table_upsert_is_idempotent(spark, oracles):
    root = data_root("sf0.001")
    edges = spark.read.parquet(os.path.join(root, "graph_edges.parquet"))
    table_root = str(spark.sparkContext.getCheckpointDir()) + "/upsert-twice"
    pd.upsert_degrees_by_day(spark, edges, table_root)
    again = pd.upsert_degrees_by_day(spark, edges, table_root)
    assert rows_of(again.collect()) == oracle_for(oracles, "sf0.001").rows(pd.OUT_DEGREE_SQL)
