"""Properties over generated inputs: laws of the degree histogram, the product against NumPy,
vertex conservation of the spreading loop, and independence from partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meshwork.operators import degrees as deg
from meshwork.operators import graph as gr
from meshwork.operators import matrix as mx
from meshwork.operators.partition import label_spreading_rules, propagate
from meshwork.plans import partition as pp
from meshwork.runtime import fresh_dir

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

edge_lists = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 12)), st.integers(0, 12)), min_size=1, max_size=60
)


@SETTINGS
@given(edge_lists)
def test_histogram_laws(spark, pairs):
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    hist = deg.degree_distribution(edges).collect()
    assert sum(r["degree"] * r["n_vertices"] for r in hist) == len(pairs)
    assert sum(r["n_vertices"] for r in hist) == len({s for s, _ in pairs})
    shuffled = deg.degree_distribution(edges.repartition(7, "dst")).collect()
    assert sorted(map(tuple, hist)) == sorted(map(tuple, shuffled))


entries = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-3, 3)), min_size=1, max_size=25
)


@SETTINGS
@given(entries, entries)
def test_product_equals_numpy(spark, m_rows, n_rows):
    m = spark.createDataFrame([(i, j, float(v)) for i, j, v in m_rows], "i bigint, j bigint, v double")
    n = spark.createDataFrame([(i, j, float(v)) for i, j, v in n_rows], "i bigint, j bigint, v double")
    dense_m, dense_n = np.zeros((5, 5)), np.zeros((5, 5))
    touched_m, touched_n = np.zeros((5, 5), bool), np.zeros((5, 5), bool)
    for i, j, v in m_rows:
        dense_m[i, j] += v
        touched_m[i, j] = True
    for i, j, v in n_rows:
        dense_n[i, j] += v
        touched_n[i, j] = True
    expected = dense_m @ dense_n
    has_product = (touched_m.astype(int) @ touched_n.astype(int)) > 0
    got = {(r["i"], r["j"]): r["v"] for r in mx.matmul(m, n).collect()}
    assert set(got) == {(i, j) for i in range(5) for j in range(5) if has_product[i, j]}
    for (i, j), v in got.items():
        assert v == expected[i, j]


graphs = st.lists(
    st.tuples(st.integers(0, 9), st.lists(st.integers(0, 12), max_size=4)), min_size=1, max_size=12
)


@SETTINGS
@given(graphs, st.integers(1, 4))
def test_spreading_keeps_every_vertex_and_matches_propagate(spark, lines, rounds):
    rows = [(k, 1, k + 1, v, adj) for k, (v, adj) in enumerate(lines)]
    adj = spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, line_no bigint, vertex_id bigint, adjacent array<bigint>"
    )
    seeds = gr.select_seeds(adj, 2)
    result = pp.spread_from_adjacency(spark, adj, seeds, fresh_dir(spark, "prop"), rounds)
    vertices = {v for v, _ in lines} | {n for _, adj_ in lines for n in adj_}
    got = {r["id"]: r["cluster"] for r in result.collect()}
    assert set(got) == vertices
    start = gr.initial_labels(gr.all_vertices(adj), seeds)
    send, merge, update = label_spreading_rules()
    brute = propagate(spark, start, gr.graph_edges_of(adj), F.col("cluster"), send, merge, update, rounds)
    assert {r["id"]: r["value"] for r in brute.collect()} == got
