"""Hand-made cases for the operators: duplicates, self-loops, ties, empty clusters, unlisted
neighbours, unreachable cycles and isolated vertices."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshwork.functions.geometry import neighbour_groups, possible_centres
from meshwork.operators import degrees as deg
from meshwork.operators import graph as gr
from meshwork.operators import kmeans as km
from meshwork.operators import matrix as mx
from meshwork.operators.components import connected_components
from meshwork.operators.edgestore import build_edge_store
from meshwork.operators.heavy import TRACKED, count_keys
from meshwork.operators.partition import label_propagation_communities as communities
from meshwork.operators.partition import (
    grow_from_seeds,
    label_spreading_rules,
    propagate,
    pruning_news,
    pruning_partition,
)
from meshwork.operators.strong import strongly_connected_components
from meshwork.plans import partition as pp
from meshwork.runtime import fresh_dir
from meshwork.sources.snapshots import RoundSnapshots


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_degrees_count_duplicates_and_self_loops(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (1, 1), (2, 3), (4, 3)])
    assert sorted(map(tuple, deg.out_degree(edges).collect())) == [(1, 3), (2, 1), (4, 1)]
    assert sorted(map(tuple, deg.degree_distribution(edges).collect())) == [(1, 2), (3, 1)]


def test_null_source_is_one_vertex(spark):
    edges = edges_df(spark, [(None, 1), (None, 2), (5, 1)])
    assert sorted(map(tuple, deg.out_degree(edges).collect()), key=repr) == sorted(
        [(None, 2), (5, 1)], key=repr
    )


def test_top_by_degree_breaks_ties_by_vertex(spark):
    edges = edges_df(spark, [(9, 1), (9, 2), (3, 1), (3, 2), (4, 1)])
    top = deg.top_by_degree(deg.out_degree(edges), 2).collect()
    assert [tuple(r) for r in top] == [(1, 3, 2), (2, 9, 2)]


def test_matrix_product_keeps_zero_cells_and_adds_duplicates(spark):
    m = spark.createDataFrame(
        [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 0, 1.0), (2, 5, 7.0)], "i bigint, j bigint, v double"
    )
    n = spark.createDataFrame([(0, 0, 4.0), (1, 0, -2.0), (0, 1, 0.5)], "i bigint, j bigint, v double")
    cells = sorted(map(tuple, mx.matmul(m, n).collect()))
    assert cells == [(0, 0, 0.0), (0, 1, 0.5), (1, 0, 16.0), (1, 1, 2.0)]
    assert mx.partial_products(m, n).count() == 7
    summary = mx.product_summary(m, n).first().asDict()
    assert summary == {
        "m_entries": 5, "n_entries": 3, "inner_keys": 2, "products": 7, "cells": 4, "total": 18.5,
    }


def test_kmeans_tie_duplicate_and_empty_cluster(spark):
    points = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (5.0, 0.0), (8.0, 0.0), (10.0, 0.0)], "x double, y double")
    start = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 10.0, 0.0), (3, 99.0, 99.0)]
    final = km.run_kmeans(points, start, rounds=5).final
    assert [c for c, _, _ in final.centres] == [0, 1]
    (c0, x0, y0), (c1, x1, y1) = final.centres
    assert x0 == pytest.approx(7 / 3) and y0 == 0.0 and final.counts[0] == 3
    assert x1 == pytest.approx(9.0) and y1 == 0.0 and final.counts[1] == 2


def test_nearest_tie_goes_to_smallest_cid(spark):
    points = spark.createDataFrame([(5.0, 0.0)], "x double, y double")
    got = km.assign_nearest(points, [(7, 10.0, 0.0), (3, 0.0, 0.0)]).first()
    assert got["cid"] == 3 and got["distance"] == 5.0


def test_kmeans_cost_never_rises(spark):
    rows = [(float(i % 17), float((i * 7) % 13)) for i in range(300)]
    points = spark.createDataFrame(rows, "x double, y double")
    run = km.run_kmeans(points, [(0, 0.0, 0.0), (1, 5.0, 5.0), (2, 16.0, 12.0)], rounds=5)
    costs = [r.cost for r in run.rounds]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


# Adjacency lines of a small graph: ties at 3 and 5, neighbour 9 without a line, an unreachable
# cycle 6 <-> 7 and an isolated vertex 8.  Seeds are 1 and 2.
SEPARATING = [(1, [3, 4]), (2, [3]), (3, [5]), (4, [5, 9]), (5, []), (6, [7]), (7, [6]), (8, [])]


def adjacency_df(spark, lines, file_id=1):
    rows = [(k, file_id, k + 1, v, adj) for k, (v, adj) in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, line_no bigint, vertex_id bigint, adjacent array<bigint>"
    )


def sizes(df):
    return dict(Counter(r["cluster"] for r in df.collect()))


@pytest.mark.parametrize(
    "rounds,bfs,pruning,pregel",
    [
        (1, {-1: 4, 1: 2, 2: 2}, {-1: 3, 1: 1, 2: 1}, {-1: 5, 1: 2, 2: 2}),
        (2, {-1: 3, 1: 3, 2: 3}, {-1: 2, 2: 1}, {-1: 3, 1: 3, 2: 3}),
        (3, {-1: 3, 1: 3, 2: 3}, {-1: 2}, {-1: 3, 1: 3, 2: 3}),
        (6, {-1: 3, 1: 3, 2: 3}, {-1: 2}, {-1: 3, 1: 3, 2: 3}),
    ],
)
def test_partitioners_differ_as_specified(spark, rounds, bfs, pruning, pregel):
    adj = adjacency_df(spark, SEPARATING)
    seeds = spark.createDataFrame([(1,), (2,)], "id bigint")
    got_bfs = pp.bfs_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t-bfs"), rounds)
    assert sizes(got_bfs) == bfs
    snaps = pp.pruning_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t-prune"), rounds)
    assert sizes(snaps.read(rounds)) == pruning
    got_pregel = pp.spread_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t-pregel"), rounds)
    assert sizes(got_pregel) == pregel


def test_bfs_depths_and_zero_seed(spark):
    adj = adjacency_df(spark, [(0, [1]), (1, [2]), (2, []), (3, [2])])
    seeds = spark.createDataFrame([(0,), (3,)], "id bigint")
    got = {r["id"]: (r["cluster"], r["depth"]) for r in pp.bfs_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t"), 8).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (3, 1), 3: (3, 0)}


def test_repeated_lines_of_one_vertex_are_merged(spark):
    adj = adjacency_df(spark, [(1, [2]), (5, []), (1, [3])])
    seeds = spark.createDataFrame([(1,)], "id bigint")
    got = pp.spread_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t"), 5)
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 1), (5, -1)]


def test_seeds_take_first_lines_per_file_without_duplicates(spark):
    rows = [(0, 1, 2, 10, []), (1, 1, 1, 11, []), (2, 1, 3, 12, []), (3, 2, 1, 11, []), (4, 2, 2, 11, [])]
    adj = spark.createDataFrame(
        rows, "line_id bigint, file_id bigint, line_no bigint, vertex_id bigint, adjacent array<bigint>"
    )
    got = sorted(map(tuple, gr.select_seeds(adj, 2).collect()))
    assert got == [(1, 10), (1, 11), (2, 11)]


def test_generic_propagate_equals_frontier_spreading(spark):
    adj = adjacency_df(spark, SEPARATING)
    seeds = spark.createDataFrame([(1,), (2,)], "id bigint")
    start = gr.initial_labels(gr.all_vertices(adj), seeds)
    send, merge, update = label_spreading_rules()
    state = propagate(spark, start, gr.graph_edges_of(adj), F.col("cluster"), send, merge, update, 4)
    frontier = pp.spread_from_adjacency(spark, adj, seeds, fresh_dir(spark, "t"), 4)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, frontier.collect()))


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 101), (102, 102), (103, None)]
    edges = edges_df(spark, chain)
    got = dict(map(tuple, connected_components(spark, edges, deg.vertex_ids(edges), fresh_dir(spark, "cc")).collect()))
    assert all(got[i] == 0 for i in range(41))
    assert got[100] == 100 and got[101] == 100 and got[102] == 102 and got[103] == 103


def test_edge_store_salts_a_hot_source(spark):
    # Vertex 0 owns 200 of the 230 edges, far above E / buckets.
    pairs = [(0, k) for k in range(1, 201)] + [(k, k + 1) for k in range(300, 330)]
    edges = edges_df(spark, pairs)
    store = build_edge_store(spark, edges, fresh_dir(spark, "store"), buckets=4)
    hot = {r["src"]: r["fanout"] for r in store.hot.collect()}
    assert hot == {0: 4}
    salts = {r["salt"] for r in store.edges.filter("src = 0").select("salt").collect()}
    assert salts == {0, 1, 2, 3}
    senders = spark.createDataFrame([(0, 9), (300, 8)], "id bigint, cluster bigint")
    got = sorted((r["id"], r["dst"], r["cluster"]) for r in store.out_edges(senders).collect())
    assert got == sorted([(0, k, 9) for k in range(1, 201)] + [(300, 301, 8)])


def test_settled_vertices_send_nothing(spark):
    # Every vertex takes the largest id that reaches it; the cycle settles first, then the tail.
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 7)])
    vertices = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    rules = (F.col("id"), lambda: F.col("value"), F.max, F.greatest)
    always = propagate(spark, vertices, edges, *rules, 12)
    rounds = RoundSnapshots(spark, fresh_dir(spark, "settled"))
    changed = propagate(spark, vertices, edges, *rules, None, rounds, resend=lambda old, new: old != new)
    assert sorted(map(tuple, changed.collect())) == sorted(map(tuple, always.collect()))
    sending = [rounds.read(r).filter("sends").count() for r in range(rounds.latest() + 1)]
    assert sending[0] == 8 and sending[1] == 1 and sending[-1] == 0
    with pytest.raises(ValueError, match="resend"):
        propagate(spark, vertices, edges, *rules, None)


def test_reachable_pairs_of_a_small_graph(spark):
    rows = [(1, [2, 2, 1]), (1, [3]), (2, [3]), (3, [4]), (4, [5]), (9, [])]
    adj = spark.createDataFrame(rows, "vertex_id bigint, adjacent array<bigint>")
    pairs = pp.reachable_pairs(spark, adj, fresh_dir(spark, "reach"), 5)
    # Vertices 1 to 5 and 9; nothing more is reached after three hops.
    assert sorted((r["hops"], round(r["n_pairs"])) for r in pairs.collect()) == [(1, 11), (2, 14), (3, 16), (4, 16), (5, 16)]


def test_suggested_links(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (2, 2), (3, 1), (5, 9)])
    found = sorted(map(tuple, pp.suggested_links(edges, 2).collect()))
    assert found == [(1, 1, 4, 2), (1, 2, 5, 1), (3, 1, 2, 1), (3, 2, 9, 1)]


def test_suggestions_of_a_hub_are_not_spelled_out_for_every_pair(spark, monkeypatch):
    # 300 vertices point to 0, which points to 300 others; 1 is a neighbour that needs no suggestion.
    pairs = [(i, 0) for i in range(1, 301)] + [(0, i) for i in range(301, 601)] + [(1, 301), (2, 700), (700, 400)]
    formed = []
    multiply = pp.partial_products
    monkeypatch.setattr(pp, "partial_products", lambda m, n: formed.append(multiply(m, n)) or formed[-1])
    found = {}
    for row in pp.suggested_links(edges_df(spark, pairs), 3).collect():
        found.setdefault(row["id"], []).append((row["rank"], row["suggested"], row["n_shared"]))
    assert found.keys() == set(range(1, 301))
    assert found[1] == [(1, 302, 1), (2, 303, 1), (3, 304, 1)]
    assert found[2] == [(1, 400, 2), (2, 301, 1), (3, 302, 1)]
    assert all(found[i] == [(1, 301, 1), (2, 302, 1), (3, 303, 1)] for i in range(3, 301))
    assert sum(f.count() for f in formed) <= len(pairs)


@pytest.mark.parametrize("busy", [0, 20])
def test_suggestions_do_not_depend_on_which_vertices_are_hubs(spark, busy):
    random = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in zip(random.integers(0, 40, 160), 40 * random.random(160) ** 2)]
    edges = edges_df(spark, pairs)
    suggest = lambda busy: sorted(map(tuple, pp.suggested_links(edges, 3, busy).collect()))
    assert suggest(busy) == suggest(10**9)


def test_pruning_messages_follow_the_vertices_that_drop_out(spark):
    # A ring of 50 vertices, all linked both ways, and a chain that loses its head in each round.
    ring = [(i, (i + step) % 50) for i in range(50) for step in (1, 49)]
    chain = [(i, i + 1) for i in range(100, 110)]
    store = build_edge_store(spark, edges_df(spark, ring + chain), fresh_dir(spark, "prune"), buckets=4)
    vertices = spark.createDataFrame([(i,) for i in [*range(50), *range(100, 111)]], "id bigint")
    rounds = RoundSnapshots(spark, fresh_dir(spark, "rounds"))
    pruning_partition(spark, vertices, store, vertices.filter("id < 50"), 4, rounds)
    for r in range(5):
        survivors = {row["id"] for row in rounds.read(r).collect()}
        assert survivors == {*range(50), *range(100 + r, 111)}
    news = pruning_news(rounds.read(3), rounds.read(2), store, 4)
    assert list(map(tuple, news.collect())) == [(103, None, 1)]


def test_unlabelled_vertices_ask_a_large_frontier(spark):
    # Three layers of 60, 60 and 5 vertices, each linked to all of its own layer and the next.
    layers = [[0], range(100, 160), range(200, 260), range(300, 305)]
    pairs = [(a, b) for here, there in zip(layers, layers[1:]) for a in here for b in [*here, *there]]
    store = build_edge_store(spark, edges_df(spark, pairs), fresh_dir(spark, "turn"), buckets=4)
    seeds = spark.createDataFrame([(0,)], "id bigint")

    def grow(least_saving):
        rounds = RoundSnapshots(spark, fresh_dir(spark, "grow"))
        found = grow_from_seeds(spark, store, seeds, None, rounds, least_saving=least_saving)
        return found, sorted(map(tuple, found.reached().collect()))

    pushed, expected = grow(10**9)
    turned, got = grow(100)
    assert got == expected and len(got) == 126 and pushed.turned == []
    assert 3 in turned.turned  # the layer of 60 against 5 vertices that are left
    frontier = turned.snapshots.read(2)
    left = spark.createDataFrame([(i,) for i in layers[3]], "id bigint")
    assert store.towards(left).out_edges(frontier).count() == 60 * 5
    assert store.out_edges(frontier).count() == 60 * 65


def test_edge_store_join_keeps_stored_edges_in_place(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        edges = edges_df(spark, [(k % 17, k) for k in range(500)])
        store = build_edge_store(spark, edges, fresh_dir(spark, "store"), buckets=8)
        senders = spark.range(40).select(F.col("id"), F.lit(1).alias("cluster"))
        plan = store.out_edges(senders)._jdf.queryExecution().executedPlan().toString()
        stored_scan = [line for line in plan.splitlines() if "Bucketed: true" in line]
        assert stored_scan, plan
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_approximate_summaries_are_within_bounds(spark):
    from meshwork.operators import sketches

    pairs = [(k % 997, (k * 31) % 5003) for k in range(20000)] + [(None, 1), (7, None)]
    edges = edges_df(spark, pairs)
    exact = len({v for pair in pairs for v in pair if v is not None})
    estimate = sketches.approx_distinct_vertices(edges).first()["n_vertices"]
    assert abs(estimate - exact) <= 0.02 * exact
    heavy = {r["vertex"]: r["est_count"] for r in sketches.heavy_sources(edges_df(spark, [(1, 2)] * 50 + [(k, 0) for k in range(2, 200)])).collect()}
    assert heavy == {1: 50}
    quantiles = {r["q"]: r["degree"] for r in sketches.approx_degree_quantiles(edges).collect()}
    assert set(quantiles) == {0.5, 0.9, 0.99, 0.999}


def test_nearest_centre_matches_brute_force_across_blocks(spark):
    import math
    import random

    rng = random.Random(7)
    centres = [(cid, float(cid % 30), float(cid // 30)) for cid in range(600)]
    centres.append((650, 5.0, 0.0))  # same position as cid 5, in a later block
    points = [(k, rng.uniform(-2, 32), rng.uniform(-2, 22)) for k in range(3000)] + [(9999, 5.0, 0.0)]
    df = spark.createDataFrame(points, "point_id bigint, x double, y double")
    got = {r["point_id"]: (r["cid"], r["distance"]) for r in km.assign_nearest(df, centres).collect()}

    def brute(x, y):
        return min((math.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), cid) for cid, cx, cy in centres)

    for pid, x, y in points:
        distance, cid = brute(x, y)
        assert got[pid] == (cid, distance)
    assert got[9999] == (5, 0.0)


def test_most_centres_are_skipped_and_ties_kept():
    rng = np.random.default_rng(5)
    cx, cy = (np.round(rng.uniform(0, 100, 2000)) for _ in range(2))  # many share a place
    px, py = (np.round(rng.uniform(-5, 105, 10_000), 1) for _ in range(2))
    px[:3], py[3] = (np.nan, np.inf, -np.inf), np.nan
    compared, seen = 0, []
    for group in neighbour_groups(px, py):
        possible = possible_centres(px[group], py[group], cx, cy)
        compared += len(group) * len(possible)
        seen += group.tolist()
        if np.isfinite(px[group] + py[group]).all():
            distance = np.hypot(px[group, None] - cx, py[group, None] - cy)
            ties = np.unique(np.nonzero(distance <= distance.min(axis=1, keepdims=True))[1])
            assert np.isin(ties, possible).all()
    assert sorted(seen) == list(range(10_000))
    assert compared < 0.3 * len(px) * len(cx)


def test_state_layout_follows_the_broadcast_threshold(spark):
    edges = edges_df(spark, [(k, k + 1) for k in range(100)])
    store = build_edge_store(spark, edges, fresh_dir(spark, "store"), buckets=4)
    assert store.rows == 100 and store.state_layout(spark) is None
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    try:
        assert store.state_layout(spark) == ["id"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_send_and_merge_nearest_labels(spark):
    state = spark.createDataFrame([(1, 1, 0), (2, -1, None), (3, 3, 2)], "id bigint, cluster bigint, depth int")
    adj = spark.createDataFrame([(1, [4]), (2, [4]), (3, [4, 5]), (3, [5])], "vertex_id bigint, adjacent array<bigint>")
    sent = gr.send_labels(state, adj)
    assert sorted(map(tuple, sent.collect())) == [(4, 1, 1), (4, 3, 3), (5, 3, 3), (5, 3, 3)]
    messages = spark.createDataFrame([(4, 1, 2), (4, 9, 2), (4, 7, 1), (5, 3, 3)], "id bigint, cluster bigint, depth int")
    merged = sorted(map(tuple, gr.merge_nearest_label(messages).collect()))
    assert merged == [(4, 7, 1), (5, 3, 3)]


def test_adopt_labels_takes_depth_with_the_label(spark):
    columns = "id bigint, cluster bigint, depth int"
    state = spark.createDataFrame([(0, 0, 0), (1, -1, None), (2, -1, None), (3, 7, 1)], columns)
    merged = spark.createDataFrame([(0, 9, 2), (1, 7, 2), (8, 0, 1)], columns)
    inner = {(0, 0, 0), (1, 7, 2)}
    left = inner | {(2, -1, None), (3, 7, 1)}
    expected = {"inner": inner, "left": left, "full": left | {(8, 0, 1)}}
    for how, rows in expected.items():
        assert set(map(tuple, gr.adopt_labels(state, merged, how).collect())) == rows


def test_walk_counts_pass_the_initial_message_through_update(spark):
    adj = spark.createDataFrame([(1, [2, 2]), (2, [3]), (3, []), (4, [4])], "vertex_id bigint, adjacent array<bigint>")
    got = dict(map(tuple, pp.walk_counts(spark, adj, fresh_dir(spark, "w"), 3).collect()))
    assert got == {1: 1, 2: 3, 3: 4, 4: 4}


def test_resumed_bfs_refuses_another_graph_and_honours_fewer_rounds(spark):
    columns = "vertex_id bigint, adjacent array<bigint>"
    chain = spark.createDataFrame([(1, [2]), (2, [3]), (3, [])], columns)
    seeds = spark.createDataFrame([(1,)], "id bigint")
    folder = fresh_dir(spark, "resume")
    full = sorted(map(tuple, pp.resumable_bfs(spark, chain, seeds, folder).collect()))
    assert full == [(1, 1, 0), (2, 1, 1), (3, 1, 2)]
    short = pp.resumable_bfs(spark, chain, seeds, folder, rounds=1)
    assert sorted(map(tuple, short.collect())) == [(1, 1, 0), (2, 1, 1), (3, -1, None)]
    other = spark.createDataFrame([(1, [3]), (2, [3]), (3, [])], columns)
    with pytest.raises(ValueError, match="another input"):
        pp.resumable_bfs(spark, other, seeds, folder)


def test_edge_store_computes_the_edges_once_and_writes_one_file_per_bucket(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(batch.num_rows)
            yield batch

    edges = edges_df(spark, [(k % 31, k) for k in range(400)]).repartition(4).mapInArrow(count, "src bigint, dst bigint")
    store = build_edge_store(spark, edges, fresh_dir(spark, "once"), buckets=8)
    assert seen.value == 400 and store.edges.count() == 400
    assert len(store.edges.inputFiles()) <= 8
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("meshwork_bucketed")]


def test_hot_inner_index_is_cut_into_blocks(spark):
    # Index 0 forms 60 * 40 of the products, the others one each.
    m = spark.createDataFrame([(i, 0, 1.0) for i in range(60)] + [(5, k, 2.0) for k in range(1, 9)], "i bigint, j bigint, v double")
    n = spark.createDataFrame([(0, j, 1.0) for j in range(40)] + [(k, 3, 2.0) for k in range(1, 9)], "i bigint, j bigint, v double")
    ((k, rows, cols),) = mx.hot_indices(m, n, 8)
    assert k == 0 and rows * cols >= 8
    got = {(r["i"], r["j"]): r["v"] for r in mx.matmul(m, n).collect()}
    assert len(got) == 2400 and got[5, 3] == 33.0 and got[0, 0] == 1.0
    assert mx.partial_products(m, n).count() == 2408


def test_even_inner_indices_are_not_cut(spark):
    m = spark.range(4000).selectExpr("id AS i", "id % 100 AS j", "1D AS v")
    n = spark.range(3000).selectExpr("id % 100 AS i", "id AS j", "1D AS v")
    assert mx.hot_indices(m, n, 8) == []
    assert mx.hot_indices(m.limit(0), n, 8) == mx.hot_indices(m.limit(0), n.limit(0), 8) == []
    assert mx.partial_products(m, n).count() == 100 * 40 * 30


def test_frequent_keys_are_found_among_more_keys_than_counters(spark):
    # Key -1 has a fifth of the rows and -2 a hundredth; the others have one row each.
    rows = spark.range(100_000).selectExpr("CASE WHEN id % 5 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 ELSE id END AS k")
    nulls = spark.range(50).selectExpr("CAST(NULL AS BIGINT) AS k")
    (counts,) = count_keys((rows.unionByName(nulls), "k"))
    bound = 100_000 * 3.5 / TRACKED
    assert counts.rows == 100_000 and abs(counts.distinct / 79_002 - 1) < 0.05
    assert 20_000 <= counts.frequent[-1] <= 20_000 + bound and 1000 <= counts.frequent[-2] <= 1000 + bound
    assert max((n for k, n in counts.frequent.items() if k >= 0), default=0) <= 1 + bound


def plain_pagerank(pairs, iterations, seeds=None):
    ids = sorted({x for pair in pairs for x in pair if x is not None})
    links = [pair for pair in pairs if None not in pair]
    seeds = set(ids if seeds is None else seeds) & set(ids)
    restart = {i: 1 / len(seeds) if i in seeds else 0.0 for i in ids}
    n_out = {i: sum(src == i for src, _ in links) for i in ids}
    rank = restart
    for _ in range(iterations):
        pool = sum(rank[i] for i in ids if not n_out[i])
        new = {i: (0.15 + 0.85 * pool) * restart[i] for i in ids}
        for src, dst in links:
            new[dst] += 0.85 * rank[src] / n_out[src]
        rank = new
    return rank


def test_convergence_report_rows(spark):
    from meshwork.plans.kmeans import convergence_report

    points = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (10.0, 0.0)], "x double, y double")
    report = convergence_report(points, [(0, 0.0, 0.0), (1, 9.0, 0.0), (2, 99.0, 0.0)])
    assert list(map(tuple, report.collect())) == [(1, 3, 5.0, 2, [2]), (2, 2, 2.0, 0, [])]


def test_communities_settle_on_graphs_where_joint_changes_swing(spark, tmp_path):
    # A cycle of even length and a star: all vertices changing at once never come to rest.
    pairs = [(i, (i + 1) % 8) for i in range(8)] + [(20, i) for i in range(21, 27)] + [(30, 30)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in sorted({x for p in pairs for x in p})], "id long")
    found = communities(spark, vertices, edges, 2, RoundSnapshots(spark, str(tmp_path / "state")))
    label = {r["id"]: r["community"] for r in found.collect()}
    assert label[30] == 30 and len({label[i] for i in range(20, 27)}) == 1
    for i in range(8):
        around = [label[(i - 1) % 8], label[(i + 1) % 8]]
        assert around.count(label[i]) == max(map(around.count, around))


def test_strong_components_of_cycles_joined_one_way(spark, tmp_path):
    # Two cycles joined by a path, a cycle reached from a smaller id, and a tail.
    pairs = [(5, 6), (6, 7), (7, 5), (7, 8), (8, 3), (3, 4), (4, 3), (1, 9), (9, 10), (10, 9), (4, 12), (2, 2), (5, None)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in (*range(1, 11), 12)], "id long")
    got = strongly_connected_components(edges, vertices, str(tmp_path / "work")).collect()
    assert {r["id"]: r["component"] for r in got} == {
        1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 9, 12: 12
    }


def test_colours_are_only_spread_outside_the_largest_strong_component(spark, tmp_path, monkeypatch):
    from meshwork.operators import strong

    # A ring of 40 vertices with a shortcut, a pair that leads into it and a triangle behind it.
    ring = [(i, (i + 1) % 40) for i in range(40)] + [(20, 10), (10, 30)]
    edges = edges_df(spark, ring + [(50, 51), (51, 50), (51, 3), (7, 60), (60, 61), (61, 62), (62, 60)])
    coloured = []
    spread = strong.spread_smallest
    monkeypatch.setattr(strong, "spread_smallest", lambda e, *rest: coloured.append(e.count()) or spread(e, *rest))
    got = dict(map(tuple, strong.strongly_connected_components(edges, deg.vertex_ids(edges), str(tmp_path / "work")).collect()))
    assert got == {i: 0 for i in range(40)} | {50: 50, 51: 50, 60: 60, 61: 60, 62: 60}
    assert coloured and max(coloured) <= 5
