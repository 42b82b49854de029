"""Analytics whose results are checked against plain computations over small tables."""

from __future__ import annotations

from meshwork.operators import kmeans as km
from meshwork.operators import sketches
from meshwork.operators.degrees import vertex_ids


def reachable(start: int, links: dict[int, set[int]]) -> set[int]:
    seen, waiting = {start}, [start]
    while waiting:
        new = links.get(waiting.pop(), set()) - seen
        seen |= new
        waiting.extend(new)
    return seen


def peel(neighbours: dict[int, set[int]]) -> dict[int, int]:
    left, core, k = {x: set(n) for x, n in neighbours.items()}, {}, 0
    while left:
        x = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[x]))
        core[x] = k
        for other in left.pop(x):
            left[other].discard(x)
    return core


def neighbours_of(rows) -> dict[int, set[int]]:
    found = {x: set() for r in rows for x in r if x is not None}
    for a, b in rows:
        if a is not None and b is not None and a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def test_quantiles_of_known_degrees(spark):
    edges = spark.createDataFrame([(k, i) for k in range(1, 101) for i in range(k)], "src long, dst long")
    got = {r["q"]: r["degree"] for r in sketches.approx_degree_quantiles(edges).collect()}
    assert got == {0.5: 50, 0.9: 90, 0.99: 99, 0.999: 100}


def test_kmeans_stops_when_centroids_move_no_further_than_the_tolerance(spark):
    points = spark.createDataFrame([(float(x), 0.0) for x in (0, 1, 2, 9, 10)], "x double, y double")
    start = [(0, 0.0, 0.0), (1, 1.0, 0.0)]
    settled = km.run_kmeans(points, start, rounds=None, tolerance=0.0)
    assert len(settled.rounds) == 3 and settled.final.centres == [(0, 1.0, 0.0), (1, 9.5, 0.0)]
    loose = km.run_kmeans(points, start, rounds=None, tolerance=4.5)
    assert len(loose.rounds) == 1 and loose.final.centres == [(0, 0.0, 0.0), (1, 5.5, 0.0)]
