"""How many near vectors of a dense topic meet in a leaf as the table grows."""

import numpy as np
import pytest

from meshwork.llm import embedlink


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("rows", [5_000, 200_000])
def test_near_vectors_of_a_dense_topic_meet(rows):
    # A third of the vectors share a topic and have cosines around 0.9; 40 of them are queries.
    random = np.random.default_rng(1)
    topic = unit(random.normal(size=(1, 64))) + np.sqrt((1 / 0.9 - 1) / 64) * random.normal(size=(rows // 3, 64))
    vectors = np.concatenate([unit(topic), unit(random.normal(size=(rows - rows // 3, 64)))])
    forest = embedlink.grow_forest(vectors[random.permutation(rows)[:20_000]], rows)
    queries = forest.leaves(vectors[:40])
    near = vectors[:40] @ vectors[: rows // 3].T >= 0.9
    met = np.zeros_like(near)
    for at in range(0, rows // 3, 10_000):
        row, leaf = forest.leaves(vectors[at : min(at + 10_000, rows // 3)])
        for query in range(40):
            met[query, at + row[np.isin(leaf, queries[1][queries[0] == query])]] = True
    assert (near & met).sum() >= 0.95 * near.sum()


def test_split_points_do_not_grow_with_the_table():
    sample = unit(np.random.default_rng(2).normal(size=(4000, 16)))
    small, large = (embedlink.grow_forest(sample, rows, trees=2) for rows in (10**6, 10**12))
    count = lambda forest: sum(map(len, forest.splits)) + sum(map(len, forest.deeper))
    assert count(large) <= 1.1 * count(small)
    row, leaf = large.leaves(sample[:5])
    assert set(row) == set(range(5))
