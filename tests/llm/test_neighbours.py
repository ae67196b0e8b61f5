"""Test nearest neighbour search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from gristline.llm.neighbours import find_nearest_neighbours, plan_task_grid
from tests.support import INF, NAN, physical_plan

SCHEMA = "vec_id long, embedding array<float>, block string, dimension string"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ranked = [i for i in np.argsort(-scores, stable=True) if i != query_id]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("block_components", [2**19, 600, 100])
def test_search_matches_brute_force(table, block_components):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 24)) * np.exp(rng.normal(size=(900, 1)))
    vectors[:100, 0] *= 1e3
    vectors[100:400] = 3 * vectors[400]
    vectors[400:500] = vectors[500] + 1e-4 * rng.normal(size=(100, 24))
    vectors[520], vectors[540] = 1e-30 * vectors[520], 1e30 * vectors[540]
    vectors = vectors.astype(np.float32)
    df = table(
        SCHEMA, [(i, vector.tolist(), "x", None) for i, vector in enumerate(vectors)]
    )
    actual = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 20, block_components
    )
    expected = list(brute_force_top_k(vectors, range(0, 900, 20), 20))
    assert sorted(map(tuple, actual.collect())) == expected
    assert "Cartesian" not in physical_plan(
        actual
    ) and "Broadcast" not in physical_plan(actual)


def test_task_grid_minimizes_block_replication_within_task_and_core_limits():
    assert plan_task_grid(800, 16_000, n_cores=4_000) == (100, 2_000)
    assert plan_task_grid(2, 6, n_cores=8) == (2, 4)
    assert plan_task_grid(1, 1, n_cores=8) == (1, 1)


def test_invalid_vectors_are_ignored(table):
    vectors = [
        [1.0, 2.0],
        [-1.0, 0.0],
        [2.0, 0.0],
        [0.0, 1.0],
        [1.0, 1.0, 1.0],
        None,
        [],
    ]
    vectors += [[0.0, -0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0]]
    pairs = [*enumerate(vectors), (None, [9.0, 9.0]), (2, [2.0, 0.0])]
    df = table(SCHEMA, [(*pair, None, None) for pair in pairs])
    actual = find_nearest_neighbours(
        df.filter("vec_id = 0 OR vec_id > 3"), df, 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(table):
    assert (
        find_nearest_neighbours(table(SCHEMA, []), table(SCHEMA, []), 20).collect()
        == []
    )
