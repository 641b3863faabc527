import math

import numpy as np
import pytest

from peneira.llm.search import PivotTable, quantize, top_k_neighbours
from tests.comparison import assert_same_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(("width", "reach"), [(2, 3), (24, 10**8)])
def test_top_k_matches_brute_force(spark, width, reach):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-reach, reach + 1, (400, width)) // rng.integers(
        1, 4, (400, 1)
    )
    rows = list(enumerate(vectors.tolist(), -200))
    queries = [*rows[::9], (1000, [0] * width)]
    result_df = top_k_neighbours(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        block_rows=30 * width,
    )
    assert_same_rows(result_df, brute_force.top_k(queries, rows))


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e9]),
        (None, [1.0]),
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [2.0, 1.0]),
        (3, [2.0, 0.5]),
        *invalid_rows,
    ]
    vectors_df = create_df(
        spark, "vec_id long, embedding array<float>", rows
    ).withColumn("vector", quantize("embedding"))
    valid_rows = [(0, [128, -1]), (1, [256]), (2, []), (3, [512, 128])]
    result_df = top_k_neighbours(
        with_conflicting_columns(vectors_df),
        with_conflicting_columns(vectors_df),
        block_rows=2,
    )
    assert_same_rows(result_df, brute_force.top_k(valid_rows, valid_rows))


def test_handles_empty_inputs(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_k_neighbours(single_row_df, empty_df).collect()
        == top_k_neighbours(empty_df, single_row_df).collect()
        == []
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (40, 32))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-3, 4, (4000, 32))
    distances = np.linalg.norm(vectors[:, None] - centroids[:16], axis=2)
    pivot_table = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(0, 4000, 200):
        scores = pivot_table.search(
            query_id, vectors[query_id], distances[query_id], 5
        )[1]
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id))[:-6:-1]
        )
    assert pivot_table.n_scored < 0.5 * 20 * 4000
