"""Test the multi-index against brute-force Hamming distance, and neighbour search against exact cosine similarity."""

import math

import numpy as np
import pytest

from gridflow.llm.binary_codes import (
    CODE_BITS,
    MultiIndex,
    hamming_distance,
    fit_encoder,
)
from gridflow.llm.neighbours import build_index, exact_neighbours, nearest_neighbours
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("radius", [0, 5, 11, 12, 40, 61, CODE_BITS])
def test_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(20, 16))[rng.integers(0, 20, 600)]
        + rng.normal(size=(600, 16)) / 6
    )
    codes = fit_encoder(vectors).encode(vectors)
    expected = np.nonzero(
        [hamming_distance(codes, query) <= radius for query in codes[:30]]
    )
    assert np.array_equal(MultiIndex(codes).within(codes[:30], radius), expected)


def test_recall_across_shards_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 32))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, sample_rows=500)
    queries = df.filter("vec_id % 50 = 0")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = set()
    for query_id in range(0, 9000, 50):
        ranked_ids = np.argsort(
            -np.round(unit_vectors @ unit_vectors[query_id], 12), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:5].tolist()
        }

    neighbours = (
        nearest_neighbours(index, queries).orderBy("query_id", "rank").collect()
    )
    assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5] * 180
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        math.isclose(
            row.score,
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id],
            abs_tol=1e-12,
        )
        for row in neighbours
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert {
        (row.query_id, row.vec_id) for row in exact_neighbours(index, queries).collect()
    } == ground_truth


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (1, [1e-300]),
        (3, [-1.0, 0.0]),
        (3, [-3.0, 4.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours_df = nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 50")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -0.6),
    ]


def test_handles_empty_index_and_empty_queries(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(0, [1.0, 2.0])])
    )
    assert nearest_neighbours(build_index(empty_df), single_row_df).isEmpty()
    assert nearest_neighbours(build_index(single_row_df), empty_df).isEmpty()
