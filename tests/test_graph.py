"""Test graph operators against brute-force search and a direct solver, using graphs that span multiple blocks."""

import random

import numpy as np
import pytest

from gridflow.operators import harmonic
from gridflow.operators.graph import connected_components, nearest_sources
from gridflow.operators.harmonic import harmonic_fill
from gridflow.session import materialize
from tests.brute_force import shortest_path_lengths, solve_harmonic_values
from tests.compare import collect_rows

EDGE_SCHEMA = "node long, block long, other long, other_block long"


def symmetrize_edges(pairs):
    return sorted({*pairs, *((b, a) for a, b in pairs)})


def make_path_edges(start, stop):
    return [(node, node + 1) for node in range(start, stop - 1)]


@pytest.mark.parametrize("task_edges", [1_000, 60])
def test_connected_components_span_blocks(spark, task_edges):
    rng = random.Random(5)
    node_ids = dict(enumerate(rng.sample(range(2**62, 2**62 + 999), 90)))
    pairs = symmetrize_edges(
        [
            (node_ids[a], node_ids[b])
            for a, b in make_path_edges(0, 50)
            + make_path_edges(50, 52)
            + [(60, n) for n in range(61, 90)]
        ]
    )
    edges_df = materialize(
        spark.createDataFrame([(a, a % 7, b, b % 7) for a, b in pairs], EDGE_SCHEMA)
    )
    labels = dict(collect_rows(connected_components(edges_df, task_edges=task_edges)))
    assert set(labels) == {node for node, _ in pairs}
    for node, label in labels.items():
        assert {other for other in labels if labels[other] == label} == set(
            shortest_path_lengths(pairs, node)
        )
        assert label in shortest_path_lengths(pairs, node)


def test_shortest_path_can_exit_and_reenter_block(spark):
    # Nodes below 100 share a block. The path via node 100 is shorter than the in-block path; 300 and 301 are unreachable.
    pairs = symmetrize_edges(
        make_path_edges(0, 41)
        + [(0, 100), (100, 30), (40, 200), (200, 201), (300, 301)]
    )
    sources = [0, 201, 400]
    edges_df = materialize(
        spark.createDataFrame(
            [(a, a // 100, b, b // 100) for a, b in pairs], EDGE_SCHEMA
        )
    )
    sources_df = spark.createDataFrame(
        [(s, s // 100, s) for s in sources], "node long, block long, source long"
    )
    result = nearest_sources(edges_df, sources_df)
    distances = {source: shortest_path_lengths(pairs, source) for source in sources}
    nodes = {node for path_lengths in distances.values() for node in path_lengths}
    expected = [
        (node, *min((distances[s][node], s) for s in sources if node in distances[s]))
        for node in nodes
    ]
    assert sorted(collect_rows(result)) == sorted(expected)


def assert_fill_matches_direct_solve(spark, pairs, known_values, get_block, task_edges):
    rows = [
        (a, get_block(a), b, get_block(b), known_values.get(b), 1.0)
        for a, b in pairs
        if a not in known_values
    ]
    edges_df = materialize(
        spark.createDataFrame(rows, f"{EDGE_SCHEMA}, known double, weight double")
    )
    actual = dict(collect_rows(harmonic_fill(edges_df, task_edges)))
    expected = solve_harmonic_values(pairs, known_values)
    assert set(actual) == set(expected)
    assert np.allclose(
        [actual[node] for node in expected], list(expected.values()), rtol=1e-4, atol=0
    )


@pytest.mark.parametrize(
    "task_edges", [10_000, 300], ids=["in one task", "across tasks"]
)
def test_harmonic_fill_sets_unknown_nodes_to_neighbour_mean(spark, task_edges):
    pairs = symmetrize_edges(
        make_path_edges(0, 400) + [(1, 3), (1000, 0), (1000, 1001), (2000, 2001)]
    )
    known_values = {0: 0.25, 399: 5000.0, 1001: 7.0}
    assert_fill_matches_direct_solve(
        spark, pairs, known_values, lambda node: node // 100, task_edges
    )


def test_harmonic_fill_converges_in_fewer_jobs_than_grid_width(spark, monkeypatch):
    # Node IDs are 100 * row + column. Known values on the left and right boundaries must propagate across 60 columns.
    cells = {100 * row + column for row in range(30) for column in range(60)}
    pairs = symmetrize_edges(
        [
            (a, a + offset)
            for a in cells
            for offset in (1, 99, 100, 101)
            if a + offset in cells
        ]
    )
    known_values = {
        node: 1.0 + node % 7 + node % 100 for node in cells if node % 100 in (0, 59)
    }
    jobs = []
    original_observation = harmonic.Observation
    monkeypatch.setattr(
        harmonic, "Observation", lambda: jobs.append(None) or original_observation()
    )
    assert_fill_matches_direct_solve(
        spark, pairs, known_values, lambda node: node % 100 // 20, task_edges=5000
    )
    assert 1 < len(jobs) < 40
