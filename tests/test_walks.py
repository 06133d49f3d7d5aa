"""Test random walk absorption probabilities against a transition matrix reference. Small grids are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from gridflow.operators.walks import TOLERANCE, walk_ends
from gridflow.plans.spatial import queries
from gridflow.plans.spatial.attractions import next_attraction
from tests.builders import make_df, make_square_wkt
from tests.compare import collect_rows, select


def compute_expected_walk_shares(movements, attraction_by_cell):
    """Return `{(*start, *end): (outflow, share)}` after about a million steps over (from, to, visitors) edges."""
    nodes = list(
        {
            attraction_by_cell.get(cell, cell)
            for movement in movements
            for cell in movement[:2]
        }
    )
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for *cells, visitors in movements:
        weights[
            tuple(node_index[attraction_by_cell.get(cell, cell)] for cell in cells)
        ] += visitors
    np.fill_diagonal(weights, 0)
    outflow = weights.sum(axis=1)
    transitions = weights / np.where(outflow > 0, outflow, 1)[:, None]
    attraction_indices = [i for i, node in enumerate(nodes) if isinstance(node, tuple)]
    absorbing_transitions = transitions.copy()
    absorbing_transitions[attraction_indices] = np.eye(len(nodes))[attraction_indices]
    shares = transitions @ np.linalg.matrix_power(absorbing_transitions, 2**20)
    return {
        (*nodes[start], *nodes[end]): (outflow[start], shares[start, end])
        for start in attraction_indices
        for end in attraction_indices
    }


def assert_shares_match(result_df, expected):
    rows = collect_rows(result_df)
    actual = {row[:4]: row[4:] for row in rows}
    assert len(actual) == len(rows) > 0
    assert actual.keys() >= {
        pair for pair, (_, share) in expected.items() if share >= 0.01
    }
    for pair, metrics in actual.items():
        assert (
            metrics == pytest.approx(expected[pair], rel=1e-9, abs=TOLERANCE)
            and metrics[1] > 0.0099
        )


@pytest.mark.parametrize(
    "session, tables", [("spark", "small_folder"), ("awkward_spark", "odd_folder")]
)
def test_next_attraction_is_consistent_with_estimated_movements(
    request, session, tables
):
    spark = request.getfixturevalue(session)
    folder = request.getfixturevalue(tables)
    movements = collect_rows(
        queries.visitor_movements(spark, folder).select("from_id", "to_id", "visitors")
    )
    attraction_cells = select(
        folder,
        "FROM towns SEMI JOIN study_cells USING (grid_id) WHERE place IS NOT NULL",
    )
    attraction_by_cell = {
        cell: (None if pd.isna(town) else town, place)
        for cell, town, place in attraction_cells.itertuples(False)
    }
    assert_shares_match(
        queries.next_attraction(spark, folder),
        compute_expected_walk_shares(movements, attraction_by_cell),
    )


def test_walks_match_reference_across_multiple_tiles(spark):
    rng, grid_size = random.Random(5), 20
    coords_by_cell = {
        cell: divmod(cell, grid_size) for cell in range(grid_size * grid_size)
    }
    attraction_by_cell = {
        cell: (rng.choice([None, "West"]), f"Place {cell % 7}")
        for cell in rng.sample(list(coords_by_cell), 16)
    }
    grid_rows = [
        (
            cell,
            *attraction_by_cell.get(cell, ("West", "Place 1"))[::-1],
            make_square_wkt(*coords),
        )
        for cell, coords in coords_by_cell.items()
    ]
    movements = [
        (from_id, to_id, 10 ** rng.uniform(-1, 2))
        for from_id, (from_x, from_y) in coords_by_cell.items()
        for to_id, (to_x, to_y) in coords_by_cell.items()
        if max(abs(from_x - to_x), abs(from_y - to_y)) == 1 and rng.random() < 0.6
    ]
    result_df = next_attraction(
        spark.createDataFrame(movements, "from_id long, to_id long, visitors double"),
        make_df(spark, "grid_cells", grid_rows),
        make_df(spark, "study_cells", [(cell,) for cell in attraction_by_cell] * 2),
        tile_m=1000,
    )
    assert_shares_match(
        result_df, compute_expected_walk_shares(movements, attraction_by_cell)
    )


def test_walks_exit_nearly_closed_cycle_but_not_closed_cycle(spark):
    nearly_closed_cycle = [
        (0, 10, 2.0),
        (10, 11, 1.0),
        (11, 12, 1.0),
        (12, 10, 1.0),
        (11, 1, 1e-15),
        (12, 2, 3e-15),
    ]
    closed_cycle = [(0, 20, 1.0), (20, 21, 1.0), (21, 20, 1.0)]
    dead_end = [(0, 30, 1.0)]
    edges_df = spark.createDataFrame(
        nearly_closed_cycle + closed_cycle + dead_end,
        "node long, other long, weight double",
    )
    waypoints_df = spark.createDataFrame(
        [(node, 0, 0) for node in (10, 11, 12, 20, 21, 30)], "node long, x int, y int"
    )
    absorption_probs = {
        (start, end): prob
        for start, end, prob in collect_rows(walk_ends(edges_df, waypoints_df, tile=1))
    }
    assert absorption_probs == pytest.approx({(0, 1): 0.125, (0, 2): 0.375})
