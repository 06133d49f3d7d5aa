"""Tests for lead-lag analysis between neighbouring cells. All readings and geometries are synthetic."""

import datetime as dt
import random
import re

import pytest

from gridflow.expected_sql import get_expected_sql
from gridflow.plans.spatial import queries, surroundings
from gridflow.sources.tables import Tables
from tests.builders import with_record_ids, make_reading, make_square_wkt, write_tables
from tests.compare import assert_matches_sql, at, collect_rows
from tests.plans import get_plan_operators, get_formatted_plan, get_shuffled_columns

EXPECTED_SQL = get_expected_sql(queries.neighbour_lead_lag)


@pytest.fixture(scope="module")
def tables():
    """Build a grid and readings that have gaps and span midnight.

    Includes overlapping, duplicate and isolated cells, and cells with null geometry, no readings or constant counts.
    """
    geometries = [(cell, make_square_wkt(cell % 3, cell // 3)) for cell in range(9)]
    geometries += [
        (-1, make_square_wkt(1, 1)),
        (4, make_square_wkt(1, 1)),
        (9, None),
        (10, make_square_wkt(7, 7)),
        (11, make_square_wkt(3, 0)),
    ]
    rng = random.Random(1)
    times = [
        at("2022-07-31 15:00") + dt.timedelta(minutes=30 * step) for step in range(36)
    ]
    rows = [
        make_reading(cell, time, rng.randrange(-5, 90))
        for cell in range(-1, 11)
        for time in rng.sample(times, 14)
    ]
    rows = [row for row in rows if row[1] != 8] + [
        make_reading(8, time, 7) for time in times
    ]
    rows += [
        make_reading(cell, time, count)
        for cell in (None, 99)
        for count, time in enumerate(times)
    ]
    rows += [
        make_reading(1, None, 5),
        make_reading(1, "soon", 5),
        make_reading(1, times[0], None),
    ]
    return {
        "readings": with_record_ids(rows) + with_record_ids(rows)[::3],
        "grid_cells": [
            (cell, None, None, wkt)
            for cell, wkt in [*geometries, (None, make_square_wkt(0, 0))]
        ],
    }


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
@pytest.mark.parametrize("max_lag, min_hours", [(2, 5), (0, 1), (3, 2)])
def test_returns_all_pairs_in_both_directions(
    request, tables, tmp_path, session, max_lag, min_hours
):
    input_tables = Tables(
        request.getfixturevalue(session), write_tables(tmp_path, tables)
    )
    result = surroundings.neighbour_lead_lag(
        input_tables.readings, input_tables.grid, max_lag, min_hours
    )
    sql = EXPECTED_SQL.replace("[0, 1, 2]", str(list(range(max_lag + 1)))).replace(
        "(*) >= 5", f"(*) >= {min_hours}"
    )
    assert_matches_sql(result, sql, input_tables.folder)


@pytest.mark.parametrize("only", ["readings", "grid_cells"])
def test_empty_table_returns_no_pairs(spark, tables, tmp_path, only):
    assert (
        queries.neighbour_lead_lag(
            spark, write_tables(tmp_path, {only: tables[only]})
        ).collect()
        == []
    )


def test_levels_are_not_broadcast_or_shuffled_per_lag(awkward_spark, tables, tmp_path):
    result = queries.neighbour_lead_lag(awkward_spark, write_tables(tmp_path, tables))
    assert "lag_hours" not in get_shuffled_columns(result)
    operators = get_plan_operators(result)
    assert "Exchange" not in operators[operators.index("Union") :]
    assert all(
        "_copies" in broadcast_input
        for broadcast_input in re.findall(
            r"BroadcastExchange\nInput (.*)", get_formatted_plan(result)
        )
    )


@pytest.mark.parametrize("hub", [0, 99])
def test_pairs_are_oriented_away_from_high_degree_cell_to_avoid_skew(spark, hub):
    hub_edges = [(hub, cell) for cell in range(1, 50)]
    pairs_df = spark.createDataFrame(
        [*hub_edges, *(pair[::-1] for pair in hub_edges)],
        "grid_id long, neighbour_id long",
    )
    assert (
        sorted(collect_rows(surroundings._orient_pairs_by_degree(pairs_df)))
        == hub_edges
    )
