"""Tests for spatial reports with no SQL equivalent, and for graph reports on a grid partitioned into many blocks."""

import datetime as dt
import json

import numpy as np
import pytest

from gridflow.expected_sql import get_expected_sql
from gridflow.plans.spatial import jobs, movements, paths, queries, shapes, surroundings
from gridflow.sources.tables import Tables
from tests.brute_force import solve_harmonic_values
from tests.builders import make_df, make_reading, make_square_wkt, make_typed_readings
from tests.compare import assert_matches_sql, assert_same_rows, at, collect_rows, select
from tests.files import read_json_records, write_file
from tests.plans import get_shuffled_columns


def test_map_layers_export_rows_as_geojson(spark, odd_folder, tmp_path):
    write_file(tmp_path / "month=1999-01-01/part-0.txt", "{}")
    rows = collect_rows(jobs.export_map_layers(spark, odd_folder, str(tmp_path)))
    expected = select(
        odd_folder,
        """SELECT month, grid_id, town, level, xs, ys
        FROM monthly JOIN outlines USING (grid_id) JOIN towns USING (grid_id)""",
    ).itertuples(False)
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*row[:4], row.xs.tolist(), row.ys.tolist()) for row in expected],
    )
    layers = {
        layer.name: read_json_records(layer) for layer in tmp_path.glob("month=*")
    }
    assert sum(map(len, layers.values())) == len(rows)
    for month, cell, town, level, xs, ys, geojson in rows:
        feature = {
            "type": "Feature",
            "geometry": {
                "type": "Polygon",
                "coordinates": [[[x, y] for x, y in zip(xs, ys)]],
            },
            "properties": {
                "grid_id": cell,
                "month": str(month),
                "town": town,
                "mean_c2": level,
            },
        }
        assert json.loads(geojson) == feature and feature in layers[f"month={month}"]


def test_zones_and_steps_are_independent_of_block_partitioning(spark, small_folder):
    tables = Tables(spark, small_folder)
    cells = paths.assign_cell_blocks(tables.grid, tile_m=600, block_points=25)
    assert_matches_sql(
        paths.crowd_zones(tables.readings, cells),
        get_expected_sql(queries.crowd_zones),
        small_folder,
    )
    steps = paths.steps_to_study_area(tables.readings, cells, tables.study_cells)
    assert_matches_sql(
        steps, get_expected_sql(queries.steps_to_study_area), small_folder
    )


def test_graph_reports_avoid_pairwise_join_of_coincident_cells(spark):
    ids = range(20_000)
    grid = make_df(
        spark, "grid_cells", [(cell, None, None, make_square_wkt(0, 0)) for cell in ids]
    )
    cells = paths.assign_cell_blocks(grid, block_points=20_000)
    readings = make_typed_readings(
        spark, [make_reading(cell, "2022-07-01", 100) for cell in ids]
    )
    assert collect_rows(
        paths.crowd_zones(readings, cells).select("zone_id", "zone_cells").distinct()
    ) == [(0, len(ids))]
    steps = paths.steps_to_study_area(
        readings, cells, make_df(spark, "study_cells", [(7,)])
    )
    assert sorted(collect_rows(steps.groupBy("steps", "nearest_study_id").count())) == [
        (0, 7, 1),
        (1, 7, len(ids) - 1),
    ]


def test_neighbour_sums_avoid_pairwise_join_of_coincident_cells(spark):
    coincident_cells = [
        (cell, None, None, make_square_wkt(0, 0)) for cell in range(20_000)
    ]
    grid = make_df(
        spark,
        "grid_cells",
        [
            *coincident_cells,
            (-1, None, None, make_square_wkt(1, 0)),
            (-2, None, None, make_square_wkt(2, 0)),
        ],
    )
    readings = make_typed_readings(
        spark,
        [
            make_reading(-2, "2022-07-01", 40_002),
            *(make_reading(n, "2022-07-01", 1) for n in range(10_000)),
        ],
    )
    hot_spot_counts = (
        surroundings.hot_spots(readings, grid)
        .groupBy("local_cells", "local_level")
        .count()
    )
    assert sorted(collect_rows(hot_spot_counts)) == [
        (1, 40_002, 1),
        (10_000, 1, 10_000),
    ]

    imputed = paths.fill_silent_cells(readings, paths.assign_cell_blocks(grid)).where(
        "NOT observed"
    )
    (coincident_level, unobserved_count), (middle_level, _) = sorted(
        collect_rows(imputed.groupBy("level").count())
    )
    assert unobserved_count == 10_000 and coincident_level == pytest.approx(
        (10_000 + 9_999 * coincident_level + middle_level) / 20_000, rel=1e-9
    )
    assert middle_level == pytest.approx(
        (10_000 + 10_000 * coincident_level + 40_002) / 20_001
    )


def test_slicing_skewed_vertex_finds_all_neighbour_pairs(awkward_spark):
    num_cells = 3 * shapes.CELLS_PER_SLICE
    grid = make_df(
        awkward_spark,
        "grid_cells",
        [(cell, None, None, make_square_wkt(0, 0)) for cell in range(num_cells)],
    )
    pairs = shapes.cell_neighbours(grid)
    assert collect_rows(pairs.groupBy("shared_vertices").count()) == [
        (4, num_cells * (num_cells - 1))
    ]
    assert {"ours", "theirs"} <= get_shuffled_columns(pairs)


def test_imputed_cell_levels_match_direct_solver(spark, folder):
    pairs = list(
        select(folder, "SELECT grid_id, neighbour_id FROM neighbours").itertuples(
            False, None
        )
    )
    cells = select(
        folder,
        "SELECT grid_id, avg(c2) FROM outlines LEFT JOIN active USING (grid_id) GROUP BY ALL",
    )
    observed_levels = dict(cells.dropna().itertuples(False, None))
    levels = observed_levels | solve_harmonic_values(pairs, observed_levels)
    assert len(levels) > len(observed_levels)
    approx_levels = {
        cell: pytest.approx(level, rel=1e-4) for cell, level in levels.items()
    }
    expected = [
        (cell, cell in observed_levels, approx_levels.get(cell))
        for cell in sorted(cells["grid_id"])
    ]
    assert sorted(collect_rows(queries.fill_silent_cells(spark, folder))) == expected


def test_departures_are_allocated_in_proportion_to_neighbour_arrivals(spark):
    towns = {1: "West", 2: "West", 3: "East", 9: "East"}
    grid = make_df(
        spark,
        "grid_cells",
        [(cell, None, town, make_square_wkt(cell, 0)) for cell, town in towns.items()],
    )
    readings = [
        make_reading(2, "2022-07-01 09:00", 100, c7=0),
        make_reading(2, "2022-07-01 10:00", 70, c7=0),
        make_reading(1, "2022-07-01 10:00", 50, c7=20),
        make_reading(3, "2022-07-01 10:00", 50, c4=10, c7=-1),
        make_reading(9, "2022-07-01 10:00", 50, c7=50),
    ]
    moves = collect_rows(
        movements.visitor_movements(make_typed_readings(spark, readings), grid)
    )
    hour = at("2022-07-01 10:00")
    assert_same_rows(
        moves,
        [(hour, 2, 1, 10.0, 1 / 3, 0.5, False), (hour, 2, 3, 20.0, 2 / 3, 0.5, False)],
    )
    town_moves = collect_rows(
        movements.town_movements(make_typed_readings(spark, readings), grid)
    )
    assert_same_rows(
        town_moves, [(dt.date(2022, 7, 1), "West", "East", 20.0, 1, 2, 3, 0.0)]
    )


def test_moves_after_missing_hour_are_flagged_as_assumed(spark):
    # Cell 1 has no previous hour, so its departures are assumed to equal its 8 arrivals. Cell 2 has 5 known departures.
    grid = make_df(
        spark,
        "grid_cells",
        [(cell, "Park", None, make_square_wkt(cell, 0)) for cell in (1, 2)],
    )
    counts = [(2, "09", 25, 0), (2, "10", 50, 30), (1, "10", 40, 8)]
    readings = make_typed_readings(
        spark,
        [
            make_reading(cell, f"2022-07-01 {hour}:00", c2, c7=c7)
            for cell, hour, c2, c7 in counts
        ],
    )
    moves = movements.visitor_movements(readings, grid).select(
        "from_id", "visitors", "departures_assumed"
    )
    assert_same_rows(collect_rows(moves), [(1, 8.0, True), (2, 5.0, False)])
    estimate = movements.distinct_visitor_estimate(
        readings, grid, make_df(spark, "study_cells", [(1,), (2,)])
    )
    assert_same_rows(
        collect_rows(estimate.select("visitors", "assumed_moves")), [(90.0, 8.0)]
    )


def test_town_movements_equal_sum_of_cross_border_moves(spark, odd_folder):
    town_by_cell = select(odd_folder, "SELECT grid_id, town FROM towns").set_index(
        "grid_id"
    )["town"]
    moves = queries.visitor_movements(spark, odd_folder).toPandas()
    months = moves["hour_start"].map(lambda hour: dt.date(hour.year, hour.month, 1))
    totals = moves.groupby(
        [months, moves["from_id"].map(town_by_cell), moves["to_id"].map(town_by_cell)]
    )["visitors"].sum()
    expected = [
        (month, origin, destination, visitors)
        for (month, origin, destination), visitors in totals.items()
        if origin != destination
    ]
    assert_same_rows(
        [row[:4] for row in collect_rows(queries.town_movements(spark, odd_folder))],
        expected,
    )


def test_moves_do_not_exceed_cell_departures_or_arrivals(spark, folder):
    moves = queries.visitor_movements(spark, folder).toPandas()
    neighbours = set(
        select(folder, "SELECT grid_id, neighbour_id FROM neighbours").itertuples(
            False, None
        )
    )
    assert (
        len(moves)
        and set(zip(moves["from_id"], moves["to_id"])) <= neighbours
        and (moves["visitors"] > 0).all()
    )
    assert (
        moves.groupby(["hour_start", "from_id"])["share_of_departures"].sum().max()
        <= 1 + 1e-9
    )
    assert (
        moves.groupby(["hour_start", "to_id"])["share_of_arrivals"].sum().max()
        <= 1 + 1e-9
    )


def test_visitors_moving_within_attraction_are_counted_once(spark):
    # Thirty visitors spend an hour in cell 1 and then an hour in cell 2; another ten remain in each cell.
    grid = make_df(
        spark,
        "grid_cells",
        [(cell, "Park", None, make_square_wkt(cell, 0)) for cell in (1, 2)],
    )
    readings = [
        make_reading(1, "2022-07-01 09:00", 40, c7=0),
        make_reading(2, "2022-07-01 09:00", 10, c7=0),
        make_reading(1, "2022-07-01 10:00", 10, c7=0),
        *[
            make_reading(2, f"2022-07-01 10:{minute}", 40, c7=30)
            for minute in (10, 20, 30)
        ],
    ]
    study_cells = make_df(spark, "study_cells", [(1,), (2,), (2,)])
    estimate = movements.distinct_visitor_estimate(
        make_typed_readings(spark, readings), grid, study_cells
    )
    assert collect_rows(estimate) == [
        (None, "Park", dt.date(2022, 7, 1), 2, 50.0, 100.0, 50.0, 2.0, 0.0)
    ]


def test_visitor_estimate_is_bounded_by_peak_occupancy_and_visitor_hours(spark, folder):
    estimates = queries.distinct_visitor_estimate(spark, folder).toPandas()
    expected = select(
        folder,
        """SELECT town, place, hour_start::DATE, sum(level) AS visitor_hours FROM hourly JOIN towns USING (grid_id)
        WHERE place IS NOT NULL AND grid_id IN (FROM study_cells) GROUP BY ALL""",
    )
    assert np.allclose(
        np.sort(estimates["visitor_hours"]), np.sort(expected["visitor_hours"])
    )
    assert (
        estimates["visitors"]
        .between(estimates["peak_present"], estimates["visitor_hours"] + 1e-6)
        .all()
    )
    assert (
        estimates["mean_stay_hours"]
        .between(1 - 1e-9, estimates["hours_observed"] + 1e-9)
        .all()
    )
