"""Tests for the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest

from gridflow.operators.filters import filter_positive
from gridflow.plans.exports import flows
from gridflow.plans.flow import hours, towns
from gridflow.plans.quality import reporting
from gridflow.sources.tables import Tables
from tests.plans import get_plan_operators, get_formatted_plan


@pytest.fixture
def tables(spark, tiny_folder):
    return Tables(spark, tiny_folder)


def test_row_exports_avoid_shuffles_and_python_udfs(tables):
    for export in (
        flows.daytime_flow(tables.raw_readings, tables.grid, tables.weather),
        flows.all_hours_flow(tables.readings, tables.grid, tables.weather),
        flows.enriched_readings(tables.readings, tables.grid, tables.weather),
    ):
        operators = get_plan_operators(export)
        assert operators.count("BroadcastHashJoin") == 2
        assert not [op for op in operators if op == "Exchange" or "Python" in op]


def test_dimension_over_broadcast_threshold_uses_salted_join(
    awkward_spark, tiny_folder
):
    tables = Tables(awkward_spark, tiny_folder)
    plan = get_formatted_plan(
        flows.enriched_readings(tables.readings, tables.grid, tables.weather)
    )
    assert re.search(r"hashpartitioning\(grid_id#\w+, _salt", plan)
    assert all(
        "_copies" in broadcast_input
        for broadcast_input in re.findall(r"BroadcastExchange\nInput (.*)", plan)
    )


def test_snapshot_deduplicates_before_its_only_shuffle(tables):
    operators = get_plan_operators(
        flows.hourly_snapshot(
            tables.readings, tables.study_cells, tables.grid, tables.weather
        )
    )
    assert operators.count("Exchange") == 1
    assert (
        operators.index("BroadcastHashJoin")
        < operators.index("WindowGroupLimit")
        < operators.index("Exchange")
    )


def test_month_filter_is_pushed_down(tables):
    export = flows.daytime_flow(tables.raw_readings, tables.grid, tables.weather)
    assert "PushedFilters: [In(source_file" in get_formatted_plan(export)


def test_numeric_column_filter_is_pushed_down(tables):
    assert "GreaterThan(temp,0.0)" in get_formatted_plan(
        filter_positive(tables.weather, "temp")
    )


def test_reports_prune_unused_columns(tables):
    assert "ReadSchema: struct<grid_id:bigint,datetime:string>" in get_formatted_plan(
        reporting.reporting_gaps(tables.readings)
    )


def test_timestamp_is_parsed_once_across_filters_and_joins(tables):
    assert (
        get_formatted_plan(
            towns.rain_effect(tables.readings, tables.grid, tables.weather)
        ).count("regexp_extract(")
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        hours.crowding_episodes,
        hours.fill_short_gaps,
        reporting.reporting_gaps,
        reporting.stuck_counter_runs,
    ],
)
def test_readings_are_aggregated_before_shuffle_and_window(tables, report):
    operators = get_plan_operators(report(tables.readings))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )
