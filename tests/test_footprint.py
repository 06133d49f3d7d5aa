"""Tests for optimizations that limit disk usage, shuffles and task memory on large tables. All data is synthetic."""

import csv
import gzip
import json
import re
from functools import partial
from pathlib import Path

import pytest

from gridflow.operators.filters import filter_candidates
from gridflow.plans.countries import presence
from gridflow.plans.exports import queries as exports
from gridflow.plans.flow import hours
from gridflow.plans.loading.current import open_current_table, merge_readings
from gridflow.plans.models import forecast
from gridflow.plans.quality import reporting
from gridflow.plans.steps import queries as steps
from gridflow.sources import merged_table, sinks
from gridflow.sources.tables import Tables
from tests.builders import (
    with_record_ids,
    make_reading,
    make_square_wkt,
    make_typed_readings,
    write_tables,
)
from tests.compare import assert_same_rows, at, collect_rows
from tests.plans import get_plan_operators, get_formatted_plan

COUNTRY_LIST = 'Côte; "A", B\nC'


def run_query(spark, module, query_name, tmp_path, monkeypatch):
    """Run a query on 200 readings and return its result, redirecting output files to `tmp_path/out`."""
    readings = with_record_ids(
        make_reading(1, "2022-07-01 10:00", count, d1=COUNTRY_LIST)
        for count in range(1, 201)
    )
    tables_dir = write_tables(
        tmp_path / "in",
        {
            "readings": readings,
            "grid_cells": [(1, "Torre", "Belém", make_square_wkt(0, 0))],
        },
    )
    monkeypatch.setattr(module, "run_folder", lambda *_: f"{tmp_path}/out")
    return getattr(module, query_name)(spark, tables_dir)


def read_decompressed_lines(folder: Path) -> list[str]:
    """Return the lines of the single gzipped part file, asserting a compression ratio above 3:1."""
    (part_file,) = folder.rglob("part-*")
    content = gzip.decompress(part_file.read_bytes())
    assert part_file.stat().st_size < len(content) / 3
    return content.decode().splitlines(keepends=True)


def test_all_hours_export_is_compressed_and_preserves_text(
    spark, tmp_path, monkeypatch
):
    export_df = run_query(spark, exports, "all_hours_flow", tmp_path, monkeypatch)
    records = csv.DictReader(read_decompressed_lines(tmp_path / "out"))
    assert records.fieldnames == export_df.columns
    assert [(record["Town"], record["Top_10_Countries"]) for record in records] == [
        ("Belém", COUNTRY_LIST)
    ] * 200


def test_large_grid_export_returns_result_without_reshuffling(
    awkward_spark, tmp_path, monkeypatch
):
    export_df = run_query(
        awkward_spark, exports, "all_hours_flow", tmp_path, monkeypatch
    )
    assert "Exchange" not in get_plan_operators(export_df)
    assert sorted(row.Roaming_Terminals for row in export_df.collect()) == list(
        range(1, 201)
    )


def test_filter_candidates_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in filter_candidates(
            spark.range(10_000), spark.range(0, 10_000, 10)
        ).collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 10)) and len(candidate_ids) < 1200


@pytest.mark.parametrize("max_words", [1, 1000], ids=["overfull", "roomy"])
def test_conflicting_readings_avoids_shuffling_all_records(
    awkward_spark, monkeypatch, max_words
):
    monkeypatch.setattr(
        reporting, "filter_candidates", partial(filter_candidates, max_words=max_words)
    )
    rows = [
        make_reading(cell, "2022-07-01", count)
        for count, num_cells in ((1, 300), (2, 100))
        for cell in range(num_cells)
    ]
    report_df = reporting.conflicting_readings(make_typed_readings(awkward_spark, rows))
    assert [
        operator for operator in get_plan_operators(report_df) if "Join" in operator
    ] == ["BroadcastHashJoin"]
    assert sorted(collect_rows(report_df)) == [
        (cell, at("2022-07-01"), 2, 1, 2, 1, 2, 301 + cell) for cell in range(100)
    ]


def test_enriched_export_is_compressed_and_preserves_text(spark, tmp_path, monkeypatch):
    export_df = run_query(spark, exports, "enriched_readings", tmp_path, monkeypatch)
    records = csv.DictReader(read_decompressed_lines(tmp_path / "out"))
    assert records.fieldnames == export_df.columns
    assert [
        (record["Geo_Location"], record["Top_10_Countries"]) for record in records
    ] == [(make_square_wkt(0, 0), COUNTRY_LIST)] * 200


def test_large_single_partition_export_is_read_by_multiple_tasks(
    small_splits, tmp_path
):
    df = small_splits.range(600_000, numPartitions=1)
    sinks.write_csv(df, str(tmp_path))
    stored_df = sinks.read_csv_export(small_splits, str(tmp_path), df.schema)
    partition_counts = (
        stored_df.selectExpr("id", "spark_partition_id() AS task")
        .groupBy("task")
        .agg({"id": "count"})
    )
    assert sorted(count for _, count in partition_counts.collect()) == [
        100_000,
        250_000,
        250_000,
    ]


def test_readings_round_trip_through_compressed_json(spark, tmp_path, monkeypatch):
    stored_df = run_query(spark, steps, "write_json", tmp_path, monkeypatch)
    records = list(map(json.loads, read_decompressed_lines(tmp_path / "out")))
    assert [(record["d1"], record["c4"]) for record in records] == [
        (COUNTRY_LIST, None)
    ] * 200
    assert [row.asDict() for row in stored_df.collect()] == records


def get_shuffle_keys(df, shuffle_origin: str) -> list[list[str]]:
    """Return the partition keys of each hash shuffle in the plan with the given `shuffle_origin`."""
    matches = re.findall(
        rf"hashpartitioning\((.*)\), {shuffle_origin}", get_formatted_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def test_country_lists_are_rebalanced_by_cell_before_splitting(spark):
    rows = [
        make_reading(1, "2022-07-01", 5, d1=countries)
        for countries in ("ES;FR", "ES;FR", "de", ";")
    ]
    list_counts = presence.count_country_lists(
        make_typed_readings(spark, rows), "grid_id"
    )
    assert get_shuffle_keys(list_counts, "REBALANCE") == [["grid_id"]]
    assert sorted(collect_rows(list_counts.select("readings", "countries"))) == [
        (1, ["de"]),
        (2, ["es", "fr"]),
    ]


def test_readings_round_trip_through_one_compressed_csv_per_task_and_source(
    spark, tmp_path, monkeypatch
):
    stored_df = run_query(spark, steps, "write_csv_per_source", tmp_path, monkeypatch)
    records = csv.DictReader(read_decompressed_lines(tmp_path / "out/source=July2022"))
    assert [int(record["record_id"]) for record in records] == list(range(1, 201))
    assert (
        collect_rows(stored_df.select("source", "d1"))
        == [("July2022", COUNTRY_LIST)] * 200
    )


def test_writing_many_sources_produces_about_one_file_per_source(spark, tmp_path):
    df = spark.range(160, numPartitions=4).selectExpr(
        "id", "concat('s', id % 40) AS source"
    )
    sinks.write_csv_per_source(df, str(tmp_path))
    assert 40 <= len(list(tmp_path.rglob("part-*"))) < 50
    assert sorted(
        collect_rows(sinks.read_csv_export(spark, str(tmp_path), df.schema))
    ) == collect_rows(df)


def test_stuck_counter_runs_uses_fixed_partition_count(spark):
    counts = [7] * 6 + [None] + [7] * 8 + [0] * 6 + [3] * 5
    rows = [
        make_reading(1, f"2022-07-01 0{4 + step // 6}:{step % 6}0", count)
        for step, count in enumerate(counts)
    ]
    runs_df = reporting.stuck_counter_runs(make_typed_readings(spark, rows))
    assert get_shuffle_keys(runs_df, "REPARTITION_BY_NUM") == [
        ["grid_id", "slot"],
        ["grid_id", "complete"],
    ]
    assert sorted(collect_rows(runs_df)) == [
        (1, at("2022-07-01 04:00"), at("2022-07-01 04:50"), 6, 7),
        (1, at("2022-07-01 05:10"), at("2022-07-01 06:20"), 8, 7),
    ]


def get_stored_training_rows(model, spark, tmp_path, monkeypatch):
    """Run a model and return the training DataFrame it materializes."""
    readings = with_record_ids(
        make_reading(1, f"2022-07-01 1{hour}:00", 5 + hour) for hour in range(4)
    )
    tables = Tables(spark, write_tables(tmp_path, {"readings": readings}))
    captured_dfs = []
    original_materialize = forecast.materialize

    def materialize_spy(df):
        captured_dfs.append(df.select("*"))
        return original_materialize(df)

    monkeypatch.setattr(forecast, "materialize", materialize_spy)
    model(tables.readings, tables.weather, tables.holidays)
    return captured_dfs[0]


def test_crowding_features_reuse_sorts_with_fixed_partition_count(
    spark, tmp_path, monkeypatch
):
    features_df = get_stored_training_rows(
        forecast.predict_crowding, spark, tmp_path, monkeypatch
    )
    assert get_shuffle_keys(features_df, "REPARTITION_BY_NUM") == [["grid_id"]]
    assert get_plan_operators(features_df).count("Sort") == 3


def test_merge_shuffles_and_sorts_once(spark, tmp_path, monkeypatch):
    plans = []

    def partitioned_spy(*args):
        writer = sinks.partitioned(*args)
        plans.append(get_plan_operators(writer._df))
        return writer

    monkeypatch.setattr(merged_table, "partitioned", partitioned_spy)
    table = open_current_table(spark, str(tmp_path))
    rows = [
        make_reading(1, "2022-07-01", 1),
        make_reading(1, "2022-08-01", 2),
        make_reading(1, "2022-07-01", 3),
    ]
    merge_readings(table, make_typed_readings(spark, rows[:2]))
    merge_readings(table, make_typed_readings(spark, rows))
    assert [(plan.count("Exchange"), plan.count("Sort")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]
    assert sorted(collect_rows(table.read().select("clock_time", "c2"))) == [
        (at("2022-07-01"), 3),
        (at("2022-08-01"), 2),
    ]


def test_forecast_features_reuse_sorts_with_fixed_partition_count(
    spark, tmp_path, monkeypatch
):
    features_df = get_stored_training_rows(
        forecast.forecast_hourly_flow, spark, tmp_path, monkeypatch
    )
    assert get_shuffle_keys(features_df, "REPARTITION_BY_NUM") == [["grid_id"]]
    assert get_plan_operators(features_df).count("Sort") == 2


def test_band_averages_counts_countries_without_shuffle_after_explode(spark):
    rows = [
        make_reading(1, "2022-07-01 10:00", 4, d1=countries)
        for countries in ("ES;FR", " es;;DE", None)
    ]
    averages_df = hours.band_averages(make_typed_readings(spark, rows))
    plan = get_plan_operators(averages_df)
    assert "Exchange" not in plan[len(plan) - plan[::-1].index("Generate") :]
    assert collect_rows(averages_df.select("readings", "mean_c2", "countries")) == [
        (3, 4, 3)
    ]


@pytest.mark.parametrize(
    "model", [forecast.forecast_hourly_flow, forecast.predict_crowding]
)
def test_model_partitions_scale_with_row_count_without_changing_results(
    spark, tmp_path, monkeypatch, model
):
    times = [
        f"{date} 1{hour}:00"
        for date in ("2022-07-01", "2023-06-01")
        for hour in range(5)
    ]
    rows = [
        make_reading(cell, time, 70 + cell + step % 3)
        for cell in range(60)
        for step, time in enumerate(times)
    ]
    tables = Tables(spark, write_tables(tmp_path, {"readings": with_record_ids(rows)}))
    expected = collect_rows(model(tables.readings, tables.weather, tables.holidays))
    original_conf = spark.conf.getAll
    monkeypatch.setattr("gridflow.session.ROWS_PER_TASK", 20, raising=False)
    result = model(tables.readings, tables.weather, tables.holidays)
    assert result.rdd.getNumPartitions() == 30
    assert_same_rows(collect_rows(result), expected)
    assert spark.conf.getAll == original_conf
