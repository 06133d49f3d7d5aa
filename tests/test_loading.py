"""Tests for importing, validating and upserting readings, and for atomic table updates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.cli import main
from gridflow.expected_sql import get_expected_sql
from gridflow.plans.loading import jobs, queries
from gridflow.plans.loading.current import open_current_table, merge_readings
from gridflow.sources.filesystem import Storage
from gridflow.sources.merged_table import LayeredTable, MergedTable, Partitioning
from gridflow.sources.tables import Tables, parse_raw_readings
from tests.builders import (
    make_df,
    with_record_ids,
    make_reading,
    make_typed_readings,
    write_tables,
)
from tests.compare import assert_matches_sql, at, collect_rows
from tests.files import HEADER, read_csv_records, get_file_mtimes, write_file
from tests.odd_tables import OTHER_FILES, STRICT_FILES


def test_import_is_idempotent_and_assigns_ids_in_arrival_order(small_splits, tmp_path):
    def write_readings_file(name, counts, arrival_time):
        write_file(
            tmp_path / name,
            HEADER,
            *(f"1,2022-07-01 10:00,{count},,," for count in counts),
            arrived=arrival_time,
        )

    write_readings_file("first/June 2022.csv", range(1, 101), arrival_time=10)
    write_readings_file("first/July+2022.csv", range(101, 201), arrival_time=20)
    write_readings_file("later/_August2022.csv", range(201, 211), arrival_time=30)
    for input_glob in ("first", "first", "{first,later}"):
        jobs.import_table(
            small_splits, "readings", f"{tmp_path}/{input_glob}", f"{tmp_path}/tables"
        )
    stored_df = Tables(small_splits, f"{tmp_path}/tables").readings
    assert sorted(collect_rows(stored_df.select("record_id", "c2"))) == [
        (number, number) for number in range(1, 211)
    ]


def test_reports_run_on_imported_tables(spark, tmp_path):
    grid_lines = [
        '1,A,X,"POLYGON ((0 0, 1 0, 1 1, 0 0))"',
        '2,B,X,"POLYGON ((1 0, 2 0, 2 1, 1 0))"',
    ]
    grid_path = write_file(
        tmp_path / "grid.csv", "grelha_id,nome,freguesia,wkt", *grid_lines
    )
    table_args = ["--tables", f"{tmp_path}/tables"]
    assert main(["import", "grid_cells", "--files", grid_path, *table_args]) == 0
    assert (
        main(
            [
                "report",
                "cell_neighbours",
                *table_args,
                "--output",
                f"{tmp_path}/o",
                "--form",
                "csv",
            ]
        )
        == 0
    )
    assert sorted(
        ",".join(row.values()) for row in read_csv_records(tmp_path / "o")
    ) == ["1,2,1,true", "2,1,1,true"]


def test_validation_quarantines_invalid_records_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    first_batch = [
        make_reading(1, "2022-06-01", 5),
        make_reading(None, "2022-06-01", 5),
    ]
    second_batch = [
        make_reading(1, "2022-07-09 10:00", "NA"),
        make_reading(1, "soon", -1, c4=0, c7="1d"),
    ]
    for name, rows in (("earlier", first_batch), ("later", second_batch)):
        tables_dir = write_tables(tmp_path / name, {"readings": with_record_ids(rows)})
        quarantine_df = jobs.validate_readings(spark, tables_dir, f"{tmp_path}/out")
    reasons = ["no_time", "bad_number", "negative_count", "inconsistent_counts"]
    assert collect_rows(quarantine_df.select("datetime", "c7", "reasons")) == [
        ("soon", "1d", reasons)
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted")
    assert collect_rows(accepted_df.select("record_id", "c2", "month")) == [
        (1, None, dt.date(2022, 7, 1))
    ]


def test_upsert_is_idempotent_and_order_independent(spark, odd_folder, tmp_path):
    for files in (OTHER_FILES[2:], STRICT_FILES, OTHER_FILES):
        merged_df = jobs.upsert_readings(spark, odd_folder, str(tmp_path), files)
    assert_matches_sql(merged_df, get_expected_sql(queries.upsert_readings), odd_folder)


def test_merge_evaluates_each_record_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double", useArrow=False)
    def count_calls(value):
        call_count.add(1)
        return value

    readings = make_typed_readings(
        spark,
        [make_reading(cell, f"2022-0{7 + cell % 2}-01", cell) for cell in range(50)],
    )
    table = open_current_table(spark, str(tmp_path))
    for num_merges in (1, 2):
        merge_readings(table, readings.withColumn("c2", count_calls("c2")))
        assert call_count.value == 50 * num_merges
    assert sorted(collect_rows(table.read().select("grid_id", "c2"))) == [
        (cell, cell) for cell in range(50)
    ]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_merge_handles_null_keys_duplicate_ids_and_empty_batches(
    spark, tmp_path, grain
):
    times = ("2022-07-31 23:59", "2022-07-31 23:30", "2022-08-01")
    initial_rows = with_record_ids(make_reading(1, time, 5, d1="ES") for time in times)
    null_key_rows = [
        make_reading(None, times[0], 6),
        make_reading(1, None, 6),
        make_reading(1, "soon", 6),
    ]
    updates = with_record_ids(
        [make_reading(1, "2022-07-31T23:59:00Z", None), *null_key_rows], first_id=4
    )
    table = open_current_table(spark, str(tmp_path), grain)
    for rows in (initial_rows * 2, [], updates * 2):
        merge_readings(table, parse_raw_readings(make_df(spark, "readings", rows)))
    assert sorted(
        collect_rows(table.read().select("record_id", "clock_time", "c2", "d1"))
    ) == [
        (2, at(times[1]), 5, "ES"),
        (3, at(times[2]), 5, "ES"),
        (4, at(times[0]), None, None),
    ]


@pytest.mark.parametrize("grain, periods", [("month", 1), ("day", 20)])
def test_merge_distributes_skewed_cell_across_all_tasks_and_writes_few_files(
    spark, tmp_path, grain, periods
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_reading(1, at("2022-07-01") + dt.timedelta(minutes=30 * step), 1)
        for step in range(20 * 48)
    ]
    merge_readings(
        open_current_table(session, str(tmp_path), grain),
        make_typed_readings(session, rows),
    )
    task_ids = [part_file.name.split("-")[1] for part_file in tmp_path.rglob("part-*")]
    assert len(set(task_ids)) == 8 and len(task_ids) < 8 + periods


TOTALS_SCHEMA = "key int, total long"


def open_totals_table(spark, folder, partition_column="part"):
    return MergedTable(
        spark, str(folder), TOTALS_SCHEMA, Partitioning(partition_column, F.col("key"))
    )


@pytest.fixture
def totals(spark, tmp_path):
    table = open_totals_table(spark, tmp_path)
    initial_df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], TOTALS_SCHEMA)
    table.revise(0, initial_df, lambda stored: initial_df)
    return table


def add_one(stored):
    return stored.withColumn("total", F.col("total") + 1)


def test_update_is_idempotent_and_rewrites_only_affected_partitions(
    spark, totals, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        totals.revise(1, [1, 2], lambda stored: add_one(stored).filter("key = 1"))
    assert sorted(collect_rows(open_totals_table(spark, tmp_path).read())) == [
        (1, 11),
        (3, 30),
    ]
    assert [
        path.parent.name
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before
        if path.suffix == ".parquet"
    ] == ["part=1"]


def test_superseded_data_is_deleted_unless_written_by_previous_run(
    spark, totals, tmp_path
):
    totals.revise(1, [1, 2, 3], add_one)
    (previous_data_dir,) = (tmp_path / "data").iterdir()
    reopened_table = open_totals_table(spark, tmp_path)
    reopened_table.revise(2, [1, 2, 3], add_one)
    assert reopened_table.unused_folders() == [f"file:{previous_data_dir}"]


def test_opening_table_with_different_partitioning_fails(spark, totals, tmp_path):
    with pytest.raises(ValueError, match="not partitioned by other"):
        open_totals_table(spark, tmp_path, "other")


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_update_is_applied_exactly_once_after_retry(
    spark, totals, tmp_path, monkeypatch, published
):
    original_rename = Storage.rename

    def interrupt_rename(storage, source, target):
        if published:
            original_rename(storage, source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "rename", interrupt_rename)
        totals.revise(1, [1, 2], add_one)
    reopened_table = open_totals_table(spark, tmp_path)
    reopened_table.revise(1, [1, 2], add_one)
    assert sorted(collect_rows(reopened_table.read())) == [(1, 11), (2, 21), (3, 30)]


def test_layers_store_only_deltas_until_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = LayeredTable(spark, str(tmp_path), TOTALS_SCHEMA, sum_by_key, fan_in=2)
    layer_row_counts = []
    for change_id, keys in enumerate([range(100), [0], [0], [1], [0]]):
        table.add(
            change_id, spark.createDataFrame([(key, 1) for key in keys], TOTALS_SCHEMA)
        )
        layer_row_counts.append(
            sorted(
                spark.read.parquet(str(layer)).count()
                for layer in (tmp_path / "data").iterdir()
            )
        )
    assert layer_row_counts == [[100], [100], [1, 100], [100], [1, 100]]
    assert sorted(collect_rows(table.read()))[:3] == [(0, 4), (1, 2), (2, 1)]
