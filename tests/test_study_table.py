"""Tests for the cleaned hourly study table and the grid and weather imports. All rows are synthetic."""

import datetime as dt

import pytest

from gridflow.cli import main
from gridflow.plans.loading import jobs, study_table
from gridflow.sources.tables import Tables
from tests.builders import with_record_ids, make_reading, write_tables
from tests.compare import assert_same_rows, at, collect_rows
from tests.files import HEADER, read_csv_records, write_file


def run_clean_study_table(spark, folder, readings, output):
    tables = Tables(
        spark,
        write_tables(
            folder, {"readings": with_record_ids(readings), "study_cells": [(1,), (1,)]}
        ),
    )
    input_paths = tables.paths(
        "readings", "study_cells", "grid_cells", "weather_days", "holidays"
    )
    return jobs.clean_study_table(spark, *input_paths, str(output))


def test_records_get_first_matching_class_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    run_clean_study_table(
        spark, tmp_path / "june", [make_reading(1, "2022-06-01", 0)], tmp_path / "out"
    )
    records = [
        ("superseded", make_reading(1, "2022-07-01 09:00", 5)),
        ("faulty", make_reading(1, "2022-07-01T09:00:00Z", -5, file="August2022.csv")),
        ("used", make_reading(1, "2022-07-01 09:10", 4, c4=1)),
        ("used", make_reading(1, "2022-07-01 09:20", 8)),
        ("superseded", make_reading(1, "2022-07-01 09:30", 7)),
        *(
            ("frozen", make_reading(1, f"2022-07-01 {time}", 7))
            for time in ("09:30", "10:30", "11:30", "12:00", "12:10")
        ),
        ("faulty", make_reading(1, "2022-07-01 12:05", 7, c4=9)),
        ("not_positive", make_reading(1, "2022-07-01 12:20", "NA")),
        ("used", make_reading(1, "2022-07-01 12:30", 7)),
    ]
    out_of_scope = [make_reading(2, "2022-07-01 09:00", -1), make_reading(1, "soon", 5)]
    hourly_df = run_clean_study_table(
        spark,
        tmp_path / "july",
        [record for _, record in records] + out_of_scope,
        tmp_path / "out",
    )
    assert sorted(
        collect_rows(
            hourly_df.select(
                "hour_start",
                "records",
                *study_table.RECORD_CLASSES,
                "mean_c2",
                "mean_c4",
            )
        )
    ) == [
        (at("2022-07-01 09:00"), 6, 2, 1, 1, 0, 2, 6.0, 1.0),
        (at("2022-07-01 10:00"), 1, 0, 0, 1, 0, 0, None, None),
        (at("2022-07-01 11:00"), 1, 0, 0, 1, 0, 0, None, None),
        (at("2022-07-01 12:00"), 5, 0, 1, 2, 1, 1, 7.0, None),
    ]
    unused_df = spark.read.parquet(f"{tmp_path}/out/unused").select(
        "record_id", "class"
    )
    assert sorted(collect_rows(unused_df)) == [
        (record_id, label)
        for record_id, (label, _) in enumerate(records, 1)
        if label != "used"
    ]
    assert [
        partition.name for partition in (tmp_path / "out/hours").glob("month=*")
    ] == ["month=2022-07-01"]


def test_job_fails_on_record_count_mismatch(spark, tmp_path, monkeypatch):
    original_classify = study_table.classify_records
    monkeypatch.setattr(
        study_table,
        "classify_records",
        lambda records: original_classify(records).filter("record_id > 1"),
    )
    with pytest.raises(RuntimeError, match="2 records were read but 1"):
        run_clean_study_table(
            spark,
            tmp_path / "in",
            [make_reading(1, "2022-06-01", 1), make_reading(1, "2022-06-02", 1)],
            tmp_path / "out",
        )


def test_newer_file_supersedes_older_file_regardless_of_name(spark, tmp_path):
    write_file(
        tmp_path / "in/July2022.csv", HEADER, "1,2022-07-31 10:00,5,,,", arrived=10
    )
    write_file(
        tmp_path / "in/August2022.csv", HEADER, "1,2022-07-31 10:00,6,,,", arrived=20
    )
    grid, holidays = Tables(spark, write_tables(tmp_path / "tables", {})).paths(
        "grid_cells", "holidays"
    )
    weather = write_file(
        tmp_path / "weather.csv", "datetime,temp,precip", "31072022,25,0"
    )
    input_args = [
        "--readings",
        f"{tmp_path}/in",
        "--cells",
        "1",
        "--grid",
        grid,
        "--holidays",
        holidays,
    ]
    options = [
        "--weather",
        weather,
        "--weather-pattern",
        "DDMMYYYY",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["study-table", *input_args, *options]) == 0
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/hours").select(
            "superseded", "mean_c2", "temp"
        )
    ) == [(1, 6, 25)]


def test_import_rejects_invalid_keys_and_exports_read_valid_rows(spark, tmp_path):
    grid = write_file(
        tmp_path / "grid.csv",
        "wkt,nome,grelha_id,freguesia",
        ",Quay, 007,NA",
        ",Fort,680.0,West",
        ",,NA,",
    )
    weather_lines = [
        "01072022,21.5,x",
        "07132022,22,0",
        "2022-07-02,23,0",
        "31062022,,",
        "01072122,,",
        ",24,1",
    ]
    weather = write_file(
        tmp_path / "weather.csv", "datetime,temp,precip", *weather_lines
    )
    output = f"{tmp_path}/tables"
    file_args = ["--grid", grid, "--weather", weather, "--output", output]
    assert main(["import-dimensions", *file_args, "--date-spelling", "YYYY-MM-DD"]) == 0
    assert collect_rows(Tables(spark, output).weather) == [(at("2022-07-02"), 23, 0)]

    records = jobs.import_dimension_files(spark, grid, weather, "DDMMYYYY", output)
    assert_same_rows(
        collect_rows(
            records.select(
                "key_text",
                "status",
                "grid_id",
                "freguesia",
                "weather_date",
                "temp",
                "precip",
            )
        ),
        [
            (" 007", "loaded", 7, None, None, None, None),
            ("680.0", "bad_key", None, "West", None, None, None),
            (None, "no_key", None, None, None, None, None),
            ("01072022", "loaded", None, None, dt.date(2022, 7, 1), 21.5, None),
            ("07132022", "bad_key", None, None, None, 22.0, 0.0),
            ("2022-07-02", "bad_key", None, None, None, 23.0, 0.0),
            ("31062022", "bad_key", None, None, None, None, None),
            ("01072122", "bad_key", None, None, None, None, None),
            (None, "no_key", None, None, None, 24.0, 1.0),
        ],
    )
    rejected_df = spark.read.parquet(f"{output}/rejected/grid_cells").select(
        "raw.grelha_id", "status"
    )
    assert sorted(collect_rows(rejected_df)) == [("680.0", "bad_key"), ("NA", "no_key")]

    readings = write_file(tmp_path / "July2022.csv", HEADER, "7,2022-07-01 10:00,5,,,")
    table_args = [
        "--grid",
        f"{output}/grid_cells.parquet",
        "--weather",
        f"{output}/weather_days.parquet",
    ]
    assert (
        main(
            [
                "enriched-readings",
                "--readings",
                readings,
                *table_args,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert [
        (row["Grid_Name"], row["Temperature"])
        for row in read_csv_records(tmp_path / "out")
    ] == [("Quay", "21.5")]
