"""Tests for reading CSV files by column name and writing them without altering string values."""

import pytest
from pyspark.sql import functions as F

from gridflow.sources import csv_files, deliveries, sinks
from tests.compare import assert_same_rows, at, collect_rows
from tests.files import read_csv_records, read_json_records, get_file_mtimes, write_file

EDGE_CASE_STRINGS = [
    " padded ",
    '"quote", comma',
    "back\\slash\\",
    "l\nf",
    "cr\r\nlf",
    "lone\rcr",
    "#1 é😀",
    "NA",
]


def test_columns_are_resolved_by_name_under_schema_drift(spark, tmp_path):
    write_file(tmp_path / "a [1] 100%+é.csv", "id,town,C2", '1,"Belém, ""old""",5')
    write_file(tmp_path / "b.csv", "", "C2,c2,id,id", "6,7,2,9", "8")
    df = csv_files.scan_csv_glob(spark, f"{tmp_path}/*.csv").drop("record_order")
    assert df.columns == ["id", "town", "C2", "c2", "source_file"]
    expected = [
        ("1", 'Belém, "old"', "5", None, "a [1] 100%+é.csv"),
        ("2", None, "6", "7", "b.csv"),
    ]
    assert_same_rows(collect_rows(df), [*expected, (None, None, "8", None, "b.csv")])


def test_only_multiline_files_are_read_unsplit(small_splits, tmp_path):
    write_file(
        tmp_path / "plain.csv",
        "id,note",
        *(f'{n},"a, b"' for n in range(300)),
        '300,5" nail',
    )
    write_file(
        tmp_path / "broken é.csv",
        "id,note",
        *(f'{n},"first\nsecond"' for n in range(300)),
    )
    df = csv_files.scan_csv_glob(small_splits, str(tmp_path))
    summary_df = df.groupBy("note").agg(
        F.count("*"), F.count_distinct("record_order.file_block_start") > 1
    )
    assert_same_rows(
        collect_rows(summary_df),
        [("a, b", 300, True), ('5" nail', 1, False), ("first\nsecond", 300, False)],
    )


def test_record_order_matches_file_order_across_splits(small_splits, tmp_path):
    df = csv_files.scan_csv_glob(
        small_splits, write_file(tmp_path / "a.csv", "id", *map(str, range(900)))
    )
    assert [int(row.id) for row in df.orderBy("record_order").collect()] == list(
        range(900)
    )


def test_scan_fails_fast_on_invalid_or_missing_files(spark, tmp_path):
    with pytest.raises(ValueError, match="a.csv lacks required columns: C2"):
        csv_files.scan_csv_columns(
            spark, write_file(tmp_path / "a.csv", "id,c2", "1,2"), ["id", "C2"]
        )
    with pytest.raises(ValueError, match="no header"):
        csv_files.scan_csv_glob(spark, write_file(tmp_path / "empty.csv"))
    with pytest.raises(FileNotFoundError):
        csv_files.scan_csv_glob(spark, f"{tmp_path}/*.txt")


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    path = write_file(
        tmp_path / "w.csv",
        "day,id,temp,code",
        "2022-07-01,1,20,1",
        "2022-07-02 12:00,NA,20.5,1d",
    )
    df = csv_files.scan_csv_dated(spark, path, ["day"])
    assert df.dtypes == [
        ("day", "timestamp_ntz"),
        ("id", "bigint"),
        ("temp", "double"),
        ("code", "string"),
    ]
    assert collect_rows(df) == [
        (at("2022-07-01"), 1, 20.0, "1"),
        (at("2022-07-02 12:00"), None, 20.5, "1d"),
    ]


def test_dates_are_parsed_from_raw_strings(spark, tmp_path):
    path = write_file(tmp_path / "w.csv", "day", "01072022", "15072022")
    df = csv_files.scan_csv_dated(spark, path, ["day"], time_pattern="ddMMyyyy")
    assert collect_rows(df) == [(at("2022-07-01"),), (at("2022-07-15"),)]


def test_scan_reads_hidden_files_and_skips_marker_files(spark, tmp_path):
    for i, name in enumerate(
        ["a.csv", "_late.csv", ".dot.csv", "_SUCCESS", ".gone.csv.crc"]
    ):
        write_file(tmp_path / name, "id", str(i))
    df = csv_files.scan_csv_glob(spark, f"{tmp_path}/*").select(
        "id", "source_file", "record_order.path"
    )
    names = ["a.csv", "_late.csv", ".dot.csv"]
    assert sorted(collect_rows(df)) == [
        (str(i), name, f"file:{tmp_path}/{name}") for i, name in enumerate(names)
    ]


def test_globs_support_directory_wildcards_and_alternation(spark, tmp_path):
    for name in ("x/a1.csv", "x/a2.csv", "x/b1.csv", "y/a1.csv", "y/c.csv"):
        write_file(tmp_path / name, "name", name)
    df = csv_files.scan_csv_glob(
        spark, [f"{tmp_path}/?/a[^2].csv", f"{tmp_path}/{{x/b1,y/c}}.csv"]
    )
    assert sorted(row.name for row in df.collect()) == [
        "x/a1.csv",
        "x/b1.csv",
        "y/a1.csv",
        "y/c.csv",
    ]


def test_only_month_scan_treats_directory_as_single_source(spark, tmp_path):
    write_file(tmp_path / "July2022.csv/north.csv", "id", "1")
    write_file(tmp_path / "July2022.csv/south.csv", "id", "2")
    glob_df = csv_files.tag_source_file(
        csv_files.scan_csv_glob(spark, f"{tmp_path}/July2022.csv")
    )
    assert {row.source for row in glob_df.collect()} == {"north", "south"}
    month_df = csv_files.tag_source_file(
        csv_files.scan_months(spark, str(tmp_path), ["July"], 2022)
    )
    assert [row.source for row in month_df.collect()] == ["July2022"] * 2


def test_raw_scan_keeps_blank_records_and_last_duplicate_column(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id,note,id", "1,x,2", "  ")
    write_file(tmp_path / "b.csv", "note", "   ")
    assert_same_rows(
        collect_rows(deliveries.scan_csv_raw(spark, str(tmp_path))),
        [("2", "x"), ("", ""), ("", "   ")],
    )


def test_raw_scan_reads_all_values_as_strings(spark, tmp_path):
    path = write_file(
        tmp_path / "n.csv",
        "id,site.name,note",
        "007,Belém,",
        "NA, x ",
        encoding="utf-8",
    )
    sinks.write_json(deliveries.scan_csv_raw(spark, path), f"{tmp_path}/out")
    expected = [
        {"id": "007", "site.name": "Belém", "note": ""},
        {"id": "NA", "site.name": " x ", "note": ""},
    ]
    assert read_json_records(tmp_path / "out") == expected


def test_month_file_names_roll_over_year_in_january():
    assert csv_files.month_file_names(["December", "January", "March"], 2022) == [
        "December2022.csv",
        "January2023.csv",
        "March2023.csv",
    ]
    with pytest.raises(ValueError, match="Juni"):
        csv_files.month_file_names(["Juni"], 2022)


def test_tag_source_file_supports_native_file_scans(spark, tmp_path):
    df = spark.read.csv(write_file(tmp_path / "drop.csv/July 2022.v2.csv", "1"))
    assert collect_rows(csv_files.tag_source_file(df)) == [("1", "July 2022.v2")]


def test_csv_round_trip_preserves_strings(awkward_spark, tmp_path):
    df = awkward_spark.createDataFrame(
        list(enumerate([*EDGE_CASE_STRINGS, None])), "id long, text string"
    )
    sinks.write_csv(df.withColumn("text", F.lit("earlier")), str(tmp_path))
    sinks.write_csv(df, str(tmp_path))
    assert [record["text"] for record in read_csv_records(tmp_path)] == [
        *EDGE_CASE_STRINGS,
        "",
    ]
    assert_same_rows(
        collect_rows(sinks.read_csv_export(awkward_spark, str(tmp_path), df.schema)),
        collect_rows(df),
    )


def test_overwrites_only_updated_source_partitions_including_empty_ones(
    spark, tmp_path
):
    schema = "source string, value int"
    sinks.write_csv_per_source(
        spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema), str(tmp_path)
    )
    initial_mtimes = get_file_mtimes(tmp_path / "source=c")
    updates_df = spark.createDataFrame([("a", 4), ("b", None)], schema)
    sinks.write_csv_per_source(
        updates_df.dropna(), str(tmp_path), all_sources=updates_df
    )
    assert read_csv_records(tmp_path) == [{"value": "4"}, {"value": "3"}]
    assert [part.read_text() for part in (tmp_path / "source=b").glob("*.csv")] == [
        "value\n"
    ]
    assert get_file_mtimes(tmp_path / "source=c") == initial_mtimes
