"""Integration tests for the delivery jobs using files on disk. All files, including malformed ones, are synthetic."""

import pytest

from gridflow.cli import main
from gridflow.plans.deliveries import jobs, records, snapshots
from gridflow.plans.deliveries.json_records import AMBIGUOUS_KEY, NOT_UTF_8
from gridflow.sources import deliveries
from gridflow.sources.tables import Tables
from tests.compare import collect_rows
from tests.files import (
    HEADER,
    read_csv_records,
    read_json_records,
    get_file_mtimes,
    write_file,
)
from tests.plans import get_shuffled_columns


def test_header_audit_reports_every_file(spark, tmp_path, capsys):
    write_file(tmp_path / "in/ok.csv", HEADER, 'an "unclosed, quote')
    write_file(tmp_path / "in/swapped.csv", "Datetime,Grid_ID,C2,C4,C7,D1")
    write_file(tmp_path / "in/wide.csv", f"{HEADER},observação")
    write_file(tmp_path / "in/short.csv", "Datetime,Grid_ID,C2,C4")
    write_file(tmp_path / "in/lower.csv", HEADER.replace("C2", "c2"))
    write_file(tmp_path / "in/empty.csv")
    write_file(tmp_path / "in/_bad.csv", "Grid_ID,Datetime,C2,C4,C7")
    write_file(tmp_path / "in/ok.csv.bak", "not audited")
    assert (
        main(
            [
                "audit-headers",
                "--files",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert {
        row["file_name"]: (row["status"], row["missing_columns"])
        for row in read_csv_records(tmp_path / "out")
    } == {
        "ok.csv": ("ok", "[]"),
        "swapped.csv": ("wrong_order", "[]"),
        "wide.csv": ("wrong_order", "[]"),
        "short.csv": ("missing_columns", '["C7","D1"]'),
        "lower.csv": ("missing_columns", '["C2"]'),
        "empty.csv": ("unreadable", ""),
        "_bad.csv": ("missing_columns", '["D1"]'),
    }
    assert "observação" in capsys.readouterr().out
    assert main(["audit-headers", "--files", f"{tmp_path}/in/empty.csv"]) == 1
    required_column_args = ["--required", "Datetime", "Grid_ID", "C2", "C4"]
    assert (
        main(["audit-headers", "--files", f"{tmp_path}/in/sh*", *required_column_args])
        == 0
    )


def test_export_writes_csv_json_and_rejection_reasons(spark, tmp_path):
    lines = ['"a\r\nb",1,x,2.5,2022-07-01T10:00Z, 07', ",,,0,,7"]
    write_file(tmp_path / "in/_good [é].csv", "D1,C7,C4,C2,Datetime,Grid_ID", *lines)
    write_file(tmp_path / "in/short.csv", "Grid_ID,Datetime,C2,C4", "7,2022-07-01,1,1")
    write_file(tmp_path / "in/empty.csv")
    write_file(tmp_path / "in/notes.txt", HEADER)
    grid_path = write_file(
        tmp_path / "grid.csv", "grelha_id,nome,freguesia,wkt", "7,Praça,Sé,"
    )
    weather_path = write_file(
        tmp_path / "weather.csv", "datetime,temp,precip", "01.07.2022,21.5,0"
    )
    jobs.export_deliveries(
        spark,
        f"{tmp_path}/in",
        grid_path,
        weather_path,
        f"{tmp_path}/out",
        "DD.MM.YYYY",
    )

    (csv_record,), (json_record,) = read_csv_records(
        tmp_path / "out/csv"
    ), read_json_records(tmp_path / "out/json")
    assert csv_record == {name: value or "" for name, value in json_record.items()}
    assert list(json_record.values())[1:9] == [
        "1",
        "7",
        "2022-07-01 10:00:00",
        "2.5",
        None,
        "1.0",
        "a\r\nb",
        "Praça",
    ]
    assert json_record["Temperature"] == "21.5"
    assert {
        row["file_name"]: row["reason"]
        for row in read_csv_records(tmp_path / "out/refused")
    } == {
        "short.csv": "The header lacks C7, D1.",
        "empty.csv": "The file has no header.",
        "notes.txt": "The name does not end in .csv.",
    }


@pytest.mark.parametrize("split_above", ["1000", "0"], ids=["whole", "split"])
def test_converts_csv_to_json(spark, tmp_path, split_above):
    write_file(
        tmp_path / "in/a é.csv",
        "id,name,id",
        "007,Belém,8",
        "",
        " ",
        '2,"",3,more,',
        "id,name,id",
        encoding="utf-8",
    )
    write_file(tmp_path / "in/broken.csv", "note", '"two\nlines"')
    write_file(tmp_path / "in/latin.csv", "name", "Belém")
    write_file(tmp_path / "in/empty.csv")
    write_file(tmp_path / "out/json/file=gone.csv@1/part-0.txt", "{}")
    path_args = ["--files", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert main(["csv-to-json", *path_args, "--split-above", split_above]) == 0
    assert read_json_records(tmp_path / "out/json") == [
        {"id": "8", "name": "Belém"},
        {"id": None, "name": None},
        {"id": "3", "name": "", "null": ["more", ""]},
        {"id": "id", "name": "name"},
        {"note": "two\nlines"},
    ]
    assert problems(tmp_path) == {"latin.csv": NOT_UTF_8}


def problems(tmp_path):
    return {
        row["file_name"]: row["problem"]
        for row in read_csv_records(tmp_path / "out/problems")
    }


@pytest.mark.parametrize("split_above", [10_000, 1000], ids=["whole", "split"])
def test_large_file_preserves_record_order_and_numbering_across_tasks(
    small_splits, tmp_path, monkeypatch, split_above
):
    monkeypatch.setattr(deliveries, "_BLOCK_BYTES", 500)
    path = write_file(
        tmp_path / "_large.csv", "", "id", *(f"{number}\n" for number in range(1, 901))
    )
    json_df = jobs.convert_csv_to_json(
        small_splits, path, f"{tmp_path}/out", split_above
    )
    assert sorted(collect_rows(json_df.select("record_no", "json"))) == [
        (n, f'{{"id":"{n}"}}') for n in range(1, 901)
    ]
    assert [
        int(record["id"]) for record in read_json_records(tmp_path / "out/json")
    ] == list(range(1, 901))
    assert len(list(tmp_path.glob("out/json/*/part-*"))) > 3


def test_reports_oversized_unsplittable_file_and_duplicate_json_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_LIMIT", 100)
    write_file(tmp_path / "in/giant.csv", HEADER, *['1,2022-07-01,1,,,"a\nb"'] * 9)
    write_file(tmp_path / "in/large.csv", HEADER, *["1,2022-07-01,1,,,ab"] * 9)
    write_file(tmp_path / "in/doubled.csv", "null", "a,b")
    write_file(tmp_path / "in/single.csv", "null", "a")
    assert (
        jobs.convert_csv_to_json(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
        == 11
    )
    assert problems(tmp_path) == {
        "giant.csv": deliveries.FILE_TOO_LARGE_ERROR,
        "doubled.csv": AMBIGUOUS_KEY,
    }
    loaded_df = jobs.load_deliveries(
        spark, f"{tmp_path}/in/[gl]*", f"{tmp_path}/loaded"
    )
    assert sorted(collect_rows(loaded_df.select("source", "record_no"))) == [
        ("large", number) for number in range(1, 10)
    ]
    assert [row["reason"] for row in read_csv_records(tmp_path / "loaded/refused")] == [
        deliveries.FILE_TOO_LARGE_ERROR
    ]


def test_raw_file_bytes_are_not_shuffled(awkward_spark, tiny_folder):
    files_df = Tables(awkward_spark, tiny_folder).reading_files
    latest_df = records.read_accepted_readings(
        files_df, records.get_latest_deliveries(files_df)
    )
    for result_df in (latest_df, records.redelivery_changes(files_df)):
        assert "texts" in get_shuffled_columns(
            result_df
        ) and "file_bytes" not in get_shuffled_columns(result_df)


def test_redelivery_is_processed_regardless_of_timestamp(spark, tmp_path):
    for count, arrival_time in ((1, 20), (2, 20), (3, 10), (1, 20)):
        write_file(
            tmp_path / "in/a.csv",
            HEADER,
            f"1,2022-07-01 10:00,{count},,,",
            arrived=arrival_time,
        )
        snapshots_df = jobs.update_file_snapshots(
            spark, f"{tmp_path}/in", [1], f"{tmp_path}/out"
        )
        assert collect_rows(snapshots_df.select("c2")) == [(count,)]


def test_file_snapshots_apply_redeliveries_and_resume_after_failure(
    spark, tmp_path, monkeypatch
):
    def update_snapshots(num_batches=1):
        snapshots_df = jobs.update_file_snapshots(
            spark, f"{tmp_path}/in", [1], f"{tmp_path}/out", num_batches
        )
        return sorted(collect_rows(snapshots_df.select("file_name", "c2")))

    for name, count in (("a", 1), ("b", 2), ("c", 3)):
        lines = [f"1,2022-07-01 10:30,{count},,,", "1,2022-07-01 10:00,9,,,"]
        write_file(tmp_path / f"in/{name}.csv", HEADER, *lines, arrived=10)
    assert update_snapshots(num_batches=2) == [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)]
    initial_mtimes = get_file_mtimes(tmp_path / "out")
    partition_c_mtimes = get_file_mtimes(tmp_path / "out/snapshots/file_name=c.csv")
    update_snapshots()
    assert get_file_mtimes(tmp_path / "out") == initial_mtimes

    write_file(tmp_path / "in/a.csv", HEADER, "1,2022-07-02 10:00,4,,,", arrived=20)
    write_file(tmp_path / "in/b.csv", HEADER, arrived=20)
    write_file(
        tmp_path / "in/c.csv", "Grid_ID,Datetime", "1,2022-07-02 10:00", arrived=20
    )
    original_write = snapshots.write_csv_per_source

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshots, "write_csv_per_source", write_then_fail)
        update_snapshots()
    assert update_snapshots() == [("a.csv", 4), ("c.csv", 3)]
    assert (
        get_file_mtimes(tmp_path / "out/snapshots/file_name=c.csv")
        == partition_c_mtimes
    )
    ledger_df = snapshots.FileSnapshots(spark, f"{tmp_path}/out").ledger()
    assert sorted(row.status for row in ledger_df.collect()) == ["finished"] * 5 + [
        "refused"
    ]
