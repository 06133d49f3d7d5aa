"""CLI tests for exporting Latin-1 files to CSV. All input data, including malformed records, is synthetic."""

import datetime as dt
import logging

import pytest

from gridflow.cli import main
from gridflow.plans.exports import flows, jobs
from gridflow.sources.inputs import open_readings
from gridflow.sources.tables import parse_raw_readings
from tests.builders import make_df
from tests.files import HEADER, read_csv_records, get_file_mtimes, write_file

JULY_LINES = [
    HEADER,
    "683,2022-07-01 08:55:00,60,30,6,ES;FR",
    "683,2022-07-01 09:05:00,40,20,8,ES;FR;ES",
    "683,2022-07-01 09:00:00,80,4,2,ES",
    "6,2022-07-01 12:00:00,0,5,5,DE",
    "6,2022-07-01 12:59:59,12,,4,",
    "6,2022-07-01 13:00:00,50,25,10,ES;FR;",
    "3668,2022-07-01 17:59:59,10,5,0,ES; ES;es",
    "3668,2022-07-02 18:00:00,61,12,3,NA",
    "9999,2022-07-03 23:59:59,6,6,6,BR;US;GB",
    "683,2022-07-03 10:00:00,-1,1,1,ES",
]
AUGUST_LINES = [
    "Grid_ID,Datetime,C1,C2,C4,C7,D1",
    "683,2022-08-01 10:00:00,1,8,oops,4,ES",
    "Grid_ID,Datetime,C1,C2,C4,C7,D1",
    "683,not-a-date,1,18,6,6,ES;FR;DE",
    "683,also-bad,1,30,6,6,FR",
    "6,2022-08-01 11:00:00,1,NaN,1,1,FR",
    "6,2022-08-01 14:00:00,1,abc,1,1,FR",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs an export on the files in `tmp_path/in` and returns the output records."""
    write_file(tmp_path / "in/July2022.csv", *JULY_LINES)
    write_file(tmp_path / "in/August2022.csv", *AUGUST_LINES)
    grid_path = write_file(
        tmp_path / "grid.csv",
        "wkt,grelha_id,nome,freguesia",
        '"POLYGON ((0 0, 1 0, 1 1, 0 0))",683,Torre,Belém',
        '"POLYGON ((1 0, 2 0, 2 1, 1 0))",6,Praça,Ajuda',
        '"POLYGON ((2 0, 3 0, 3 1, 2 0))",9999,Outra,Olivais',
    )
    weather_path = write_file(
        tmp_path / "weather.csv",
        "name,datetime,temp,precip",
        "X,2022-07-01,21.5,0",
        "X,2022-07-02,19,2.5",
    )

    def run_export(command, *options, readings="in"):
        input_args = [
            "--readings",
            f"{tmp_path}/{readings}",
            "--grid",
            grid_path,
            "--weather",
            weather_path,
        ]
        assert (
            main([command, *input_args, "--output", f"{tmp_path}/out", *options]) == 0
        )
        return read_csv_records(tmp_path / "out")

    return run_export


def counts(records):
    return sorted(float(record["Roaming_Terminals"]) for record in records)


def test_daytime_export(run, caplog):
    with caplog.at_level(logging.INFO, "gridflow"):
        records = run("daytime-flow", "--months", "July")
    columns = ["Date_Time", "Town", "Temperature", *list(records[0])[-5:]]
    assert [",".join(record[name] for name in columns) for record in records] == [
        "2022-07-01 09:05:00+00:00,Belém,21.5,10.0,5.0,2.0,2,0.5",
        "2022-07-01 09:00:00+00:00,Belém,21.5,20.0,1.0,0.5,1,0.25",
        "2022-07-01 12:59:59+00:00,Ajuda,21.5,3.0,,1.0,0,0.0",
        "2022-07-01 13:00:00+00:00,Ajuda,21.5,10.0,5.0,2.0,3,0.6",
        "2022-07-01 17:59:59+00:00,,21.5,2.0,1.0,0.0,3,0.6",
        f"2022-07-02 18:00:00+00:00,,19.0,{61 / 6},2.0,0.5,0,0.0",
        "2022-07-03 23:59:59+00:00,Olivais,,1.0,1.0,1.0,3,0.5",
    ]
    assert {"The export has 7 rows.", "Town (string): 5 non-null"} <= set(
        caplog.messages
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER, "6,2022-08-01 10:00,8,oops,4,ES"], "Not a valid number: 'oops'"),
        ([HEADER, "6,2022-08-01 03:00,abc,1,1,ES"], "Not a valid number: 'abc'"),
        ([HEADER, "6,NA,abc,1,1,ES"], "Not a valid number: 'abc'"),
        ([HEADER, "6,not-a-date,0,1,1,ES"], "Not a valid time: 'not-a-date'"),
        (["Grid_ID,datetime,C2", "6,2022-08-01,1"], "lacks required columns: Datetime"),
    ],
)
def test_failed_daytime_export_preserves_previous_output(
    run, tmp_path, lines, complaint
):
    write_file(tmp_path / "in/August2022.csv", *lines)
    write_file(tmp_path / "out/part-0.csv", "earlier")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(Exception, match=complaint):
        run("daytime-flow", "--months", "July", "August")
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_daytime_export_requires_all_listed_months(run):
    with pytest.raises(FileNotFoundError, match="June2022.csv"):
        run("daytime-flow")


def test_daytime_export_uses_utc_and_ignores_invalid_values_in_dropped_rows(
    run, tmp_path
):
    write_file(
        tmp_path / "in/August2022.csv",
        "Datetime,C2,C4",
        "2022-08-02T00:30+01:00,5,1",
        "2022-08-02T09:30+01:00,7,oops",
    )
    (record,) = run("daytime-flow", "--months", "August")
    assert record["Date_Time"] == "2022-08-01 23:30:00+00:00"
    assert (record["Grid_ID"], record["unique_countries"]) == ("", "0")


def test_supports_custom_timestamp_format(run, tmp_path):
    write_file(tmp_path / "in/August2022.csv", HEADER, "6,02/08/2022 09:05,5,,,")
    (record,) = run(
        "daytime-flow", "--months", "August", "--time-pattern", "dd/MM/yyyy HH:mm"
    )
    assert record["Date_Time"] == "2022-08-02 09:05:00+00:00"


def test_supports_custom_weather_date_format_and_logs_invalid_join_keys(
    run, tmp_path, caplog
):
    write_file(tmp_path / "weather.csv", "datetime,temp,precip", "01/07/2022,21.5,0")
    write_file(
        tmp_path / "grid.csv", "wkt,grelha_id,nome,freguesia", ",683.0,Torre,Belém"
    )
    assert {record["Temperature"] for record in run("enriched-readings")} == {""}
    assert [message.partition(": ")[2] for message in caplog.messages] == [
        "datetime cannot be read in 1 of the rows, such as '01/07/2022'.",
        "grelha_id cannot be read in 1 of the rows, such as '683.0'.",
    ]
    assert "21.5" in {
        record["Temperature"]
        for record in run("enriched-readings", "--weather-pattern", "dd/MM/yyyy")
    }


def test_lenient_exports_parse_invalid_values_as_null(run):
    flow_records = run("all-hours-flow")
    assert counts(flow_records) == [6, 8, 10, 12, 18, 30, 40, 50, 60, 61, 80]
    rates = {
        record["Roaming_Terminals"]: record["Average_Unique_Roaming"]
        for record in flow_records
    }
    assert [rates[count] for count in ("60.0", "8.0", "18.0", "30.0")] == [
        "10.0",
        "2.0",
        "3.0",
        "5.0",
    ]
    enriched_records = run("enriched-readings", "--no-multiline")
    assert sorted(list(row.items()) for row in enriched_records) == sorted(
        list(row.items())[:11] for row in flow_records
    )


def test_lenient_exports_require_all_six_columns(run, tmp_path):
    write_file(tmp_path / "in/May2023.csv", "Grid_ID,Datetime,C2,C4,D1")
    with pytest.raises(ValueError, match="May2023.csv lacks required columns: C7"):
        run("enriched-readings")


def test_hourly_snapshot_per_file(run, tmp_path):
    records = run("hourly-snapshot", "--cells", "683,6,3668")
    assert len(records[0]) == 10 and "Geo_Location" not in records[0]
    assert counts(read_csv_records(tmp_path / "out/source=July2022")) == [
        10,
        40,
        50,
        60,
        61,
    ]
    assert counts(read_csv_records(tmp_path / "out/source=August2022")) == [8, 18]

    write_file(tmp_path / "in/August2022.csv", HEADER)
    cells_path = write_file(tmp_path / "cells.csv", "grid_id", "683")
    assert counts(
        run("hourly-snapshot", "--cells", cells_path, readings="in/Aug*")
    ) == [10, 40, 50, 60, 61]


def test_snapshots_are_isolated_per_source_file(spark, run, tmp_path):
    for name, count in (
        ("drop.csv/June2022", 1),
        ("drop.csv/July2022", 2),
        ("drop2/July2022", 3),
    ):
        write_file(tmp_path / f"{name}.csv", HEADER, f"683,2022-07-01 10:00,{count},,,")
    assert counts(run("hourly-snapshot", "--cells", "683", readings="drop.csv")) == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="would both be exported as July2022"):
        run("hourly-snapshot", "--cells", "683", readings="drop*")
    readings = parse_raw_readings(open_readings(spark, f"{tmp_path}/drop*"))
    assert (
        flows.hourly_snapshot(
            readings,
            [683],
            make_df(spark, "grid_cells"),
            make_df(spark, "weather_days"),
        ).count()
        == 3
    )


def test_calendar_export(spark, tmp_path):
    holidays_path = write_file(
        tmp_path / "holidays.csv",
        "list_year,holiday_date",
        "2022,2022-12-25",
        "2023,2023-04-25",
    )
    assert (
        main(["calendar", "--holidays", holidays_path, "--output", f"{tmp_path}/out"])
        == 0
    )
    days = read_csv_records(tmp_path / "out")
    assert (len(days), sum(day["is_weekend"] == "true" for day in days)) == (395, 112)
    assert [day["date"] for day in days if day["is_public_holiday"] == "true"] == [
        "2022-12-25",
        "2023-04-25",
    ]

    with pytest.raises(ValueError, match="no holiday list for 2023"):
        jobs.export_calendar(spark, {2022: []}, f"{tmp_path}/out")
    assert read_csv_records(tmp_path / "out") == days
    assert jobs.export_calendar(
        spark, {}, f"{tmp_path}/out", dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    ).isEmpty()
    assert read_csv_records(tmp_path / "out") == []
