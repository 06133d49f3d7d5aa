"""Generators for edge-case test tables. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from tests.builders import make_square_wkt

MISSING_VALUES = [None, "", "NA", "N/A", "NULL", "null", "NaN", "nan"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-3",
    " 12 ",
    "+7",
    "12.",
    ".5",
    "25e-1",
    "1E2",
    "0012",
    "100",
    "99.75",
]
INVALID_NUMBERS = [
    "1d",
    "2f",
    "12,5",
    "1e999",
    "Infinity",
    "0x1F",
    "\t4",
    "5\n",
    " ",
    ".",
    "٣",
    " NA",
    "1_000",
]
EDGE_CASE_TIMESTAMPS = [
    "2023-03-26 02:30:00",
    "2022-10-30T02:30+02:00",
    "1900-01-01T00:30:00+18:00",
    "1969-12-31 23:59:59.5",
    "2099-12-31 23:59:59.999999-18:00",
    "2024-02-29",
    " 2022-12-31T23:59:59.999999Z ",
]
INVALID_TIMESTAMPS = [
    "2023-02-30 10:00",
    "07/01/2023 09:05",
    "2022-07-01 24:00",
    "2022-07-01 10:00:60",
    "2022-07-01Z",
    "2022-07-01 10",
    "2022-7-1",
    "1899-12-31",
    "2022-07-01 10:00+18:01",
    "2022-07-01 10:00:00.1234567",
    "2022-07-01 10:00\n",
    "Datetime",
]
COUNTRIES = [
    "Alba",
    "ALBA",
    " alba ",
    "Éire",
    "éire",
    "Eire",
    "Côte, d'Or",
    'The "Isles"',
]
COUNTRY_TOKENS = [*COUNTRIES, "", " ", "NA", "𝔸", "ｚ", "\tx"]
TOWNS = ["North", "North", "North ", "NORTH", "Évora", "Évora", "", None]
HEADER = ["Grid_ID", "Datetime", "C2", "C4", "C7", "D1"]
SKEWED_CELL = 8
CELLS = [*range(-2, 40), 2**62]
CELLS_WITHOUT_READINGS = {3, 4, 10, 11, 17, 30, 39}
STRICT_FILES = ["June2022.csv", "August2022.csv"]
OTHER_FILES = [
    "December2022.csv",
    "January2023.csv",
    "May2023.v2.csv",
    "no extension",
    "a=b%20 [c]+é.csv",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _generate_readings(rng),
        "reading_files": _generate_reading_files(rng),
        "note_files": _generate_note_files(),
        "grid_cells": _grid(rng),
        "study_cells": [
            (cell,) for cell in [*range(-2, 16), SKEWED_CELL, SKEWED_CELL, 777, 2**62]
        ],
        "weather_days": _weather(rng),
        "holidays": [
            ("2022", "2022-06-04"),
            ("2022", "2022-06-10"),
            ("2022", "2022-06-10"),
            ("2022", "2023-04-28"),
            ("2023", "2023-5-2"),
            ("2023", "2023-05-01"),
            ("2023", "2023-02-30"),
            (" 2023", "2023-05-03"),
        ],
    }


def _generate_dates() -> list[dt.datetime]:
    starts = (dt.datetime(2022, 5, 29), dt.datetime(2023, 4, 22))
    return [start + dt.timedelta(days=day) for start in starts for day in range(20)]


def _generate_fields(
    rng: random.Random, cell: int | None, timestamp: dt.datetime, may_be_bad: bool
) -> list[str | None]:
    def fuzz_value(
        text: str, edge_cases: list[str], invalid_values: list[str]
    ) -> str | None:
        return rng.choice(
            rng.choices(
                [[text], edge_cases, MISSING_VALUES, invalid_values],
                [88, 4, 4, 4 * may_be_bad],
            )[0]
        )

    def generate_number(scale: int) -> str | None:
        return fuzz_value(
            str(rng.randint(1, 8) * scale / 4), EDGE_CASE_NUMBERS, INVALID_NUMBERS
        )

    base_count = 30 + 25 * ((cell or 0) % 5)
    raw_timestamp = timestamp.isoformat(rng.choice(" T")) + rng.choice(
        ["", "", "Z", "+01:00", "-09:30"]
    )
    countries = ";".join(
        rng.choices(
            COUNTRY_TOKENS,
            k=rng.choice([1, 2, 3, 4, 5]) if rng.random() < 0.995 else 300,
        )
    )
    counts = map(generate_number, (3 * base_count, base_count, 15, 10))
    return [
        fuzz_value(raw_timestamp, EDGE_CASE_TIMESTAMPS, INVALID_TIMESTAMPS),
        *counts,
        fuzz_value(countries, [";"], [";;"]),
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    reporting_cells = [
        None,
        555,
        *(cell for cell in CELLS if cell not in CELLS_WITHOUT_READINGS),
    ]
    for _ in range(900):
        cell = SKEWED_CELL if rng.random() < 1 / 3 else rng.choice(reporting_cells)
        timestamp = rng.choice(_generate_dates()) + dt.timedelta(
            hours=rng.choice([5, 8, 11, 16, 22])
        )
        file_name = rng.choice(STRICT_FILES + OTHER_FILES)
        has_constant_c2 = rng.random() < 0.15
        for _ in range(rng.randint(1, 12)):
            raw_timestamp, c1, c2, c4, c7, d1 = _generate_fields(
                rng, cell, timestamp, file_name not in STRICT_FILES
            )
            rows.append(
                (
                    file_name,
                    cell,
                    raw_timestamp,
                    c1,
                    "120" if has_constant_c2 else c2,
                    c4,
                    c7,
                    d1,
                )
            )
            timestamp += dt.timedelta(
                minutes=rng.choice([0, 5, 30, 45, 60, 60]),
                microseconds=rng.random() < 0.05,
            )
    rows += rng.choices(rows, k=100)
    return [
        (record_id, *row)
        for record_id, row in zip(rng.sample(range(-(2**24), 2**24), len(rows)), rows)
    ]


def _grid(rng: random.Random) -> list[tuple]:
    rows = [
        (
            cell,
            f"Place {rng.choice([cell, cell, cell // 2])}",
            rng.choice(TOWNS),
            make_square_wkt(n % 7 - 3, n // 7),
        )
        for n, cell in enumerate(CELLS)
    ]
    return rows + [
        rows[5],
        (SKEWED_CELL, None, None, None),
        (1, ' Hall, "old"\nwing ', "Zed", "POLYGON ((0 0, 1 1))"),
        (2, "", "Évora", "MULTIPOLYGON (((0 0,200 0,0 0200,-0 0)))"),
        (555, None, "North", "POLYGON ((0 0, 200 0, 200 200, 0 200))"),
        (600, "Line", None, "POLYGON ((0 0, 5 5, 10 10, 0 0))"),
        (
            601,
            "Vast",
            None,
            "POLYGON ((-9999999 -9999999, 9999999 -9999999, 9999999 9999998, -9999999 -9999999))",
        ),
        (602, "Holed", None, "POLYGON ((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 1))"),
        (603, "Wide", None, "POLYGON ((0 0, 12345678 0, 9 9, 0 0))"),
        (604, "Empty", None, "POLYGON EMPTY"),
        (
            605,
            "Long",
            None,
            f"POLYGON (({', '.join(f'{x} {x % 2 - 500}' for x in range(3000))}, 0 -500))",
        ),
    ]


def _weather(rng: random.Random) -> list[tuple]:
    def fuzz_value(value: float) -> float | None:
        return rng.choices([value, None, float("nan"), float("inf")], [27, 1, 1, 1])[0]

    days = [
        day
        for day in _generate_dates()
        if not dt.datetime(2022, 6, 5) <= day <= dt.datetime(2022, 6, 9)
    ]
    timestamps = [
        None,
        *days,
        *(day + dt.timedelta(hours=12) for day in rng.sample(days, 5)),
    ]
    return [
        (
            ts,
            fuzz_value(rng.randint(-8, 120) / 4),
            fuzz_value(rng.choice([0.0, 0.0, 2.5])),
        )
        for ts in timestamps
    ]


def _generate_reading_files(rng: random.Random) -> list[tuple]:
    headers = [
        HEADER,
        HEADER,
        HEADER[::-1],
        [*HEADER, "C2", "", "note", "note", "C1"],
        ["Grid_ID", "Datetime", "c2", "C4", " C7", "D1"],
        [";".join(HEADER)],
    ]
    file_names = [
        "a.csv",
        "a.csv",
        "b.v2.csv",
        "c (copy) [1].csv",
        "é=%41+.csv",
        "_x.csv",
        ".csv",
        "d.CSV",
        "e.csv.bak",
    ]
    files = [("empty.csv", b""), ("blank.csv", b"\n\r\n"), ("spaces.csv", b" \n")]
    for _ in range(40):
        header, buffer = rng.choice(headers), io.StringIO()
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        writer.writerow(header)
        for _ in range(rng.choice([0, 3, 30, 30])):
            timestamp = dt.datetime(2022, 6, 1, rng.randint(9, 11), rng.choice([0, 30]))
            fields = _generate_fields(
                random.Random(rng.randint(0, 25)), 1, timestamp, may_be_bad=True
            )
            values = dict(zip(["Datetime", "C1", "C2", "C4", "C7", "D1"], fields))
            values["Grid_ID"] = rng.choice(
                ["1", "1", "8", " 08", "+8", "8.0", "", "9" * 20, "33"]
            )
            values["D1"] = rng.choice(
                [values["D1"]] * 5 + ['two\r\nlines, "quoted"\\', " padded "]
            )
            record = [values.get(name, "extra\nline") for name in header] + ["surplus"]
            writer.writerow(
                rng.choices([record[:-1], record[:3], record, header], [20, 1, 1, 1])[0]
            )
        files.append(
            (rng.choice(file_names), buffer.getvalue().encode("latin-1", "replace"))
        )
    return [
        (file_id, *file)
        for file_id, file in zip(rng.sample(range(-(2**22), 2**22), len(files)), files)
    ]


def _generate_note_files() -> list[tuple]:
    texts = [
        'id,note,id,ID\n007,"a\r\nb",8,NA\n\n1\n,,,,,\n"",😀 é,"say ""hi""",5" nail\\\n',
        'null,"a.b, c",\nx,[1],"{""k"": []}",]}\n[],\t,]}',
        "only,header\r\n",
        "",
        f"long\n{'word ' * 40_000}\n\"{'x,' * 40_000}\"\n \n",
    ]
    contents = [text.encode() for text in texts] + [
        b"name\nBel\xe9m\n",
        b"name\n\xed\xa0\x80\n",
    ]
    return [
        (file_id, f"notes {file_id % 2}.csv", content)
        for file_id, content in enumerate(contents)
    ]
