"""Write input files for tests, and read outputs back without Spark."""

from __future__ import annotations

import csv
import json
import os
from pathlib import Path

HEADER = "Grid_ID,Datetime,C2,C4,C7,D1"


def write_file(
    path: Path, *lines: str, encoding: str = "latin-1", arrived: int | None = None
) -> str:
    """Write `lines` to `path`, optionally setting the modification time to `arrived` (epoch seconds)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    if arrived:
        os.utime(path, (arrived, arrived))
    return str(path)


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records from all CSV part files under `folder`."""
    records = []
    for part_file in sorted(folder.rglob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_json_records(folder: Path) -> list[dict]:
    """Read the records from all JSON Lines part files under `folder`."""
    return [
        json.loads(line)
        for part_file in sorted(folder.rglob("part-*"))
        for line in part_file.read_bytes().splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
