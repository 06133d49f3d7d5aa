"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridflow.expected_sql import prepend_ctes

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in naive UTC regardless of the system or session time zone."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign rows."""
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    float_key = [
        (value is None, f"{value + 0.0:.6g}" if isinstance(value, float) else "")
        for value in row
    ]
    return exact_key, float_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, with a float tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that `df` matches the schema and rows of `statement` run in DuckDB on the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert [DUCKDB_TYPES[dtype] for _, dtype in df.dtypes] == [
            str(dtype) for dtype in expected.types
        ]
        assert_same_rows(collect_rows(df), expected.fetchall())


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string into a datetime."""
    return dt.datetime.fromisoformat(text)


def select(folder: str, statement: str) -> pd.DataFrame:
    """Run `statement` with the shared CTEs and return a pandas DataFrame for brute-force checks."""
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_ctes(statement)).to_arrow_table().to_pandas()
