"""Builders for small test tables. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridflow.sources.tables import SCHEMAS, parse_raw_readings

ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of `table_name`."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `folder` as Parquet and return its path. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_reading(
    grid_id, timestamp, c2, c4=None, c7=None, d1=None, c1=None, file="July2022.csv"
) -> tuple:
    """Build a raw reading tuple without a `record_id`."""
    return (
        file,
        grid_id,
        *(
            None if value is None else str(value)
            for value in (timestamp, c1, c2, c4, c7, d1)
        ),
    )


def with_record_ids(readings: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Prepend a sequential `record_id` to each reading, starting at `first_id`."""
    return [(record_id, *row) for record_id, row in enumerate(readings, first_id)]


def make_typed_readings(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of typed readings, as expected by the reports."""
    return parse_raw_readings(make_df(spark, "readings", with_record_ids(readings)))


def make_square_wkt(column: int, row: int, side_length: int = 200) -> str:
    """Return the WKT polygon of a square grid cell."""
    x, y = column * side_length, row * side_length
    return f"POLYGON (({x} {y}, {x + side_length} {y}, {x + side_length} {y + side_length}, {x} {y + side_length}, {x} {y}))"
