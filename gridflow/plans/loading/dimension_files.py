"""Load the grid and weather dimensions from raw text, rejecting rows with a missing or unparseable key.

These rows would not join to any reading, leaving unexplained nulls in the exports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.times import date_of
from gridflow.functions.values import (
    align_key,
    parse_timestamp_with_pattern,
    text_or_null,
    to_number_or_null,
)
from gridflow.operators.columns import union_by_name
from gridflow.sources.sinks import write_table

# Required input columns, with the key column first.
GRID_COLUMNS = ("grelha_id", "nome", "freguesia", "wkt")
WEATHER_COLUMNS = ("datetime", "temp", "precip")


def load_dimensions(
    grid: DataFrame, weather: DataFrame, date_format: str, folder: str
) -> DataFrame:
    """Parse raw grid and weather rows and write them to the `grid_cells` and `weather_days` tables in `folder`.

    A row is `loaded` if its id is an integer, or its date is valid and strictly matches `date_format`. Other rows are
    marked `no_key` or `bad_key` and written to `<folder>/rejected/<table>` with their original text in `raw`. All four
    outputs are overwritten. Returns all written records of both dimensions with their `key_text`, `status` and values.
    """
    grid_key = {"grelha_id": align_key(F.col("grelha_id"))}
    attributes = {name: text_or_null(F.col(name)) for name in GRID_COLUMNS[1:]}
    weather_key = {
        "datetime": parse_timestamp_with_pattern(F.col("datetime"), date_format)
    }
    measures = {name: to_number_or_null(F.col(name)) for name in WEATHER_COLUMNS[1:]}
    grid_records = _load_dimension(
        grid, grid_key | attributes, folder, "grid_cells"
    ).select(
        F.lit("grid").alias("dimension"),
        "key_text",
        "status",
        F.col("grelha_id").alias("grid_id"),
        *attributes,
    )
    weather_date = date_of(F.col("datetime")).alias("weather_date")
    weather_records = _load_dimension(
        weather, weather_key | measures, folder, "weather_days"
    ).select(
        F.lit("weather").alias("dimension"),
        "key_text",
        "status",
        weather_date,
        *measures,
    )
    return union_by_name([grid_records, weather_records])


def _load_dimension(
    raw: DataFrame, column_exprs: Mapping[str, Column], folder: str, table: str
) -> DataFrame:
    key = next(iter(column_exprs))
    status = (
        F.when(F.isnull("key_text"), "no_key")
        .when(F.isnull(key), "bad_key")
        .otherwise("loaded")
    )
    validated = raw.select(
        *(expr.alias(name) for name, expr in column_exprs.items()),
        text_or_null(F.col(key)).alias("key_text"),
        F.struct(*column_exprs).alias("raw"),
    ).withColumn("status", status)
    has_valid_key = F.col("status") == "loaded"
    loaded = write_table(
        validated.filter(has_valid_key).drop("raw"), f"{folder}/{table}.parquet"
    )
    rejected = write_table(
        validated.filter(~has_valid_key), f"{folder}/rejected/{table}"
    )
    return loaded.unionByName(rejected.drop("raw"))
