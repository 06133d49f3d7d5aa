"""Deduplicate the manually maintained dimension tables to one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.geometry import is_closed, parse_ring_points
from gridflow.functions.times import date_of


def cell_directory(grid: DataFrame) -> DataFrame:
    """Return `grid_id, town, place` per cell, taking the lexicographic minimum when names conflict."""
    return grid.groupBy(F.col("grelha_id").alias("grid_id")).agg(
        F.min("freguesia").alias("town"), F.min("nome").alias("place")
    )


def cell_shapes(grid: DataFrame) -> DataFrame:
    """Return `grid_id, town, ring` per cell. The ring comes from its minimum valid WKT string, or is null if none."""
    return _min_valid_shapes(grid).select(
        "grid_id", "town", parse_ring_points(F.col("wkt")).alias("ring")
    )


def cell_outlines(grid: DataFrame) -> DataFrame:
    """Return the rows of `cell_shapes` with a non-null ring."""
    valid_shapes = _min_valid_shapes(grid).filter(F.col("wkt").isNotNull())
    return valid_shapes.select(
        "grid_id", "town", parse_ring_points(F.col("wkt")).alias("ring")
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Return mean `temp` and `precip` per `reading_date`, using only finite values (null if there are none)."""
    return (
        weather.filter(F.col("datetime").isNotNull())
        .groupBy(date_of(F.col("datetime")).alias("reading_date"))
        .agg(_finite_mean("temp"), _finite_mean("precip"))
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the distinct holiday dates that are formatted as `YYYY-MM-DD` and match their `list_year`."""
    return holidays.select(holiday_date().alias("date")).dropna().distinct()


def holiday_date() -> Column:
    """Parse `holiday_date` as a date, returning null if it is malformed or does not match `list_year`."""
    date_str = F.col("holiday_date")
    is_valid = date_str.rlike(r"\A\d{4}-\d\d-\d\d\z") & (
        F.substring(date_str, 1, 4) == F.col("list_year")
    )
    return F.when(is_valid, date_str.try_cast("date"))


def _min_valid_shapes(grid: DataFrame) -> DataFrame:
    valid_wkt = F.when(is_closed(parse_ring_points(F.col("wkt"))), F.col("wkt"))
    return grid.groupBy(F.col("grelha_id").alias("grid_id")).agg(
        F.min("freguesia").alias("town"), F.min(valid_wkt).alias("wkt")
    )


def _finite_mean(name: str) -> Column:
    return F.avg(F.when(F.abs(name) < float("inf"), F.col(name))).alias(name)
