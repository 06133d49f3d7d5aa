"""Compute each cell's *level*: the mean roaming count of its active readings in a period.

Levels use partial (map-side) aggregation, so each scan task emits one row per period even for the busiest cell. After
aggregation, rows per cell are bounded by the number of periods, so a window partitioned by cell is safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.times import date_of, hour_number, month_of
from gridflow.operators.filters import filter_active

# Minimum level at which a cell is considered crowded.
CROWDED_LEVEL = 100.0


def aggregate_levels(readings: DataFrame, *periods: Column) -> DataFrame:
    """Return `level` grouped by `grid_id` and `periods`, or each cell's all-time level if no periods are given."""
    return (
        filter_active(readings)
        .groupBy("grid_id", *periods)
        .agg(F.avg("c2").alias("level"))
    )


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Return hourly levels as `grid_id, hour, level`, where `hour` is an `hour_number`."""
    return aggregate_levels(readings, hour_number(F.col("clock_time")).alias("hour"))


def daily_levels(readings: DataFrame) -> DataFrame:
    """Return daily levels as `grid_id, reading_date, level`."""
    return aggregate_levels(readings, reading_date())


def monthly_levels(readings: DataFrame) -> DataFrame:
    """Return monthly levels as `grid_id, month, level`."""
    return aggregate_levels(readings, reading_month())


def reading_date() -> Column:
    """Return the `reading_date` grouping column for typed readings."""
    return date_of(F.col("clock_time")).alias("reading_date")


def reading_month() -> Column:
    """Return the `month` grouping column for typed readings."""
    return month_of(F.col("clock_time")).alias("month")
