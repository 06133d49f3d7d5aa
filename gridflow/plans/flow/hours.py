"""Per-cell flow metrics by hour and day band.

Readings are aggregated before any shuffle, so the window functions here process at most one row per cell and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.aggregates import null_if_negative
from gridflow.functions.bands import band_name, band_number
from gridflow.functions.countries import country_of, tokens
from gridflow.functions.times import hour_number, hour_of, start_of_hour
from gridflow.operators.filters import filter_active
from gridflow.operators.levels import (
    CROWDED_LEVEL,
    hourly_levels,
    aggregate_levels,
    reading_date,
)
from gridflow.operators.ordered import exact_percentiles
from gridflow.session import get_shuffle_partitions


def cell_hourly_flow(readings: DataFrame) -> DataFrame:
    """Compute the mean, max and latest roaming count, mean stay count and total entries per cell and clock hour."""
    return (
        filter_active(readings)
        .groupBy("grid_id", hour_number(F.col("clock_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("c2").alias("mean_c2"),
            F.max("c2").alias("max_c2"),
            F.max_by("c2", F.struct("clock_time", "record_id")).alias("last_c2"),
            F.avg(null_if_negative("c4")).alias("mean_c4"),
            F.sum(null_if_negative("c7")).alias("entries"),
        )
        .withColumn("hour_start", start_of_hour(F.col("hour_start")))
    )


def band_averages(readings: DataFrame) -> DataFrame:
    """Compute the mean counts and the number of distinct home countries per cell, date and day band."""
    keys = ["grid_id", "reading_date", "band"]
    banded = filter_active(readings).select(
        "*", reading_date(), band_number(F.col("clock_time")).alias("band")
    )
    means = banded.groupBy(*keys).agg(
        F.count("*").alias("readings"),
        *(
            F.avg(null_if_negative(name)).alias(f"mean_{name}")
            for name in ("c2", "c4", "c7")
        ),
    )
    country_counts = (
        banded.select(*keys, "d1")
        .distinct()
        # Repartition by the grouping keys before exploding, so the much larger set of token rows is never shuffled.
        .repartition(get_shuffle_partitions(readings.sparkSession), *keys)
        .select(*keys, F.explode(tokens(F.col("d1"))).alias("token"))
        .groupBy(*keys)
        .agg(
            F.count_distinct(F.nullif(country_of(F.col("token")), F.lit(""))).alias(
                "countries"
            )
        )
    )
    return (
        means.join(country_counts, keys, "left")
        .fillna({"countries": 0})
        .withColumn("band", band_name(F.col("band")))
    )


def daily_peak_hour(readings: DataFrame) -> DataFrame:
    """Return the peak hour and peak-to-mean level ratio per cell and date. Ties go to the earliest hour."""
    return (
        aggregate_levels(
            readings, reading_date(), hour_of(F.col("clock_time")).alias("hour")
        )
        .groupBy("grid_id", "reading_date")
        .agg(
            F.count("*").alias("hours"),
            F.min_by("hour", F.struct(-F.col("level"), "hour")).alias("peak_hour"),
            F.max("level").alias("peak_level"),
            (F.max("level") / F.avg("level")).alias("peak_ratio"),
        )
    )


def crowding_episodes(
    readings: DataFrame, crowded_level: float = CROWDED_LEVEL, min_hours: int = 2
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive crowded hours per cell, with the peak of each run."""
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive crowded hours.
    episode_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("grid_id").orderBy("hour")
    )
    return (
        hourly_levels(readings)
        .filter(F.col("level") >= crowded_level)
        .withColumn("episode", episode_id)
        .groupBy("grid_id", "episode")
        .agg(
            start_of_hour(F.min("hour")).alias("episode_start"),
            start_of_hour(F.max("hour") + 1).alias("episode_end"),
            F.count("*").alias("hours"),
            start_of_hour(F.min_by("hour", F.struct(-F.col("level"), "hour"))).alias(
                "peak_start"
            ),
            F.max("level").alias("peak_level"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("episode")
    )


def fill_short_gaps(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_hours` in each cell's hourly levels, flagging new rows `filled`."""
    cell_window = Window.partitionBy("grid_id").orderBy("hour")
    hours_to_next = F.col("next_hour") - F.col("hour")
    step = F.col("step")
    steps = F.sequence(
        F.lit(0),
        F.when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0),
    )
    interpolated = (
        F.col("level") + (F.col("next_level") - F.col("level")) * step / hours_to_next
    )
    return (
        hourly_levels(readings)
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(cell_window)
                for name in ("hour", "level")
            }
        )
        .withColumn("step", F.explode(steps))
        .select(
            "grid_id",
            start_of_hour(F.col("hour") + step).alias("hour_start"),
            F.when(step > 0, interpolated).otherwise(F.col("level")).alias("level"),
            (step > 0).alias("filled"),
        )
    )


def cell_load_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum roaming count per cell and day band."""
    percentile_names = {50: "p50", 90: "p90", 99: "p99", 100: "max_c2"}
    loads = filter_active(readings).select(
        "grid_id", band_number(F.col("clock_time")).alias("band"), "c2"
    )
    return (
        exact_percentiles(loads, ["grid_id", "band"], "c2", list(percentile_names))
        .groupBy(
            "grid_id",
            band_name(F.col("band")).alias("band"),
            F.col("size").alias("readings"),
        )
        .pivot("percent", list(percentile_names))
        .max("value")
        .withColumnsRenamed(
            {str(percent): name for percent, name in percentile_names.items()}
        )
    )
