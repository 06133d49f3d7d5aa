"""Entry points that run the flow reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.flow import days, hours, jobs, rankings, towns
from gridflow.session import run_folder
from gridflow.sources.tables import Tables


def cell_hourly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate irregular readings to one row per cell and hour."""
    return hours.cell_hourly_flow(Tables(spark, folder).readings)


def band_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average the counts and count distinct home countries per cell, date and day band."""
    return hours.band_averages(Tables(spark, folder).readings)


def daily_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's daily peak hour."""
    return hours.daily_peak_hour(Tables(spark, folder).readings)


def crowding_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of two or more consecutive crowded hours."""
    return hours.crowding_episodes(Tables(spark, folder).readings)


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate hourly levels across gaps of up to three hours."""
    return hours.fill_short_gaps(Tables(spark, folder).readings)


def cell_load_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact load percentiles per cell and day band."""
    return hours.cell_load_percentiles(Tables(spark, folder).readings)


def day_type_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's weekend and holiday uplift."""
    tables = Tables(spark, folder)
    return days.day_type_uplift(tables.readings, tables.holidays)


def temperature_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each cell's daily level on temperature."""
    tables = Tables(spark, folder)
    return days.temperature_sensitivity(tables.readings, tables.weather)


def rolling_week_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cell's rolling seven-day window with the preceding seven days."""
    return days.rolling_week_trend(Tables(spark, folder).readings)


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outlier days for each cell."""
    return days.unusual_days(Tables(spark, folder).readings)


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's change point: the date of its largest sustained level shift."""
    return days.level_shifts(Tables(spark, folder).readings)


def town_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily table of presence, weather and day type per town."""
    return jobs.store_town_daily_flow(
        spark, folder, run_folder(spark, "town-daily-flow")
    )


def flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up roaming counts from place and month to a grand total."""
    tables = Tables(spark, folder)
    return towns.flow_rollup(tables.readings, tables.grid)


def weekly_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each town's weekly profile by hour and day of week."""
    tables = Tables(spark, folder)
    return towns.weekly_hour_profile(tables.readings, tables.grid)


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare wet and dry days per town and day band."""
    tables = Tables(spark, folder)
    return towns.rain_effect(tables.readings, tables.grid, tables.weather)


def visitor_mix_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compare roaming, stay and entry ratios inside and outside the study area."""
    tables = Tables(spark, folder)
    return towns.visitor_mix_ratios(tables.readings, tables.grid, tables.study_cells)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each town's like-for-like month-over-month and year-over-year growth."""
    tables = Tables(spark, folder)
    return towns.monthly_growth(tables.readings, tables.grid)


def top_study_places(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's ten busiest attractions."""
    tables = Tables(spark, folder)
    return rankings.top_study_places(tables.readings, tables.study_cells, tables.grid)


def flow_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the monthly concentration of visitors across cells."""
    tables = Tables(spark, folder)
    return rankings.flow_concentration(tables.readings, tables.study_cells)
