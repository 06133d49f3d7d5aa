"""The exports, run on a folder of tables. Their files go to a new folder under `spark.checkpoint.dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators.columns import profile_columns
from gridflow.plans.exports import flows, jobs
from gridflow.session import run_folder
from gridflow.sources.tables import Tables

WINTER_MONTHS = ("November", "December", "January", "February")


def daytime_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Export summer readings from 09:00 UTC onwards, failing on malformed values."""
    input_paths = Tables(spark, folder).paths("readings", "grid_cells", "weather_days")
    return jobs.export_daytime_flow(
        spark, *input_paths, run_folder(spark, "daytime-flow")
    )


def all_hours_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Export every positive reading with location, weather, band rates and country counts, as gzipped CSV."""
    input_paths = Tables(spark, folder).paths("readings", "grid_cells", "weather_days")
    return jobs.export_all_hours_flow(
        spark, *input_paths, run_folder(spark, "all-hours-flow"), compression="gzip"
    )


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Export every positive reading with location and weather only, as gzipped CSV."""
    input_paths = Tables(spark, folder).paths("readings", "grid_cells", "weather_days")
    return jobs.export_enriched_readings(
        spark, *input_paths, run_folder(spark, "enriched-readings"), compression="gzip"
    )


def hourly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export one reading per monthly file, study cell and hour."""
    input_paths = Tables(spark, folder).paths(
        "readings", "study_cells", "grid_cells", "weather_days"
    )
    return jobs.export_hourly_snapshot(
        spark, *input_paths, run_folder(spark, "hourly-snapshot")
    )


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Export the calendar dimension for the study period, with weekend and public holiday flags."""
    return jobs.export_calendar(
        spark, *Tables(spark, folder).paths("holidays"), run_folder(spark, "calendar")
    )


def select_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the monthly winter files before export."""
    return flows.season_overview(
        Tables(spark, folder).raw_readings, WINTER_MONTHS, flows.FIRST_YEAR
    )


def profile_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and per-column non-null counts of the all-hours export."""
    tables = Tables(spark, folder)
    return profile_columns(
        flows.all_hours_flow(tables.readings, tables.grid, tables.weather)
    )


def carry_weather_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Join readings to daily weather, forward-filling gaps for up to three days."""
    tables = Tables(spark, folder)
    return flows.carry_weather_forward(tables.readings, tables.weather)
