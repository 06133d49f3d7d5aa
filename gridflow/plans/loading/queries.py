"""The loads, run on a folder of tables. Their output goes to a new folder under `spark.checkpoint.dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.plans.loading import jobs
from gridflow.plans.loading.current import open_current_table, merge_readings
from gridflow.session import run_folder
from gridflow.sources.tables import Tables


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid readings to a typed table and return the quarantined records with their rejection reasons."""
    quarantine = jobs.validate_readings(
        spark, folder, run_folder(spark, "validated-readings")
    )
    return quarantine.select("record_id", "source_file", "reasons")


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current readings table from the earlier files, then upsert the latest file into it."""
    readings = Tables(spark, folder).readings
    (latest_file,) = readings.agg(F.max_by("source_file", "record_id")).first()
    table = open_current_table(spark, run_folder(spark, "current-readings"))
    merge_readings(table, readings.filter(F.col("source_file") != latest_file))
    merge_readings(table, readings.filter(F.col("source_file") == latest_file))
    return table.read()


def clean_study_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly study cell metrics, enriched with place, weather and calendar data.

    Superseded, invalid and stuck-counter records are excluded from the means.
    """
    input_paths = Tables(spark, folder).paths(
        "readings", "study_cells", "grid_cells", "weather_days", "holidays"
    )
    return jobs.clean_study_table(spark, *input_paths, run_folder(spark, "study-table"))
