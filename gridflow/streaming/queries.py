"""Run the streaming jobs as backfills over a directory of input tables. Each returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.session import run_folder
from gridflow.streaming.jobs import run_stream


def _run_backfill(spark: SparkSession, folder: str, job_name: str) -> DataFrame:
    return run_stream(
        spark, job_name, folder, run_folder(spark, f"live-{job_name}"), grain="month"
    )


def stream_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load incoming deliveries, and return the ledger."""
    return _run_backfill(spark, folder, "file-intake")


def stream_enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming readings to the enriched export."""
    return _run_backfill(spark, folder, "enriched-readings")


def stream_hourly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the first reading per study cell and hour."""
    return _run_backfill(spark, folder, "hourly-snapshot")


def stream_town_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-town metrics over three-hour sliding windows."""
    return _run_backfill(spark, folder, "town-windows")


def stream_cell_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each cell's latest reading and all-time peak."""
    return _run_backfill(spark, folder, "cell-status")


def stream_crowding_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each cell's crowding incidents, merging them when a late record closes the gap."""
    return _run_backfill(spark, folder, "crowding-incidents")


def stream_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain alerts for hours in which a cell's level at least doubled."""
    return _run_backfill(spark, folder, "surge-alerts")
