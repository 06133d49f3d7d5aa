"""Entry points that run the data quality reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.quality import dimensions, fields, reporting
from gridflow.sources.tables import Tables


def strict_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Show which monthly files the strict export would fail on, and where."""
    return fields.strict_parse_report(Tables(spark, folder).raw_readings)


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's row count through each step of the hourly snapshot."""
    tables = Tables(spark, folder)
    return fields.export_reconciliation(
        tables.readings, tables.study_cells, tables.grid, tables.weather
    )


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cell and date join keys that are unmatched or cause fan-out in the exports."""
    tables = Tables(spark, folder)
    return fields.join_key_audit(tables.readings, tables.grid, tables.weather)


def dimension_issues(spark: SparkSession, folder: str) -> DataFrame:
    """List data quality issues in the grid, study cell, weather and holiday tables."""
    tables = Tables(spark, folder)
    return dimensions.dimension_issues(
        tables.grid, tables.study_cells, tables.weather, tables.holidays
    )


def time_convention_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings whose date, band or daytime flag differs between UTC and clock time."""
    return fields.time_convention_shift(Tables(spark, folder).readings)


def snapshot_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hour's first reading with the level for the whole hour."""
    return fields.snapshot_bias(Tables(spark, folder).readings)


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate readings for a cell and timestamp, and report whether their values conflict."""
    return reporting.conflicting_readings(Tables(spark, folder).readings)


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late records arrive."""
    return reporting.late_record_report(Tables(spark, folder).readings)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List each cell's reporting gaps of more than three days."""
    return reporting.reporting_gaps(Tables(spark, folder).readings)


def cell_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each month's hours in which each known cell reported."""
    tables = Tables(spark, folder)
    return reporting.cell_month_coverage(
        tables.readings, tables.grid, tables.study_cells
    )


def stuck_counter_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find counters that are stuck at one value."""
    return reporting.stuck_counter_runs(Tables(spark, folder).readings)
