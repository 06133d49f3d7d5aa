"""The delivery jobs, run on a folder of tables. Their files go to a new folder under `spark.checkpoint.dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.deliveries import audit, jobs, json_records, records
from gridflow.session import run_folder
from gridflow.sources.tables import Tables
from gridflow.sources.deliveries import is_csv_name, with_header


def audit_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the header of every delivered `.csv` file and return the audit report."""
    report, _ = jobs.audit_files(spark, *Tables(spark, folder).paths("reading_files"))
    return report


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the deliveries that are missing required columns."""
    return audit.missing_columns(_read_csv_headers(spark, folder))


def column_order_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """List the deliveries that have all required columns, but in a different order or with extra columns."""
    return audit.column_order_mismatch(_read_csv_headers(spark, folder))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the deliveries that have no header."""
    return audit.unreadable_files(_read_csv_headers(spark, folder))


def _read_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    return with_header(Tables(spark, folder).reading_files.filter(is_csv_name()))


def scan_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all accepted deliveries into one typed table."""
    input_paths = Tables(spark, folder).paths("reading_files")
    return jobs.load_deliveries(
        spark, *input_paths, run_folder(spark, "delivered-records")
    )


def union_drifted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union the deliveries by column name as strings, including unexpected columns."""
    return records.union_drifted_files(Tables(spark, folder).reading_files)


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each delivery."""
    return records.infer_file_schemas(Tables(spark, folder).reading_files)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each redelivered file with its previous version."""
    return records.redelivery_changes(Tables(spark, folder).reading_files)


def audited_flow_export(spark: SparkSession, folder: str) -> DataFrame:
    """Audit, read, enrich and publish the latest deliveries as CSV and JSON."""
    input_paths = Tables(spark, folder).paths(
        "reading_files", "grid_cells", "weather_days"
    )
    return jobs.export_deliveries(
        spark, *input_paths, run_folder(spark, "audited-export")
    )


def resumable_file_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write an hourly snapshot for the latest delivery of each file name."""
    input_paths = Tables(spark, folder).paths("reading_files", "study_cells")
    return jobs.update_file_snapshots(
        spark, *input_paths, run_folder(spark, "file-snapshots")
    )


def convert_csv_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the field notes to JSON and return the parsed objects."""
    input_paths = Tables(spark, folder).paths("note_files")
    return json_records.parse_json_objects(
        jobs.convert_csv_to_json(spark, *input_paths, run_folder(spark, "notes-json"))
    )
