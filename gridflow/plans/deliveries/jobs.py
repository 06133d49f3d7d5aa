"""Run the delivery jobs on an input path: a folder, a glob pattern, or a `.parquet` table with one row per file."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.plans.deliveries import audit, json_records, records
from gridflow.plans.deliveries.snapshots import FileSnapshots
from gridflow.plans.exports.flows import enriched_readings
from gridflow.session import materialize
from gridflow.sources.csv_files import UTF_8, scan_headers
from gridflow.sources.deliveries import (
    SPLIT_THRESHOLD_BYTES,
    is_csv_name,
    list_deliveries,
    with_header,
)
from gridflow.sources.inputs import (
    REQUIRED_COLUMNS,
    is_table,
    open_deliveries,
    open_dimension,
)
from gridflow.sources.sinks import (
    format_as_strings,
    write_csv,
    write_json,
    write_lines_per_source,
    write_table,
)

log = logging.getLogger(__name__)


def audit_files(
    spark: SparkSession, files: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> tuple[DataFrame, bool]:
    """Validate every file's header and return the audit report and whether all files passed.

    For files in storage, only the first record is read. For a table, only rows with a `*.csv` file name are checked.
    """
    if is_table(files):
        headers = with_header(open_deliveries(spark, files).filter(is_csv_name()))
    else:
        headers = scan_headers(spark, files)
    report = materialize(audit.audit_headers(headers, required))
    passed = audit.all_passed(report)
    log.info(
        "All files have the required header."
        if passed
        else "Some files did not pass the header audit."
    )
    return report, passed


def load_deliveries(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load valid deliveries into a typed table at `<output>/records` and list rejected ones in `<output>/refused`."""
    deliveries = open_deliveries(spark, files)
    write_csv(audit.rejected_files(deliveries), f"{output}/refused")
    return write_table(records.scan_reading_files(deliveries), f"{output}/records")


def export_deliveries(
    spark: SparkSession,
    files: str,
    grid: str,
    weather: str,
    output: str,
    weather_pattern: str | None = None,
) -> DataFrame:
    """Export the latest valid delivery for each file name, enriched with location and weather data.

    Writes to `<output>/csv` and `<output>/json`. Rejected deliveries are listed in `<output>/refused`.
    """
    deliveries = open_deliveries(spark, files)
    write_csv(audit.rejected_files(deliveries), f"{output}/refused")
    enriched = enriched_readings(
        records.read_accepted_readings(
            deliveries, records.get_latest_deliveries(deliveries)
        ),
        open_dimension(spark, "grid_cells", grid),
        open_dimension(spark, "weather_days", weather, weather_pattern),
        keep=["file_id", "record_no"],
    )
    enriched = materialize(enriched)
    write_csv(enriched, f"{output}/csv")
    write_json(format_as_strings(enriched), f"{output}/json")
    return enriched


def update_file_snapshots(
    spark: SparkSession,
    files: str,
    cells: str | Iterable[int],
    output: str,
    waves: int = 1,
) -> DataFrame:
    """Incrementally update the per-file hourly snapshots in `output` with deliveries added since the last run."""
    snapshots = FileSnapshots(spark, output)
    allowed_cells = (
        open_dimension(spark, "study_cells", cells) if isinstance(cells, str) else cells
    )
    snapshots.update(open_deliveries(spark, files), allowed_cells, waves)
    return snapshots.rows()


def convert_csv_to_json(
    spark: SparkSession,
    files: str,
    output: str,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Convert UTF-8 CSV files to JSON Lines under `<output>/json/file=<name>@<id>`.

    Reading a file's part files in name order preserves record order. Files that failed to convert or produced
    ambiguous output are listed in `<output>/problems`. Returns the JSON objects that were written.
    """
    deliveries = (
        open_deliveries(spark, files)
        if is_table(files)
        else list_deliveries(spark, files, UTF_8, split_above)
    )
    objects, problems = json_records.convert(deliveries)
    write_csv(problems, f"{output}/problems")
    with_partition_key = objects.withColumn(
        "file", F.concat_ws("@", "file_name", "file_id")
    )
    write_lines_per_source(
        with_partition_key, f"{output}/json", "file", "record_no", "json"
    )
    return objects
