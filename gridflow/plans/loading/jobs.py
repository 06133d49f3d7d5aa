"""Ingest CSV files into a folder of tables and derive the validated, current and cleaned readings."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.operators.dedupe import first_per_group
from gridflow.operators.joins import lookup
from gridflow.plans.loading.current import open_current_table, merge_readings
from gridflow.plans.loading.dimension_files import (
    GRID_COLUMNS,
    WEATHER_COLUMNS,
    load_dimensions,
)
from gridflow.plans.loading.study_table import store_study_table
from gridflow.plans.loading.validation import load_validated
from gridflow.session import materialize_as_table, scratch_scope
from gridflow.sources.csv_files import scan_csv_glob
from gridflow.sources.deliveries import WHOLE_FILE_LIMIT, with_arrival_id, with_contents
from gridflow.sources.inputs import CsvOptions, is_table, open_dimension, open_readings
from gridflow.sources.listing import list_files, with_digest
from gridflow.sources.numbering import number_records
from gridflow.sources.sinks import read_table_or_empty, write_table
from gridflow.sources.tables import SCHEMAS, Tables

log = logging.getLogger(__name__)


@scratch_scope()
def import_table(
    spark: SparkSession,
    name: str,
    files: str,
    tables: str,
    style: CsvOptions = CsvOptions(),
) -> None:
    """Load CSV files into table `name` in the `tables` folder, which all reports and streams read from.

    Readings are appended oldest file first, with ids continuing from the highest existing id. Files already imported
    with the same name and contents are skipped. Any other table is overwritten.
    """
    target = f"{tables}/{name}.parquet"
    if name == "readings":
        _append_readings(list_files(spark, files), target, style)
    elif name in ("reading_files", "note_files"):
        listing = with_arrival_id(list_files(spark, files, suffix=""))
        within_limit = F.col("size") <= WHOLE_FILE_LIMIT
        for (path,) in listing.filter(~within_limit).select("path").toLocalIterator():
            log.warning(
                "%s is too large for a row of a table and is left out. Run the jobs on the file itself.",
                path,
            )
        write_table(
            with_contents(listing.filter(within_limit)).select(
                "file_id", "file_name", "file_bytes"
            ),
            target,
        )
    else:
        write_table(open_dimension(spark, name, files, style.weather_pattern), target)


def _append_readings(listing: DataFrame, target: str, style: CsvOptions) -> None:
    """Append readings from new files. Each row stores its file's `digest`, so import state cannot drift from data."""
    spark = listing.sparkSession
    file_keys = ["file_name", "digest"]
    existing = read_table_or_empty(
        spark,
        target,
        StructType.fromDDL("record_id long, source_file string, digest string"),
    )
    imported = existing.select("source_file", "digest").distinct().toDF(*file_keys)
    pending = with_digest(with_arrival_id(listing)).join(
        imported, file_keys, "left_anti"
    )
    new_files = materialize_as_table(first_per_group(pending, file_keys, "file_id"))
    if new_files.isEmpty():
        return
    (max_id,) = existing.agg(F.zeroifnull(F.max("record_id"))).first()
    raw = open_readings(spark, new_files, style).withColumn(
        "file", F.col("record_id.path")
    )
    numbered = number_records(
        raw, "record_id", max_id + 1, through=new_files.select("path", "file_id")
    )
    digests = new_files.select(F.col("path").alias("file"), "digest")
    lookup(numbered, digests, "file").drop("file").write.mode("append").parquet(target)


@scratch_scope()
def import_dimension_files(
    spark: SparkSession, grid: str, weather: str, date_spelling: str, output: str
) -> DataFrame:
    """Load the grid and weather from CSV files, rejecting rows with a missing or unparseable id or date.

    Writes `grid_cells.parquet` and `weather_days.parquet` to `output` for use by the exports, and invalid rows under
    `rejected`. A rerun overwrites them.
    """
    raw_grid = scan_csv_glob(spark, grid, GRID_COLUMNS, GRID_COLUMNS)
    raw_weather = scan_csv_glob(spark, weather, WEATHER_COLUMNS, WEATHER_COLUMNS)
    records = load_dimensions(raw_grid, raw_weather, date_spelling, output)
    for dimension, status, count in sorted(
        records.groupBy("dimension", "status").count().collect()
    ):
        log.log(
            logging.INFO if status == "loaded" else logging.WARNING,
            "%s rows, %s: %d",
            dimension,
            status,
            count,
        )
    return records


@scratch_scope()
def clean_study_table(
    spark: SparkSession,
    readings: str,
    cells: str | Iterable[int],
    grid: str,
    weather: str,
    holidays: str,
    output: str,
    style: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Write the cleaned hourly study table and the records excluded from it.

    `cells` is a list of cell ids or the path to a table of them. For CSV input, records in newer files supersede
    matching records in older ones.
    """
    if isinstance(cells, str):
        study_cells = open_dimension(spark, "study_cells", cells)
    else:
        study_cells = spark.createDataFrame(
            [(cell,) for cell in cells], SCHEMAS["study_cells"]
        )
    return store_study_table(
        _with_arrival_ordered_ids(spark, readings, style),
        materialize_as_table(study_cells.distinct()),
        open_dimension(spark, "grid_cells", grid),
        open_dimension(spark, "weather_days", weather, style.weather_pattern),
        open_dimension(spark, "holidays", holidays),
        output,
    )


def _with_arrival_ordered_ids(
    spark: SparkSession, readings: str, style: CsvOptions
) -> DataFrame:
    """Return raw readings with `record_id` increasing in arrival order, both within and across files."""
    if is_table(readings):
        return open_readings(spark, readings)
    files = materialize_as_table(with_arrival_id(list_files(spark, readings)))
    return number_records(
        open_readings(spark, files, style),
        "record_id",
        1,
        through=files.select("path", "file_id"),
    )


def validate_readings(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Split the raw readings into a typed table and a quarantine table, and return the quarantined records."""
    return load_validated(Tables(spark, tables).raw_readings, output)


def upsert_readings(
    spark: SparkSession,
    tables: str,
    output: str,
    source_files: Sequence[str] | None = None,
    grain: str = "month",
) -> DataFrame:
    """Upsert the given monthly files (all by default) into the current readings table in `output`."""
    readings = Tables(spark, tables).readings
    if source_files is not None:
        readings = readings.filter(F.col("source_file").isin(list(source_files)))
    table = open_current_table(spark, output, grain)
    merge_readings(table, readings)
    return table.read()
