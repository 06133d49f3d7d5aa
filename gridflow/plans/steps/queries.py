"""Entry points that run each export step in isolation on a folder of tables.

Use these to debug an export by inspecting the row-level effect of a single conversion, filter, join or sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions import bands, countries, times, values
from gridflow.operators import columns, dedupe, filters, joins
from gridflow.operators.levels import reading_date
from gridflow.plans.deliveries.records import parse_readings
from gridflow.plans.exports.calendar import STUDY_END, STUDY_START
from gridflow.plans.exports.flows import EXPORT_COLUMN_NAMES
from gridflow.session import run_folder
from gridflow.sources import csv_files, deliveries, inputs, sinks
from gridflow.sources.tables import Tables

MEASUREMENT_COLUMNS = ("grid_id", "clock_time", "c2", "c4", "c7", "d1")


def _derive_from_raw(spark: SparkSession, folder: str, **derived: Column) -> DataFrame:
    return (
        Tables(spark, folder)
        .raw_readings.withColumns(derived)
        .select("record_id", *derived)
    )


def _derive_from_typed(
    spark: SparkSession, folder: str, **derived: Column
) -> DataFrame:
    return (
        Tables(spark, folder)
        .readings.withColumns(derived)
        .select("record_id", *derived)
    )


def _select_measurements(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return columns.select_columns(
        Tables(spark, folder).readings, ["record_id", *extra, *MEASUREMENT_COLUMNS]
    )


def parse_timestamp_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parse each timestamp as a UTC instant, flagging malformed values instead of failing."""
    text = F.col("datetime")
    rejected = values.is_malformed(text, values.parse_timestamp_or_null(text))
    return _derive_from_raw(
        spark,
        folder,
        utc_time=F.when(~rejected, values.parse_timestamp_utc(text)),
        rejected=rejected,
    )


def parse_timestamp_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each timestamp as wall-clock time, or null if invalid."""
    return _derive_from_raw(
        spark, folder, clock_time=values.parse_timestamp_or_null(F.col("datetime"))
    )


def to_number_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three exported counts as numbers, or null if invalid."""
    return _derive_from_raw(
        spark,
        folder,
        **{name: values.to_number_or_null(F.col(name)) for name in ("c2", "c4", "c7")},
    )


def to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly cast each roaming count to double, flagging malformed values instead of failing."""
    text = F.col("c2")
    rejected = values.is_malformed(text, values.to_number_or_null(text))
    return _derive_from_raw(
        spark, folder, c2=F.when(~rejected, values.to_double(text)), rejected=rejected
    )


def align_key(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cell ids to integer grid join keys for every delivery with a `Grid_ID` column."""
    files = deliveries.with_header(Tables(spark, folder).reading_files).filter(
        F.array_contains("header", "Grid_ID")
    )
    join_key = values.align_key(deliveries.field("Grid_ID"))
    return deliveries.parse_file_records(files).select(
        "file_id", "record_no", join_key.alias("grid_id")
    )


def default_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing-value placeholders with an empty country list."""
    return _derive_from_raw(spark, folder, d1=values.default_if_missing(F.col("d1")))


def date_of(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each reading's date, used as the weather join key."""
    return _derive_from_typed(
        spark, folder, reading_date=times.date_of(F.col("clock_time"))
    )


def hour_of(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each reading's hour of day."""
    return _derive_from_typed(
        spark, folder, hour_of_day=times.hour_of(F.col("clock_time"))
    )


def floor_to_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each reading's wall-clock time to the hour."""
    return _derive_from_typed(
        spark, folder, hour_start=times.floor_to_hour(F.col("clock_time"))
    )


def band_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day band divisor that the exports apply to each reading."""
    return _derive_from_typed(
        spark, folder, band_hours=bands.band_divisor(F.col("clock_time"))
    )


def band_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each roaming count to an hourly rate for its day band."""
    return _derive_from_typed(
        spark, folder, rate=bands.band_rate(F.col("c2"), F.col("clock_time"))
    )


def count_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct tokens in each country list, without normalizing them."""
    return _derive_from_raw(
        spark, folder, unique_countries=countries.count_distinct_tokens(F.col("d1"))
    )


def country_band_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each country list's distinct token count to an hourly rate for its day band."""
    return _derive_from_typed(
        spark,
        folder,
        average_countries=bands.country_band_rate(F.col("d1"), F.col("clock_time")),
    )


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each reading's date and year to match the holiday lists."""
    date = times.date_of(F.col("clock_time"))
    return _derive_from_typed(
        spark,
        folder,
        date_text=times.format_date(date),
        year_text=times.format_date(date, "yyyy"),
    )


def is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings taken on a weekend."""
    return _derive_from_typed(
        spark, folder, is_weekend=times.is_weekend(times.date_of(F.col("clock_time")))
    )


def is_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings taken on a public holiday."""
    tables = Tables(spark, folder)
    return joins.flag_holidays(
        tables.readings.select("record_id", reading_date()), tables.holidays
    )


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the exported columns from the typed readings."""
    return _select_measurements(spark, folder)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the columns of the typed readings to their export names."""
    return columns.rename_columns(
        _select_measurements(spark, folder), EXPORT_COLUMN_NAMES
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add a band rate column for each count in the typed readings."""
    return columns.derive_columns(
        _select_measurements(spark, folder).drop("d1"),
        ["c2", "c4", "c7"],
        lambda count: bands.band_rate(count, F.col("clock_time")),
        prefix="average_",
    )


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw readings after validating that their files contain the columns required by the exports."""
    raw_readings = spark.read.parquet(*Tables(spark, folder).paths("readings"))
    return columns.require_columns(
        raw_readings, [name.lower() for name in inputs.REQUIRED_COLUMNS]
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the successfully parsed values in each column."""
    return columns.profile_columns(_select_measurements(spark, folder))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the monthly and delivery readings by column name, filling missing columns with null."""
    records = deliveries.parse_file_records(
        deliveries.with_header(Tables(spark, folder).reading_files)
    )
    delivery_readings = parse_readings(records).select(
        "file_id", "record_no", *MEASUREMENT_COLUMNS
    )
    return columns.union_by_name(
        [_select_measurements(spark, folder), delivery_readings]
    )


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings with a positive roaming count."""
    readings = filters.compute_once(Tables(spark, folder).readings, "c2")
    return filters.filter_positive(readings, "c2").select("record_id", "c2")


def filter_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings with a wall-clock time between 09:00 and midnight."""
    readings = filters.compute_once(Tables(spark, folder).readings, "clock_time")
    return filters.filter_hours(readings, "clock_time").select(
        "record_id", "clock_time"
    )


def filter_allow_list(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings from the study cells."""
    tables = Tables(spark, folder)
    return filters.filter_allow_list(
        tables.readings, "grid_id", tables.study_cells
    ).select("record_id", "grid_id")


def first_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings, keeping the first record per file, cell and hour."""
    readings = Tables(spark, folder).readings.select(
        "record_id", "source_file", "grid_id", "clock_time"
    )
    return dedupe.first_per_hour(
        readings, ["source_file", "grid_id"], "clock_time", "record_id"
    )


def join_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to all grid rows for its cell, adding name, town and geometry."""
    tables = Tables(spark, folder)
    return joins.join_grid(tables.readings.select("record_id", "grid_id"), tables.grid)


def join_grid_using(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to all grid rows for its cell, adding name and town but not geometry."""
    tables = Tables(spark, folder)
    grid = columns.rename_columns(tables.grid, {"grelha_id": "grid_id"})
    return joins.join_grid_using(
        tables.readings.select("record_id", "grid_id"),
        grid,
        "grid_id",
        ["nome", "freguesia"],
    )


def join_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to all weather rows for its date."""
    tables = Tables(spark, folder)
    return joins.join_daily_weather(
        tables.readings.select("record_id", "clock_time"), tables.weather
    )


def tag_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each reading with the output name for its source file."""
    return csv_files.tag_source_file(Tables(spark, folder).raw_readings).select(
        "record_id", "source"
    )


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings for every date in the study period, filling with zero to expose gaps."""
    counts = (
        Tables(spark, folder)
        .readings.groupBy(reading_date())
        .count()
        .toDF("date", "readings")
    )
    return (
        inputs.date_spine(spark, STUDY_START, STUDY_END)
        .join(counts, "date", "left")
        .fillna({"readings": 0})
    )


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed readings as CSV and read them back."""
    readings = _select_measurements(spark, folder)
    output_path = run_folder(spark, "readings-csv")
    sinks.write_csv(readings, output_path)
    return sinks.read_csv_export(spark, output_path, readings.schema)


def write_csv_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed readings as one gzipped CSV output per monthly file and read them back."""
    readings = csv_files.tag_source_file(
        _select_measurements(spark, folder, "source_file")
    ).drop("source_file")
    output_path = run_folder(spark, "readings-per-source")
    sinks.write_csv_per_source(readings, output_path, compression="gzip")
    return sinks.read_csv_export(spark, output_path, readings.schema)


def write_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw readings as gzipped JSON and read them back."""
    raw_readings = Tables(spark, folder).raw_readings
    output_path = run_folder(spark, "readings-json")
    sinks.write_json(raw_readings, output_path, compression="gzip")
    return spark.read.json(output_path, schema=raw_readings.schema)
