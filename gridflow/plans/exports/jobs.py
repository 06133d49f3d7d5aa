"""Run the exports from input paths to an output folder. Each job returns the rows that it wrote.

An input is read as Parquet if its path ends in `.parquet`, and as Latin-1 CSV otherwise.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridflow.operators.joins import fits_broadcast
from gridflow.plans.exports import calendar, flows
from gridflow.session import materialize, materialize_as_table
from gridflow.sources.csv_files import tag_source_file
from gridflow.sources.inputs import (
    CsvOptions,
    build_holiday_table,
    is_table,
    open_dimension,
    open_readings,
    open_season,
)
from gridflow.sources.listing import list_files
from gridflow.sources.sinks import write_csv, write_csv_per_source
from gridflow.sources.tables import parse_raw_readings

log = logging.getLogger(__name__)


def export_daytime_flow(
    spark: SparkSession,
    readings: str,
    grid: str,
    weather: str,
    output: str,
    months: Sequence[str] = flows.SUMMER_MONTHS,
    start_year: int = flows.FIRST_YEAR,
    style: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Export a season's daytime readings from a table or a folder of monthly files, using strict parsing.

    The readings are read and parsed once and materialized in the shared folder, with profile metrics collected in the
    same pass. Malformed input therefore fails the job before the previous export is overwritten.
    """
    raw_readings = open_season(spark, readings, months, start_year, style)
    daytime_readings = flows.daytime_flow(
        raw_readings, *_open_dimensions(spark, grid, weather, style), months, start_year
    )
    observation = Observation()
    non_null_counts = (F.count(name).alias(name) for name in daytime_readings.columns)
    export = materialize_as_table(
        daytime_readings.observe(
            observation, F.count("*").alias("rows"), *non_null_counts
        )
    )
    metrics = observation.get
    log.info("The export has %d rows.", metrics["rows"])
    for name, type_name in export.dtypes:
        log.info("%s (%s): %d non-null", name, type_name, metrics[name])
    write_csv(export, output)
    return export


def export_all_hours_flow(
    spark: SparkSession,
    readings: str,
    grid: str,
    weather: str,
    output: str,
    style: CsvOptions = CsvOptions(),
    compression: str = "none",
) -> DataFrame:
    """Export all positive readings with band rates and country counts, using lenient parsing."""
    typed_readings = parse_raw_readings(open_readings(spark, readings, style))
    export = _materialize_if_shuffled(
        flows.all_hours_flow,
        typed_readings,
        *_open_dimensions(spark, grid, weather, style),
    )
    write_csv(export, output, compression)
    return export


def export_enriched_readings(
    spark: SparkSession,
    readings: str,
    grid: str,
    weather: str,
    output: str,
    style: CsvOptions = CsvOptions(),
    compression: str = "none",
) -> DataFrame:
    """Export all positive readings without derived columns, using lenient parsing."""
    typed_readings = parse_raw_readings(open_readings(spark, readings, style))
    export = _materialize_if_shuffled(
        flows.enriched_readings,
        typed_readings,
        *_open_dimensions(spark, grid, weather, style),
    )
    write_csv(export, output, compression)
    return export


def _materialize_if_shuffled(
    build_export: Callable[..., DataFrame], readings: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Build the export and materialize it if any dimension is too large to broadcast.

    The export is both written and returned, so this avoids shuffling the readings twice.
    """
    export = build_export(readings, *dimensions)
    return (
        export if all(map(fits_broadcast, dimensions)) else materialize_as_table(export)
    )


def export_hourly_snapshot(
    spark: SparkSession,
    readings: str,
    cells: str | Iterable[int],
    grid: str,
    weather: str,
    output: str,
    style: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Export the first reading per study cell and hour, as one CSV output per source file.

    `cells` is a list of cell IDs or the path to a table of them. Existing outputs for files not matched by `readings`
    are preserved. Raises `ValueError` if two files map to the same output name.
    """
    if is_table(readings):
        raw_readings = open_readings(spark, readings)
        sources = tag_source_file(raw_readings.select("source_file").distinct())
    else:
        sources = _require_unique_sources(list_files(spark, readings))
        raw_readings = open_readings(spark, sources, style)
    allowed_cells = (
        open_dimension(spark, "study_cells", cells) if isinstance(cells, str) else cells
    )
    snapshot = flows.hourly_snapshot(
        parse_raw_readings(raw_readings),
        allowed_cells,
        *_open_dimensions(spark, grid, weather, style),
    )
    snapshot = materialize(snapshot)
    write_csv_per_source(snapshot, output, all_sources=sources)
    return snapshot


def _require_unique_sources(files: DataFrame) -> DataFrame:
    sources = tag_source_file(files, "file_name")
    path_bounds = sources.groupBy("source").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if collision := path_bounds.filter(F.col("one") != F.col("other")).first():
        raise ValueError(
            f"{collision.one} and {collision.other} would both be exported as {collision.source}"
        )
    return sources


def export_calendar(
    spark: SparkSession,
    holidays: str | Mapping[int | str, Iterable[dt.date | str]],
    output: str,
    start: dt.date = calendar.STUDY_START,
    end: dt.date = calendar.STUDY_END,
) -> DataFrame:
    """Export the calendar dimension with weekend and holiday flags.

    `holidays` is the path to a table of holiday lists, or a mapping from year to holiday dates.
    """
    holiday_table = (
        open_dimension(spark, "holidays", holidays)
        if isinstance(holidays, str)
        else build_holiday_table(spark, holidays)
    )
    calendar_dim = calendar.build_calendar_dimension(holiday_table, start, end)
    write_csv(calendar_dim, output)
    return calendar_dim


def _open_dimensions(
    spark: SparkSession, grid: str, weather: str, style: CsvOptions
) -> tuple[DataFrame, DataFrame]:
    weather_dim = open_dimension(spark, "weather_days", weather, style.weather_pattern)
    return open_dimension(spark, "grid_cells", grid), weather_dim
