"""Read job inputs by path: Parquet tables if the path ends in `.parquet`, otherwise Latin-1 CSV files."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.functions.values import (
    align_key,
    is_malformed,
    parse_timestamp_or_null,
    normalize_timestamp_text,
    to_number_or_null,
)
from gridflow.sources.csv_files import scan_csv_glob, scan_months
from gridflow.sources.deliveries import list_deliveries
from gridflow.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# The columns required in every readings file, in the agreed order.
REQUIRED_COLUMNS = ("Grid_ID", "Datetime", "C2", "C4", "C7", "D1")
READING_COLUMNS = ("Grid_ID", "Datetime", "C1", "C2", "C4", "C7", "D1")


def is_table(path: str) -> bool:
    """Return whether `path` refers to a Parquet table rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def open_dimension(
    spark: SparkSession, table_name: str, path: str, time_pattern: str | None = None
) -> DataFrame:
    """Read a dimension table (grid, study cells, weather or holidays). CSV files must have all of its columns.

    Malformed CSV values, such as the ID `683.0` or a date matching neither ISO format nor `time_pattern`, become null.
    These rows would silently fail to join, so a warning is logged for each affected column.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    if is_table(path):
        return spark.read.schema(schema).parquet(path)
    parsers = {
        "bigint": align_key,
        "double": to_number_or_null,
        "timestamp_ntz": lambda col: parse_timestamp_or_null(col, time_pattern),
        "string": lambda col: col,
    }
    raw_df = scan_csv_glob(spark, path, schema.names, schema.names)
    parsed = {
        field.name: parsers[field.dataType.simpleString()](F.col(field.name))
        for field in schema
    }
    malformed_values = (
        F.when(is_malformed(F.col(column), value), F.col(column))
        for column, value in parsed.items()
    )
    malformed_stats = raw_df.agg(
        *(F.struct(F.count(col), F.min(col)) for col in malformed_values)
    ).first()
    for column, (count, example) in zip(parsed, malformed_stats):
        if count:
            log.warning(
                "%s: %s cannot be read in %d of the rows, such as %r.",
                path,
                column,
                count,
                example,
            )
    return raw_df.withColumns(parsed).select(*parsed)


@dataclass(frozen=True)
class CsvOptions:
    """Options for parsing CSV inputs.

    `multiline` specifies whether quoted fields contain line breaks; if `None`, an extra pass detects them.
    `time_pattern` is a Spark datetime pattern for non-ISO timestamps, and `weather_pattern` is the equivalent for
    weather dates.
    """

    multiline: bool | None = None
    time_pattern: str | None = None
    weather_pattern: str | None = None


def open_readings(
    spark: SparkSession, pattern: str | DataFrame, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Load raw readings from a path or file listing. Every CSV file must have the `REQUIRED_COLUMNS`, in any order."""
    if isinstance(pattern, str) and is_table(pattern):
        return spark.read.schema(SCHEMAS["readings"]).parquet(pattern)
    raw_df = scan_csv_glob(
        spark, pattern, READING_COLUMNS, REQUIRED_COLUMNS, multiline=options.multiline
    )
    return _to_readings_schema(raw_df, options.time_pattern)


def open_season(
    spark: SparkSession,
    path: str,
    months: Sequence[str],
    start_year: int,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Load raw readings from a table, or from a folder of the season's monthly files, which require only `Datetime`."""
    if is_table(path):
        return open_readings(spark, path)
    raw_df = scan_months(
        spark,
        path,
        months,
        start_year,
        READING_COLUMNS,
        ["Datetime"],
        options.multiline,
    )
    return _to_readings_schema(raw_df, options.time_pattern)


def _to_readings_schema(raw_df: DataFrame, time_pattern: str | None) -> DataFrame:
    """Convert to the readings table schema, except that `record_id` is a struct that sorts in file order."""
    if time_pattern:
        raw_df = raw_df.withColumn(
            "Datetime", normalize_timestamp_text(F.col("Datetime"), time_pattern)
        )
    return raw_df.select(
        F.col("record_order").alias("record_id"),
        "source_file",
        align_key(F.col("Grid_ID")).alias("grid_id"),
        *(F.col(name).alias(name.lower()) for name in READING_COLUMNS[1:]),
    )


def open_deliveries(spark: SparkSession, pattern: str) -> DataFrame:
    """Return one row per delivery, from a table or from the files that match `pattern`."""
    if is_table(pattern):
        return spark.read.schema(SCHEMAS["reading_files"]).parquet(pattern)
    return list_deliveries(spark, pattern)


def build_holiday_table(
    spark: SparkSession, holidays: Mapping[int | str, Iterable[dt.date | str]]
) -> DataFrame:
    """Build the holidays table from dates keyed by year. A year with no dates is kept as a placeholder row."""
    rows = [
        (str(year), str(day))
        for year, days in holidays.items()
        for day in list(days) or [""]
    ]
    return spark.createDataFrame(rows, SCHEMAS["holidays"])


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return one row per `date` from `start` to `end` inclusive, or no rows if the range is reversed."""
    days = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return days.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
