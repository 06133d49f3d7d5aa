"""Schemas and readers for the study's Parquet tables, and type conversion for raw readings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.values import (
    parse_timestamp_or_null,
    text_or_null,
    to_number_or_null,
)
from gridflow.sources.filesystem import escape_glob

SCHEMAS = {
    "readings": (
        "record_id long, source_file string, grid_id long, datetime string, "
        "c1 string, c2 string, c4 string, c7 string, d1 string"
    ),
    "reading_files": "file_id long, file_name string, file_bytes binary",
    "note_files": "file_id long, file_name string, file_bytes binary",
    "grid_cells": "grelha_id long, nome string, freguesia string, wkt string",
    "study_cells": "grid_id long",
    "weather_days": "datetime timestamp_ntz, temp double, precip double",
    "holidays": "list_year string, holiday_date string",
}

# All terminals, roaming terminals, roaming terminals that remained, and roaming terminals that entered.
COUNT_COLUMNS = ("c1", "c2", "c4", "c7")


def parse_raw_readings(raw_df: DataFrame) -> DataFrame:
    """Parse raw readings leniently: add `clock_time`, cast counts to double and normalize a missing `d1` to null."""
    counts = tuple(name for name in COUNT_COLUMNS if name in raw_df.columns)
    return raw_df.withColumns(
        _build_conversion_exprs(raw_df.sparkSession.sparkContext, counts)
    )


@lru_cache(maxsize=4)
def _build_conversion_exprs(
    context: SparkContext, counts: tuple[str, ...]
) -> dict[str, Column]:
    """Build the conversions used by every query. Cached per `context`, as building them takes hundreds of JVM calls."""
    return {
        **{name: to_number_or_null(F.col(name)) for name in counts},
        "d1": text_or_null(F.col("d1")),
        "clock_time": parse_timestamp_or_null(F.col("datetime")),
    }


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in `SCHEMAS`, each stored in `folder` as a file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def paths(self, *names: str) -> list[str]:
        """Return the glob-escaped paths of the given tables, for use by readers and jobs."""
        return [escape_glob(f"{self.folder}/{name}.parquet") for name in names]

    def read(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self.paths(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new Parquet files."""
        # By default, Spark ignores new files whose timestamp is more than a week older than the latest file's.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{escape_glob(str(self.folder))}/{{{name}}}.parquet")

    @property
    def raw_readings(self) -> DataFrame:
        """Unparsed records from the monthly files."""
        return self.read("readings")

    @property
    def readings(self) -> DataFrame:
        """Typed records from the monthly files."""
        return parse_raw_readings(self.raw_readings)

    @property
    def reading_files(self) -> DataFrame:
        """Smaller deliveries of readings, one complete Latin-1 CSV file per row."""
        return self.read("reading_files")

    @property
    def note_files(self) -> DataFrame:
        """Field notes, one complete UTF-8 CSV file per row."""
        return self.read("note_files")

    @property
    def grid(self) -> DataFrame:
        """Name, town and geometry of each grid cell. IDs may be duplicated."""
        return self.read("grid_cells")

    @property
    def study_cells(self) -> DataFrame:
        """Grid cells at key attractions."""
        return self.read("study_cells")

    @property
    def weather(self) -> DataFrame:
        """City-wide weather. Dates may be missing or duplicated."""
        return self.read("weather_days")

    @property
    def holidays(self) -> DataFrame:
        """Manually entered lists of public holidays, one per year."""
        return self.read("holidays")
