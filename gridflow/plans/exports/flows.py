"""Transformations for the four readings exports, which differ in their row filters and added columns.

As long as grid and weather are small enough to broadcast, only the hourly snapshot shuffles readings, and only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.bands import band_rate, is_within_hours
from gridflow.functions.countries import count_distinct_tokens
from gridflow.functions.times import as_utc_instant, date_of
from gridflow.functions.values import (
    text_or_null,
    to_double,
    to_number_or_null,
    parse_utc_timestamp,
)
from gridflow.operators.columns import derive_columns, rename_columns, select_columns
from gridflow.operators.dedupe import first_per_group, first_per_hour
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.filters import (
    filter_active,
    filter_allow_list,
    filter_parsed,
    filter_positive,
)
from gridflow.operators.joins import join_daily_weather, join_grid, lookup
from gridflow.sources.csv_files import month_file_names, tag_source_file

# Maps internal column names to published names, in export order.
EXPORT_COLUMN_NAMES = {
    "grid_id": "Grid_ID",
    "clock_time": "Date_Time",
    "c2": "Roaming_Terminals",
    "c4": "Remaining_Roaming_Terminals",
    "c7": "Enter_Roaming_Terminals",
    "d1": "Top_10_Countries",
    "nome": "Grid_Name",
    "freguesia": "Town",
    "wkt": "Geo_Location",
    "temp": "Temperature",
    "precip": "Precipitation",
}

SUMMER_MONTHS = ("June", "July", "August")
FIRST_YEAR = 2022


def enrich(
    readings: DataFrame, grid: DataFrame, weather: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Left-join typed readings to grid and weather, returning the `keep` columns followed by the export columns.

    A reading is repeated for each grid row matching its cell and weather row matching its date. Unmatched readings
    get nulls.
    """
    joined = readings.transform(join_grid, grid).transform(join_daily_weather, weather)
    return rename_columns(
        select_columns(joined, [*keep, *EXPORT_COLUMN_NAMES]), EXPORT_COLUMN_NAMES
    )


def with_band_rates(export: DataFrame) -> DataFrame:
    """Add each count's hourly rate over its time-of-day band, plus the distinct country count and its rate."""
    timestamp = F.col("Date_Time")
    return export.withColumns(
        {
            "Average_Unique_Roaming": band_rate(F.col("Roaming_Terminals"), timestamp),
            "Average_Remaining_Roaming": band_rate(
                F.col("Remaining_Roaming_Terminals"), timestamp
            ),
            "Average_Entries_Roaming": band_rate(
                F.col("Enter_Roaming_Terminals"), timestamp
            ),
            "unique_countries": count_distinct_tokens(F.col("Top_10_Countries")),
        }
    ).withColumn("average_countries", band_rate(F.col("unique_countries"), timestamp))


def enriched_readings(
    readings: DataFrame, grid: DataFrame, weather: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return readings with a positive roaming count, with location and weather, even if their cell or time is null."""
    return enrich(filter_parsed(readings, F.col("c2") > 0, "c2"), grid, weather, keep)


def all_hours_flow(
    readings: DataFrame, grid: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return `enriched_readings` with band rates and country counts."""
    return with_band_rates(enriched_readings(readings, grid, weather))


def daytime_flow(
    raw_readings: DataFrame,
    grid: DataFrame,
    weather: DataFrame,
    months: Sequence[str] = SUMMER_MONTHS,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return a season's positive readings from 09:00 UTC to midnight, with the `all_hours_flow` columns and UTC times.

    Parsing is strict: the export fails on a malformed timestamp or roaming count anywhere in the season's files, and
    on any other malformed count in a reading that passes the filter.
    """
    season_readings = raw_readings.filter(
        F.col("source_file").isin(month_file_names(months, start_year))
    ).withColumns(
        {
            "clock_time": parse_utc_timestamp(F.col("datetime"), strict=True),
            "c2": to_double(F.col("c2")),
            "d1": text_or_null(F.col("d1")),
        }
    )
    # Unlike AND, `least` does not short-circuit, so a malformed count outside daytime hours still raises an error.
    predicate = F.least(
        is_within_hours(F.col("clock_time")).eqNullSafe(True),
        (F.col("c2") > 0).eqNullSafe(True),
    )
    filtered = derive_columns(
        filter_parsed(season_readings, predicate, "clock_time", "c2"),
        ["c4", "c7"],
        to_double,
    )
    return with_band_rates(enrich(filtered, grid, weather)).withColumn(
        "Date_Time", as_utc_instant(F.col("Date_Time"))
    )


def get_first_study_readings(
    readings: DataFrame, cells: DataFrame | Iterable[int], file_keys: Sequence[str]
) -> DataFrame:
    """Return the first record per file, cell in `cells` and clock hour, if its roaming count is positive.

    Deduplication runs before the count filter, so an hour whose first record has a zero count produces no row.
    """
    return (
        readings.transform(filter_allow_list, "grid_id", cells)
        .transform(first_per_hour, [*file_keys, "grid_id"], "clock_time", "record_id")
        .transform(filter_positive, "c2")
    )


def hourly_snapshot(
    readings: DataFrame,
    cells: DataFrame | Iterable[int],
    grid: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Apply `get_first_study_readings` per monthly file and add `source`, weather and location without geometry.

    Files on storage are keyed by full path, so files with the same name are deduplicated independently.
    """
    file_key = (
        "record_id.path"
        if dict(readings.dtypes)["record_id"].startswith("struct")
        else "source_file"
    )
    first_readings = tag_source_file(
        get_first_study_readings(readings, cells, [file_key])
    )
    return enrich(first_readings, grid, weather, keep=["source"]).drop("Geo_Location")


def season_overview(
    raw_readings: DataFrame, months: Sequence[str], start_year: int
) -> DataFrame:
    """Return each monthly file's record count, time range and number of records passing the `daytime_flow` filter.

    Missing files are reported with zero counts.
    """
    file_names = month_file_names(months, start_year)
    utc_time = F.col("utc")
    file_stats = (
        raw_readings.filter(F.col("source_file").isin(file_names))
        .withColumns(
            {
                "utc": parse_utc_timestamp(F.col("datetime")),
                "c2": to_number_or_null(F.col("c2")),
            }
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_within_hours(utc_time) & (F.col("c2") > 0)).alias(
                "daytime_records"
            ),
            as_utc_instant(F.min(utc_time)).alias("first_utc"),
            as_utc_instant(F.max(utc_time)).alias("last_utc"),
        )
    )
    expected_files = raw_readings.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(file_names)).alias("at", "source_file")
    )
    return (
        expected_files.join(F.broadcast(file_stats), "source_file", "left")
        .select((F.col("at") + 1).alias("position"), *file_stats.columns)
        .fillna(0, ["records", "daytime_records"])
    )


def carry_weather_forward(
    readings: DataFrame, weather: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Join each active reading to the latest complete weather record as of its date, at most `max_age_days` old.

    The weather is forward-filled once per date, so the readings need only a plain equi-join.
    """
    weather_candidates = (
        daily_weather(weather)
        .dropna()
        .withColumnRenamed("reading_date", "weather_date")
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.lit(max_age_days))))
        .withColumn("reading_date", F.date_add("weather_date", "age_days"))
    )
    active_readings = filter_active(readings).withColumn(
        "reading_date", date_of(F.col("clock_time"))
    )
    return lookup(
        active_readings,
        first_per_group(weather_candidates, ["reading_date"], "age_days"),
        "reading_date",
    ).select(
        "record_id",
        "grid_id",
        "clock_time",
        "c2",
        "weather_date",
        "age_days",
        "temp",
        "precip",
    )
