"""Reports on how parsing, filtering and joining affect the records of each monthly file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.bands import band_divisor, is_within_hours
from gridflow.functions.times import (
    date_of,
    hour_number,
    minute_interval,
    start_of_hour,
)
from gridflow.functions.values import (
    default_if_missing,
    offset_minutes,
    parse_timestamp_or_null,
    to_number_or_null,
)
from gridflow.operators.filters import filter_parsed, filter_located
from gridflow.operators.joins import flag_study_cells, lookup
from gridflow.operators.levels import reading_date

STRICT_FIELDS = {
    "datetime": parse_timestamp_or_null,
    "c2": to_number_or_null,
    "c4": to_number_or_null,
    "c7": to_number_or_null,
}


def strict_parse_report(raw_readings: DataFrame) -> DataFrame:
    """Count missing, valid and invalid values per file and strictly parsed field, and report the first invalid one."""
    # Each error column is null for a valid value, empty for a missing one, and otherwise the unparseable text.
    error_cols = [
        F.when(parse(F.col(name)).isNull(), default_if_missing(F.col(name))).alias(name)
        for name, parse in STRICT_FIELDS.items()
    ]
    invalid_text = F.col("flaw")
    invalid_record_id = F.when(invalid_text != "", F.col("first_id"))
    return (
        raw_readings.groupBy("source_file", *error_cols)
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_id"))
        .unpivot(
            ["source_file", "records", "first_id"], list(STRICT_FIELDS), "field", "flaw"
        )
        .groupBy("source_file", "field")
        .agg(
            _sum_where(invalid_text == "", F.col("records")).alias("missing"),
            _sum_where(invalid_text.isNull(), F.col("records")).alias("valid"),
            _sum_where(invalid_text != "", F.col("records")).alias("bad"),
            F.min(invalid_record_id).alias("first_bad_id"),
            F.min_by(invalid_text, invalid_record_id).alias("first_bad_text"),
        )
    )


def _sum_where(condition: Column, amount: Column) -> Column:
    return F.sum(F.when(condition, amount).otherwise(0))


def _count_rows_per_cell(grid: DataFrame) -> DataFrame:
    return grid.groupBy(F.col("grelha_id").alias("grid_id")).agg(
        F.count("*").alias("grid_rows")
    )


def _count_rows_per_date(weather: DataFrame) -> DataFrame:
    return weather.groupBy(date_of(F.col("datetime")).alias("reading_date")).agg(
        F.count("*").alias("weather_rows")
    )


def _aggregate_file_hours(readings: DataFrame) -> DataFrame:
    """Return the record count, first `c2` and level per file, cell and hour (the snapshot's deduplication key)."""
    return readings.groupBy(
        "source_file", "grid_id", hour_number(F.col("clock_time")).alias("hour")
    ).agg(
        F.count("*").alias("records"),
        F.min_by("c2", "record_id").alias("first_c2"),
        F.avg(F.when(F.col("c2") > 0, F.col("c2"))).alias("level"),
    )


def export_reconciliation(
    readings: DataFrame, study_cells: DataFrame, grid: DataFrame, weather: DataFrame
) -> DataFrame:
    """Reconcile the hourly snapshot's counts per file: records dropped at each step, records kept and rows exported."""
    is_positive = (F.col("first_c2") > 0).eqNullSafe(True)
    is_exported = is_positive & F.col("in_study")
    return (
        _aggregate_file_hours(readings)
        .select("source_file", "grid_id", "records", "first_c2", "hour")
        .withColumn("reading_date", date_of(start_of_hour(F.col("hour"))))
        .transform(lookup, _count_rows_per_date(weather), "reading_date")
        .transform(flag_study_cells, study_cells)
        .join(_count_rows_per_cell(grid), "grid_id", "left")
        .fillna(1, ["grid_rows", "weather_rows"])
        .groupBy("source_file")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.col("records") - 1).alias("not_first"),
            F.count_if(~is_positive).alias("not_positive"),
            F.count_if(is_positive & ~F.col("in_study")).alias("outside_study"),
            F.count_if(is_exported).alias("kept"),
            _sum_where(is_exported, F.col("grid_rows") * F.col("weather_rows")).alias(
                "exported"
            ),
        )
    )


def snapshot_bias(readings: DataFrame) -> DataFrame:
    """Count the active hours that the hourly snapshot drops per cell, and measure its error against hourly levels."""
    is_retained = (F.col("first_c2") > 0).eqNullSafe(True)
    return (
        _aggregate_file_hours(filter_located(readings))
        .filter(F.col("level").isNotNull())
        .groupBy("grid_id")
        .agg(
            F.count("*").alias("active_hours"),
            F.count_if(~is_retained).alias("lost_hours"),
            F.avg(F.when(is_retained, F.col("first_c2"))).alias("mean_first"),
            F.avg(F.when(is_retained, F.col("level"))).alias("mean_level"),
            F.avg(F.when(is_retained, F.abs(F.col("first_c2") - F.col("level")))).alias(
                "mean_abs_error"
            ),
        )
    )


def join_key_audit(
    readings: DataFrame, grid: DataFrame, weather: DataFrame
) -> DataFrame:
    """Find the join keys (cells and dates) of exported readings that match zero or multiple dimension rows."""

    def to_audit_schema(counts_df: DataFrame, dimension: str) -> DataFrame:
        key, row_count = (F.col(name) for name in counts_df.columns)
        return counts_df.select(F.lit(dimension), key.cast("string"), row_count).toDF(
            "dimension", "key_text", "matches"
        )

    match_counts_df = to_audit_schema(_count_rows_per_cell(grid), "grid").unionByName(
        to_audit_schema(_count_rows_per_date(weather), "weather")
    )
    reading_keys_df = (
        filter_parsed(readings, F.col("c2") > 0, "c2")
        .select("grid_id", reading_date())
        .groupingSets([["grid_id"], ["reading_date"]], "grid_id", "reading_date")
        .agg(
            F.when(F.grouping("grid_id") == 0, "grid")
            .otherwise("weather")
            .alias("dimension"),
            F.count("*").alias("readings"),
        )
        .withColumn(
            "key_text",
            F.coalesce(
                F.col("grid_id").cast("string"), F.col("reading_date").cast("string")
            ),
        )
    )
    problem = F.when(F.col("matches") == 0, "unmatched").otherwise("repeated")
    return (
        reading_keys_df.join(match_counts_df, ["dimension", "key_text"], "left")
        .fillna({"matches": 0})
        .filter(F.col("matches") != 1)
        .select(
            "dimension", "key_text", problem.alias("problem"), "matches", "readings"
        )
    )


def time_convention_shift(readings: DataFrame) -> DataFrame:
    """Count exported readings per file and offset whose date, divisor or daytime flag differs in clock time and UTC."""
    clock_time = F.col("clock_time")
    utc_time = F.col("utc")
    return (
        filter_parsed(
            readings, clock_time.isNotNull() & (F.col("c2") > 0), "clock_time"
        )
        .withColumn("offset_minutes", offset_minutes(F.col("datetime")))
        .withColumn("utc", clock_time - minute_interval(F.col("offset_minutes")))
        .groupBy("source_file", "offset_minutes")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(date_of(clock_time) != date_of(utc_time)).alias("date_changes"),
            F.count_if(band_divisor(clock_time) != band_divisor(utc_time)).alias(
                "divisor_changes"
            ),
            F.count_if(is_within_hours(clock_time) & ~is_within_hours(utc_time)).alias(
                "daytime_lost"
            ),
            F.count_if(is_within_hours(utc_time) & ~is_within_hours(clock_time)).alias(
                "daytime_gained"
            ),
        )
    )
