"""Build the study's analysis table: readings at the attractions, cleaned and aggregated by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import (
    date_of,
    hour_number,
    is_weekend,
    month_of,
    start_of_hour,
)
from gridflow.operators.columns import union_by_name
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.filters import filter_allow_list, filter_located
from gridflow.operators.joins import flag_holidays, lookup, with_town
from gridflow.plans.loading.validation import validate_readings
from gridflow.plans.quality.reporting import stuck_counter_runs
from gridflow.session import materialize_as_table, scratch_scope
from gridflow.sources.sinks import write_table

# Record classes in order of precedence. Each record is assigned the first one that matches.
RECORD_CLASSES = ("superseded", "faulty", "frozen", "not_positive", "used")

_MEAN_COLUMNS = ("c2", "c4", "c7")


def get_study_records(raw: DataFrame, study_cells: DataFrame) -> DataFrame:
    """Return the study cell records that have a clock time, parsed and checked by `validate_readings`."""
    validated = validate_readings(filter_allow_list(raw, "grid_id", study_cells))
    return filter_located(validated).select(
        "record_id", "grid_id", "clock_time", *_MEAN_COLUMNS, "sound", "reasons", "raw"
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add `hour` and `class` columns to the output of `get_study_records`.

    A record is `superseded` if a later one, valid or not, has the same cell and timestamp. It is `frozen` if it falls
    within a stuck-counter run. Each run adds a marker row to every hour it overlaps, so one sort per cell and hour
    handles both checks and avoids a range join between a hot cell's records and all of its runs.
    """
    run_hours = F.sequence(
        hour_number(F.col("run_start")), hour_number(F.col("run_end"))
    )
    run_markers = stuck_counter_runs(records).select(
        "grid_id",
        F.explode(run_hours).alias("hour"),
        F.col("run_start").alias("clock_time"),
        "run_end",
    )
    clock_time = F.col("clock_time")
    hour_window = Window.partitionBy("grid_id", "hour").orderBy(
        clock_time, F.asc_nulls_first("record_id")
    )
    frozen_until = F.max("run_end").over(
        hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    record_class = (
        F.when(F.lead(clock_time).over(hour_window) == clock_time, "superseded")
        .when(~F.col("sound"), "faulty")
        .when(clock_time <= frozen_until, "frozen")
        .when(F.col("c2") > 0, "used")
        .otherwise("not_positive")
    )
    return (
        union_by_name(
            [records.withColumn("hour", hour_number(clock_time)), run_markers]
        )
        .withColumn("class", record_class)
        .filter(F.col("run_end").isNull())
        .drop("run_end")
    )


def aggregate_study_hours(
    classified: DataFrame, grid: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Count records by class and average the `used` ones per cell and clock hour, adding place, weather and day type.

    Hours with no `used` records are kept, with null means.
    """
    counts = (F.count_if(F.col("class") == name).alias(name) for name in RECORD_CLASSES)
    means = (
        F.avg(F.when(F.col("class") == "used", F.col(name))).alias(f"mean_{name}")
        for name in _MEAN_COLUMNS
    )
    return (
        classified.groupBy("grid_id", start_of_hour(F.col("hour")).alias("hour_start"))
        .agg(F.count("*").alias("records"), *counts, *means)
        .transform(with_town, grid)
        .withColumn("reading_date", date_of(F.col("hour_start")))
        .transform(lookup, daily_weather(weather), "reading_date")
        .withColumn("is_weekend", is_weekend(F.col("reading_date")))
        .transform(flag_holidays, holidays)
        .drop("reading_date")
    )


@scratch_scope()
def store_study_table(
    raw: DataFrame,
    study_cells: DataFrame,
    grid: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    folder: str,
) -> DataFrame:
    """Write hourly aggregates to `<folder>/hours`, partitioned by month, and excluded records to `<folder>/unused`.

    Both outputs are overwritten. Excluded records keep their raw text, class and rejection reasons. Returns the hourly
    aggregates after reconciling the written record counts with the number of study records read.
    """
    records = materialize_as_table(get_study_records(raw, study_cells))
    is_unused = F.col("class") != "used"
    classified = materialize_as_table(
        classify_records(records).withColumn("raw", F.when(is_unused, F.col("raw")))
    )
    aggregated = aggregate_study_hours(classified, grid, weather, holidays).withColumn(
        "month", month_of(F.col("hour_start"))
    )
    hourly = write_table(aggregated, f"{folder}/hours", "month")
    unused = write_table(
        classified.filter(is_unused).select("raw.*", "class", "reasons"),
        f"{folder}/unused",
    )
    (used_count,) = hourly.agg(F.zeroifnull(F.sum("used"))).first()
    output_count = used_count + unused.count()
    input_count = records.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} records were read but {output_count} are accounted for in {folder}"
        )
    return hourly.drop("month")
