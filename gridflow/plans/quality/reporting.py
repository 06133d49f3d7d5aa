"""Time series checks per cell: duplicates, late-arriving records, gaps, coverage and stuck counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import (
    hour_of,
    hours,
    minute_interval,
    month_of,
    interval_seconds,
    slot_number,
)
from gridflow.operators.filters import filter_candidates, filter_located
from gridflow.operators.joins import lookup
from gridflow.operators.levels import reading_date
from gridflow.operators.ordered import max_before, number_runs
from gridflow.plans.exports.calendar import STUDY_END, STUDY_START
from gridflow.session import materialize_as_table, get_shuffle_partitions


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find timestamps that a cell reported more than once. One version means exact duplicates; more mean a conflict.

    Duplicates are rare, so they are detected from the key columns alone, and only their records are compared in full.
    Candidates are prefiltered during the scan, regardless of their number. The final filter drops false positives.
    """
    key_cols = ["grid_id", "clock_time"]
    located_df = filter_located(readings)
    duplicate_keys_df = materialize_as_table(
        located_df.groupBy(*key_cols).count().filter(F.col("count") > 1).drop("count")
    )
    return (
        filter_candidates(located_df, duplicate_keys_df)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(F.struct("c2", "c4", "c7", "d1")).alias("versions"),
            F.min("c2").alias("min_c2"),
            F.max("c2").alias("max_c2"),
            F.max("record_id").alias("last_record_id"),
        )
        .filter(F.col("records") > 1)
    )


def late_record_report(
    readings: DataFrame, skew_threshold: int = 50_000, block_bits: int = 20
) -> DataFrame:
    """Count the records per file that arrived after a newer one from the same cell, and measure their lateness.

    Cells with more than `skew_threshold` records are split into blocks of `2 ** block_bits` consecutive ids. Ids are
    unique, so no task sorts more than that many rows of one cell.
    """
    skewed_cells_df = materialize_as_table(
        readings.groupBy("grid_id").count().filter(F.col("count") > skew_threshold)
    )
    located_df = filter_located(
        lookup(
            readings,
            skewed_cells_df.withColumn("block_bits", F.lit(block_bits)),
            "grid_id",
        )
    )
    block_id = F.expr("shiftright(record_id, block_bits)")
    lateness = F.col("lateness")
    return (
        max_before(
            located_df, ["grid_id"], "record_id", block_id, "clock_time", "newest"
        )
        .withColumn(
            "lateness", F.greatest("newest", "clock_time") - F.col("clock_time")
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("records"),
            F.count_if(lateness > hours(0)).alias("late"),
            F.count_if(lateness > hours(1)).alias("over_hour"),
            F.count_if(lateness > hours(24)).alias("over_day"),
            interval_seconds(F.max(lateness)).alias("max_late_seconds"),
        )
    )


def reporting_gaps(readings: DataFrame, longer_than_hours: int = 72) -> DataFrame:
    """Find gaps of more than `longer_than_hours` between consecutive readings of a cell.

    No such gap fits inside a time slot of that length, so only each slot's first and last timestamps need sorting.
    """
    slot = slot_number(F.col("clock_time"), 60 * longer_than_hours).alias("slot")
    gap_duration = F.col("gap_end") - F.col("gap_start")
    return (
        filter_located(readings)
        .groupBy("grid_id", slot)
        .agg(
            F.min("clock_time").alias("gap_end"), F.max("clock_time").alias("last_time")
        )
        .withColumn(
            "gap_start",
            F.lag("last_time").over(Window.partitionBy("grid_id").orderBy("slot")),
        )
        .filter(gap_duration > hours(longer_than_hours))
        .select(
            "grid_id",
            "gap_start",
            "gap_end",
            (interval_seconds(gap_duration) / 3600).alias("gap_hours"),
        )
    )


def cell_month_coverage(
    readings: DataFrame,
    grid: DataFrame,
    study_cells: DataFrame,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
) -> DataFrame:
    """Count the days and hours reported by every grid or study cell in every month from `start` to `end`."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of(F.col("clock_time")))
    monthly_counts_df = (
        filter_located(readings)
        .groupBy("grid_id", reading_date())
        .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
        .groupBy("grid_id", month_of(F.col("reading_date")).alias("month"))
        .agg(
            F.count("*").alias("days_reported"), F.sum("hours").alias("hours_reported")
        )
    )
    known_cells_df = (
        grid.select(F.col("grelha_id").alias("grid_id"), F.lit(True).alias("from_grid"))
        .unionByName(study_cells.select("grid_id", F.lit(False).alias("from_grid")))
        .groupBy("grid_id")
        .agg(
            F.bool_or("from_grid").alias("in_grid"),
            F.bool_or(~F.col("from_grid")).alias("in_study"),
        )
    )
    months = F.sequence(
        month_of(F.lit(start)), month_of(F.lit(end)), F.expr("INTERVAL 1 MONTH")
    )
    return (
        known_cells_df.withColumn("month", F.explode(months))
        .join(monthly_counts_df, ["grid_id", "month"], "left")
        .fillna(0, ["days_reported", "hours_reported"])
        .withColumn(
            "coverage",
            F.col("hours_reported") / (24 * F.dayofmonth(F.last_day("month"))),
        )
    )


def stuck_counter_runs(
    readings: DataFrame,
    min_readings: int = 6,
    max_step_minutes: int = 60,
    slot_minutes: int = 360,
) -> DataFrame:
    """Find each cell's runs of at least `min_readings` identical positive counts with no gap over `max_step_minutes`.

    Runs are first detected within slots of `slot_minutes`, to spread the sort of a skewed cell over many tasks. Only
    the partial runs at a slot boundary, at most two per slot, are then merged per cell.
    """
    max_step = minute_interval(max_step_minutes)
    # These rows compress so well that coalescing partitions by shuffle size would leave each task sorting millions.
    num_partitions = get_shuffle_partitions(readings.sparkSession)
    slot_window = Window.partitionBy("grid_id", "slot").orderBy("clock_time")
    continues_run = (F.col("c2") == F.lag("c2").over(slot_window)) & (
        F.col("clock_time") - F.lag("clock_time").over(slot_window) <= max_step
    )
    cumulative_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_runs_df = (
        filter_located(readings)
        .groupBy("grid_id", "clock_time")
        .agg(F.max_by("c2", "record_id").alias("c2"))
        .withColumn("slot", slot_number(F.col("clock_time"), slot_minutes))
        .repartition(num_partitions, "grid_id", "slot")
        .withColumns(
            {
                "opens": ~continues_run.eqNullSafe(True),
                "place": F.row_number().over(slot_window),
            }
        )
        .withColumns(
            {
                "run_start": F.max(F.when(F.col("opens"), F.col("clock_time"))).over(
                    cumulative_window
                ),
                "first_place": F.max(F.when(F.col("opens"), F.col("place"))).over(
                    cumulative_window
                ),
                "next_opens": F.lead("opens").over(slot_window),
            }
        )
        # The last row of a partial run fully describes it, so no task needs an aggregation hash table of runs.
        .filter(F.col("next_opens").isNull() | F.col("next_opens"))
        .select(
            "grid_id",
            "slot",
            "c2",
            "run_start",
            F.col("clock_time").alias("run_end"),
            (F.col("place") - F.col("first_place") + 1).alias("readings"),
            ((F.col("first_place") == 1) | F.col("next_opens").isNull()).alias(
                "at_edge"
            ),
        )
        .filter(F.col("at_edge") | (F.col("readings") >= min_readings))
    )
    # A run in the middle of its slot is already complete and gets its own window partition.
    cell_window = Window.partitionBy("grid_id", "complete").orderBy("run_start")
    continues_across_slots = (
        (F.col("slot") > F.lag("slot").over(cell_window))
        & (F.col("c2") == F.lag("c2").over(cell_window))
        & (F.col("run_start") - F.lag("run_end").over(cell_window) <= max_step)
    )
    return (
        partial_runs_df.withColumn(
            "complete", F.when(~F.col("at_edge"), F.col("run_start"))
        )
        .repartition(num_partitions, "grid_id", "complete")
        .transform(number_runs, cell_window, continues_across_slots)
        .groupBy("grid_id", "complete", "run", "c2")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
        )
        .filter((F.col("c2") > 0) & (F.col("readings") >= min_readings))
        .select("grid_id", "run_start", "run_end", "readings", "c2")
    )
