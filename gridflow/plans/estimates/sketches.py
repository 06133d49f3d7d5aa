"""Estimate quantiles, distinct counts and frequent items with fixed-size, mergeable sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.countries import SEPARATOR, country_list
from gridflow.functions.times import hour_number, month_of
from gridflow.operators.dimensions import cell_directory
from gridflow.operators.filters import filter_active, filter_parsed
from gridflow.operators.joins import lookup
from gridflow.operators.levels import reading_date, reading_month
from gridflow.operators.subtotals import subtotals
from gridflow.session import materialize

# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.022% of the total item count.
MAX_TRACKED_TRIOS = 24_576
SKETCHES_PER_MERGE = 1_000


def estimate_load_quantiles(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of roaming counts per town and month, per month, and overall.

    Sketches are built once per town and month, then merged for the rollup levels.
    """
    readings_with_town = lookup(
        filter_active(readings), cell_directory(grid).drop("place"), "grid_id"
    )
    sketches = readings_with_town.groupBy("town", reading_month()).agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("c2", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = subtotals(
        sketches,
        [["town", "month"], ["month"], []],
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in probabilities.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of cell-hours and country lists, as one row of a few kilobytes per date."""
    cell_hour_hash = F.xxhash64("grid_id", hour_number(F.col("clock_time")))
    return (
        filter_active(readings)
        .select(
            reading_date(),
            cell_hour_hash.alias("cell_hour"),
            F.nvl2("d1", F.xxhash64("d1"), F.lit(None)).alias("list"),
        )
        .groupBy("reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("cell_hour", DISTINCT_SKETCH_BITS).alias("cell_hours"),
            F.hll_sketch_agg("list", DISTINCT_SKETCH_BITS).alias("country_lists"),
        )
    )


_SKETCH_COLUMNS = ("cell_hours", "country_lists")


def _summary_merge_exprs() -> list[Column]:
    unions = [F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
    return [F.zeroifnull(F.sum("readings")).alias("readings"), *unions]


def distinct_counts_between(
    summaries: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Count readings and estimate distinct cell-hours and country lists from `start` to `end`, inclusive."""
    merged = summaries.filter(F.col("reading_date").between(start, end)).agg(
        *_summary_merge_exprs()
    )
    return merged.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )


def monthly_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Count readings per month and estimate monthly and cumulative distinct cell-hours and country lists."""
    # The window is unpartitioned, but its input has only one row per calendar month.
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        summaries.groupBy(month_of(F.col("reading_date")).alias("month"))
        .agg(*_summary_merge_exprs())
        .select(
            "month",
            "readings",
            *(F.hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(name).over(cumulative_window)
                ).alias(f"{name}_to_date")
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def common_country_trios(readings: DataFrame) -> DataFrame:
    """Return frequent three-country prefixes with estimated counts and the exact total of lists with 3+ countries.

    Every trio in at least 0.1% of those lists is reported and none below 0.05%: the threshold is the midpoint, with a
    margin larger than the sketch error. Sketches are merged per group of partitions, then their estimates are summed.
    """
    country_lists = filter_active(readings).select(
        country_list(F.col("d1")).alias("countries")
    )
    trio = F.array_join(F.slice("countries", 1, 3), SEPARATOR)
    max_tracked = F.lit(MAX_TRACKED_TRIOS)
    partial_counts = materialize(
        filter_parsed(country_lists, F.array_size("countries") >= 3, "countries")
        .select(
            trio.alias("trio"),
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merge"),
        )
        .groupBy("merge")
        .agg(
            F.call_function("approx_top_k", "trio", max_tracked, max_tracked).alias(
                "trios"
            ),
            F.count("*").alias("lists"),
        )
    )
    (total_lists,) = partial_counts.agg(F.sum("lists")).first()
    return (
        partial_counts.select(F.inline("trios").alias("trio", "estimate"))
        .groupBy("trio")
        .agg(F.sum("estimate").alias("estimate"))
        .withColumn("total", F.lit(total_lists).cast("long"))
        .filter(F.col("estimate") >= 0.00075 * F.col("total"))
    )
