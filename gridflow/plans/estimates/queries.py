"""Run the approximate queries on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.estimates import jobs, sampling, similarity, sketches
from gridflow.session import run_folder
from gridflow.sources.tables import Tables


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of roaming counts by town and month."""
    tables = Tables(spark, folder)
    return sketches.estimate_load_quantiles(tables.readings, tables.grid)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate monthly and cumulative distinct counts."""
    return sketches.monthly_distinct_counts(
        jobs.store_daily_summaries(spark, folder, run_folder(spark, "daily-summaries"))
    )


def approx_common_country_trios(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent three-country prefixes of the country lists."""
    return sketches.common_country_trios(Tables(spark, folder).readings)


def similar_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's three nearest neighbours by distribution of visitors' home countries."""
    return similarity.similar_cells(Tables(spark, folder).readings)


def sample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to ten readings per cell and month, with sampling weights."""
    return sampling.sample_readings(Tables(spark, folder).readings)
