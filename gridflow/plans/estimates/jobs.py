"""Write the daily summaries used to estimate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.estimates.sketches import daily_summaries
from gridflow.sources.sinks import write_table
from gridflow.sources.tables import Tables


def store_daily_summaries(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write one row of sketches per date, to estimate any period's distinct counts without rescanning the readings."""
    return write_table(daily_summaries(Tables(spark, tables).readings), output)
