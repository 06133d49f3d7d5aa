"""Job that writes the study's daily flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.times import month_of
from gridflow.plans.flow.towns import town_daily_flow
from gridflow.sources.sinks import write_table
from gridflow.sources.tables import Tables


def store_town_daily_flow(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Build the daily flow per town from a folder of tables and write it as Parquet, partitioned by month."""
    source = Tables(spark, tables)
    daily_flow = town_daily_flow(
        source.readings, source.grid, source.weather, source.holidays
    )
    return write_table(
        daily_flow.withColumn("month", month_of(F.col("reading_date"))), output, "month"
    ).drop("month")
