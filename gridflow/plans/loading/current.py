"""Maintain a table of the latest reading for each cell and timestamp."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.times import hour_number
from gridflow.operators.dedupe import current_readings
from gridflow.operators.filters import filter_located
from gridflow.sources.merged_table import MergedTable, partition_by_period

SCHEMA = (
    "grid_id long, clock_time timestamp_ntz, record_id long, source_file string, "
    "c2 double, c4 double, c7 double, d1 string"
)


def open_current_table(
    spark: SparkSession, folder: str, grain: str = "month"
) -> MergedTable:
    """Open the current readings table, partitioned by `clock_time` at the given `grain`."""
    return MergedTable(spark, folder, SCHEMA, partition_by_period("clock_time", grain))


def merge_readings(table: MergedTable, readings: DataFrame) -> None:
    """Upsert typed readings into the table, rewriting only the affected partitions.

    Keeps the highest `record_id` per key across existing and incoming rows, so merges are idempotent and
    order-independent. A single shuffle handles both deduplication and file layout.
    """
    incoming = filter_located(readings).select(*table.columns)

    def upsert(existing: DataFrame) -> DataFrame:
        # Readings from the same cell and hour compress well together, and a hot cell is still spread across all tasks.
        records = existing.unionByName(incoming).withColumn(
            "hour", hour_number(F.col("clock_time"))
        )
        return current_readings(
            table.gather(records, "grid_id", "hour"),
            [table.partition_column, "grid_id", "hour"],
        )

    table.revise(uuid.uuid4().hex, incoming, upsert, gathered=True)
