"""Run streaming jobs that consume new Parquet files from the `readings` and `reading_files` tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridflow.sources.tables import Tables, parse_raw_readings
from gridflow.streaming.aggregating import CellStatus, TownWindows
from gridflow.streaming.appending import EnrichedExport, FileIntake
from gridflow.streaming.live import LiveTable
from gridflow.streaming.revising import CrowdingIncidents, HourlySnapshot, SurgeAlerts

LIVE_TABLES: dict[str, Callable[[Tables, str, str], LiveTable]] = {
    "file-intake": lambda tables, output, grain: FileIntake(tables.spark, output),
    "enriched-readings": lambda tables, output, grain: EnrichedExport(
        tables.spark, output, tables.grid, tables.weather
    ),
    "hourly-snapshot": lambda tables, output, grain: HourlySnapshot(
        tables.spark, output, tables.study_cells, grain
    ),
    "town-windows": lambda tables, output, grain: TownWindows(
        tables.spark, output, tables.grid
    ),
    "cell-status": lambda tables, output, grain: CellStatus(tables.spark, output),
    "crowding-incidents": lambda tables, output, grain: CrowdingIncidents(
        tables.spark, output, grain
    ),
    "surge-alerts": lambda tables, output, grain: SurgeAlerts(
        tables.spark, output, grain
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str,
    grain: str = "day",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the live table `name` in `output`, either once or repeatedly at the trigger interval `every`.

    In jobs where late records update stored rows, `grain` sets the granularity of the partitions a batch rewrites.
    Use days for a live stream and months for a backfill. The grain of an existing output must not change.
    """
    source_tables = Tables(spark, tables)
    live_table = LIVE_TABLES[name](source_tables, output, grain)
    if isinstance(live_table, FileIntake):
        stream_df = source_tables.stream("reading_files", files_per_batch)
    else:
        stream_df = parse_raw_readings(
            source_tables.stream("readings", files_per_batch)
        )
    live_table.start(stream_df, every).awaitTermination()
    return live_table.read()
