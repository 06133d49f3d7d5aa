"""Streaming jobs where late records can retract or merge existing rows.

Their state has one row per cell and hour and can never expire, so it is too large for a state store. It is kept in
partitioned tables instead: each batch is reduced first, and only the affected partitions are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridflow.functions.times import floor_to_hour, hours, minute_interval, slot_number
from gridflow.operators.dedupe import first_per_group
from gridflow.operators.filters import (
    filter_active,
    filter_by_roaming_count,
    filter_allow_list,
    filter_located,
)
from gridflow.operators.levels import CROWDED_LEVEL
from gridflow.operators.ordered import preceding_rows_window, number_runs
from gridflow.sources.merged_table import MergedTable, partition_by_period
from gridflow.streaming.live import LiveTable, cached, for_each_batch


class HourlySnapshot(LiveTable):
    """The first record to arrive for each study cell and hour, if its roaming count is positive.

    Other first records are still stored, but filtered out on read, so that later records cannot replace them.
    """

    SCHEMA = (
        "grid_id long, hour_start timestamp_ntz, record_id long, clock_time timestamp_ntz, "
        "c2 double, c4 double, c7 double, d1 string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study_cells: DataFrame,
        grain: str = "day",
    ) -> None:
        super().__init__(spark, folder)
        self._study_cells = study_cells
        self._firsts = MergedTable(
            spark, folder, self.SCHEMA, partition_by_period("hour_start", grain)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records = filter_located(stream_df).withColumn(
            "hour_start", floor_to_hour(F.col("clock_time"))
        )
        return for_each_batch(records.select(*self._firsts.columns), self._merge)

    def read(self) -> DataFrame:
        return self._firsts.read().filter(F.col("c2") > 0)

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        def merge_first_records(existing_df: DataFrame) -> DataFrame:
            return first_per_group(
                existing_df.unionByName(study_records),
                ["grid_id", "hour_start"],
                "record_id",
            )

        with cached(
            filter_allow_list(records, "grid_id", self._study_cells)
        ) as study_records:
            self._firsts.revise(batch_id, study_records, merge_first_records)


class CrowdingIncidents(LiveTable):
    """Each cell's crowded readings, sessionized into incidents. A gap of `gap_minutes` or more starts a new one."""

    SCHEMA = "grid_id long, first_time timestamp_ntz, last_time timestamp_ntz, readings long, peak_c2 double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grain: str = "day",
        gap_minutes: int = 45,
    ) -> None:
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._incidents = MergedTable(
            spark, folder, self.SCHEMA, partition_by_period("first_time", grain)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        crowded_df = filter_by_roaming_count(
            stream_df, F.col("c2") >= CROWDED_LEVEL
        ).select("grid_id", "clock_time", "c2")
        return for_each_batch(crowded_df, self._merge)

    def read(self) -> DataFrame:
        return self._incidents.read()

    def _merge(self, crowded_df: DataFrame, batch_id: int) -> None:
        # Readings in the same gap-sized time bucket always share a session, which bounds the partial sessions per cell.
        partial_sessions = (
            crowded_df.groupBy(
                "grid_id", slot_number(F.col("clock_time"), self._gap_minutes)
            )
            .agg(
                F.min("clock_time").alias("first_time"),
                F.max("clock_time").alias("last_time"),
                F.count("*").alias("readings"),
                F.max("c2").alias("peak_c2"),
            )
            .select(*self._incidents.columns)
        )
        with cached(partial_sessions):
            affected_df = partial_sessions.unionByName(
                self._stored_near(partial_sessions)
            )
            self._incidents.revise(
                batch_id,
                affected_df,
                lambda existing_df: self._string_together(
                    existing_df.unionByName(partial_sessions)
                ),
            )

    def _stored_near(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the stored incidents that could merge with `partial_sessions`, however long ago they started."""
        gap = minute_interval(self._gap_minutes)
        time_bounds = partial_sessions.groupBy("grid_id").agg(
            (F.min("first_time") - gap).alias("after"),
            (F.max("last_time") + gap).alias("before"),
        )
        overlaps_bounds = (F.col("last_time") > F.col("after")) & (
            F.col("first_time") < F.col("before")
        )
        # Use the earliest bound as a literal so that predicate pushdown can skip files of old incidents.
        (lower_bound,) = time_bounds.agg(F.min("after").cast("string")).first()
        recent_df = self._incidents.read().filter(
            F.col("last_time") > F.lit(lower_bound).cast("timestamp_ntz")
        )
        return (
            recent_df.join(time_bounds, "grid_id")
            .filter(overlaps_bounds)
            .drop("after", "before")
        )

    def _string_together(self, partial_sessions: DataFrame) -> DataFrame:
        order_cols = ["first_time", "last_time"]
        gap = F.col("first_time") - F.max("last_time").over(
            preceding_rows_window(["grid_id"], *order_cols)
        )
        return (
            number_runs(
                partial_sessions,
                Window.partitionBy("grid_id").orderBy(*order_cols),
                gap < minute_interval(self._gap_minutes),
            )
            .groupBy("grid_id", "run")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("readings").alias("readings"),
                F.max("peak_c2").alias("peak_c2"),
            )
        )


class SurgeAlerts(LiveTable):
    """Alerts for hours in which a cell's level reaches both `min_level` and `factor` times the previous hour's."""

    TOTALS_SCHEMA = (
        "grid_id long, hour_start timestamp_ntz, readings long, total double"
    )
    SCHEMA = "grid_id long, hour_start timestamp_ntz, level double, previous_level double, ratio double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grain: str = "day",
        min_level: float = 50,
        factor: float = 2,
    ) -> None:
        super().__init__(spark, folder)
        self._min_level = min_level
        self._factor = factor
        partitioning = partition_by_period("hour_start", grain)
        self._totals = MergedTable(
            spark, f"{folder}/totals", self.TOTALS_SCHEMA, partitioning
        )
        self._alerts = MergedTable(spark, f"{folder}/alerts", self.SCHEMA, partitioning)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        readings = filter_active(stream_df).select(
            "grid_id", floor_to_hour(F.col("clock_time")).alias("hour_start"), "c2"
        )
        return for_each_batch(readings, self._merge)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _merge(self, readings: DataFrame, batch_id: int) -> None:
        key_cols = ["grid_id", "hour_start"]
        batch_totals = readings.groupBy(*key_cols).agg(
            F.count("*").alias("readings"), F.sum("c2").alias("total")
        )

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(batch_totals).groupBy(*key_cols)
            return grouped.agg(
                F.sum("readings").alias("readings"), F.sum("total").alias("total")
            )

        # An updated hour affects its own alert and the next hour's, and its own alert depends on the previous hour.
        adjacent_hours = F.explode(
            F.array(*(F.col("hour_start") + hours(offset) for offset in (-1, 0, 1)))
        )
        with cached(batch_totals):
            partitions = self._totals.partitions_of(
                batch_totals.select(adjacent_hours.alias("hour_start"))
            )
            self._totals.revise(batch_id, partitions, merge_totals)
            self._alerts.revise(
                batch_id,
                partitions,
                lambda existing_df: self._judge_again(
                    existing_df, batch_totals, partitions
                ),
            )

    def _judge_again(
        self, alerts: DataFrame, updates_df: DataFrame, partitions: list
    ) -> DataFrame:
        """Return `alerts` with each hour in `updates_df` and the following hour recomputed.

        Other alerts are kept unchanged, because the previous hour they depend on may be outside `partitions`.
        """
        key_cols = ["grid_id", "hour_start"]
        hour_start = F.col("hour_start")
        affected_keys = updates_df.select(
            "grid_id",
            F.explode(F.array(hour_start, hour_start + hours(1))).alias("hour_start"),
        )
        cell_window = Window.partitionBy("grid_id").orderBy("hour_start")
        is_consecutive = F.lag(hour_start).over(cell_window) == hour_start - hours(1)
        level = F.col("level")
        previous_level = F.col("previous_level")
        recomputed_alerts = (
            self._totals.read(partitions)
            .select(*key_cols, (F.col("total") / F.col("readings")).alias("level"))
            .withColumn(
                "previous_level", F.when(is_consecutive, F.lag(level).over(cell_window))
            )
            .filter(
                (level >= self._min_level) & (level >= self._factor * previous_level)
            )
            .withColumn("ratio", level / previous_level)
        )
        return (
            alerts.join(affected_keys, key_cols, "left_anti")
            .unionByName(recomputed_alerts)
            .dropDuplicates(key_cols)
        )
