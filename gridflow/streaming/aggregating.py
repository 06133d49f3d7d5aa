"""Streaming aggregations where a micro-batch updates keys across the whole table. Each batch writes only its delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridflow.functions.aggregates import null_if_negative
from gridflow.operators.dedupe import first_per_group
from gridflow.operators.dimensions import cell_directory
from gridflow.operators.filters import filter_active, filter_by_roaming_count
from gridflow.operators.joins import lookup
from gridflow.sources.merged_table import LayeredTable
from gridflow.streaming.live import LiveTable, for_each_batch


class CellStatus(LiveTable):
    """Each cell's latest reading by `clock_time`, and its all-time peak.

    Aggregates are kept in Spark's state store, and each batch emits only the updated cells. The current row for a
    cell is the stored row with the highest reading count.
    """

    SCHEMA = (
        "grid_id long, readings long, last_time timestamp_ntz, last_c2 double, last_d1 string, "
        "peak_c2 double, peak_time timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = LayeredTable(
            spark,
            folder,
            self.SCHEMA,
            lambda df: first_per_group(df, ["grid_id"], F.desc("readings")),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status_df = (
            filter_by_roaming_count(stream_df, F.col("c2") >= 0)
            .groupBy("grid_id")
            .agg(
                F.count("*").alias("readings"),
                F.max(F.struct("clock_time", "record_id", "c2", "d1")).alias("last"),
                F.min(
                    F.struct((-F.col("c2")).alias("depth"), "clock_time", "c2")
                ).alias("peak"),
            )
            .select(
                "grid_id",
                "readings",
                F.col("last.clock_time").alias("last_time"),
                F.col("last.c2").alias("last_c2"),
                F.col("last.d1").alias("last_d1"),
                F.col("peak.c2").alias("peak_c2"),
                F.col("peak.clock_time").alias("peak_time"),
            )
        )
        return for_each_batch(status_df, self._store).outputMode("update")

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._table.is_last(batch_id):
            # A replayed batch is already written, but must still be executed to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._table.add(batch_id, updates_df)


class TownWindows(LiveTable):
    """Per-town metrics over three-hour sliding windows that start on every hour.

    Lateness is unbounded, so windows could never be evicted from a state store. Each batch writes partial aggregates
    instead, which also allows the grid join to be salted according to that batch's skew.
    """

    SCHEMA = "town string, window_start timestamp_ntz, readings long, total_c2 double, max_c2 double, entries double"

    def __init__(self, spark: SparkSession, folder: str, grid: DataFrame) -> None:
        super().__init__(spark, folder)
        self._towns = cell_directory(grid).drop("place")
        self._sums = LayeredTable(spark, folder, self.SCHEMA, self._add_up)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            filter_active(stream_df).select(
                "record_id", "grid_id", "clock_time", "c2", "c7"
            ),
            self._store,
        )

    def read(self) -> DataFrame:
        mean = F.col("total_c2") / F.col("readings")
        return (
            self._sums.read()
            .withColumn("total_c2", mean)
            .withColumnRenamed("total_c2", "mean_c2")
        )

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        windowed_df = lookup(readings, self._towns, "grid_id").select(
            "town",
            F.window("clock_time", "3 hours", "1 hour").start,
            F.lit(1),
            "c2",
            "c2",
            null_if_negative("c7"),
        )
        self._sums.add(batch_id, self._add_up(windowed_df.toDF(*self._sums.columns)))

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("readings", "total_c2"))
        other_exprs = F.max("max_c2").alias("max_c2"), F.sum("entries").alias("entries")
        return partials_df.groupBy("town", "window_start").agg(*sum_exprs, *other_exprs)
