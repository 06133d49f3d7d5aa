"""Deduplication and top-N selection per group.

Spark applies a filter on `row_number` both before and after the shuffle, so each map task shuffles at most
`n` rows per group regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import hour_number
from gridflow.operators.columns import named


def top_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order`, with a 1-based row number in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: str | Column
) -> DataFrame:
    """Return the first row of each group sorted by `order`."""
    return top_per_group(df, keys, [order], 1, "_rank").drop("_rank")


def first_per_hour(
    df: DataFrame, keys: Sequence[str], time: str, order: str | Column
) -> DataFrame:
    """Return the first row per key and clock hour, preserving its original timestamp.

    Rows are ranked by `order`, usually arrival order, rather than by time. Null timestamps form one group per key.
    """
    return first_per_group(df, [*keys, hour_number(named(time))], order)


def current_readings(
    readings: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings by cell and clock time, keeping the record that arrived last.

    Pass the input's `partition_cols` to avoid a shuffle. They must be functionally dependent on cell and clock time.
    """
    keys = list(dict.fromkeys([*partition_cols, "grid_id", "clock_time"]))
    return first_per_group(readings, keys, F.desc("record_id"))
