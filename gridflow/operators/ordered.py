"""Order-dependent operators: cumulative aggregates, run numbering and exact quantiles.

A plain window sorts each group in a single task. The cumulative aggregates and quantiles here range-partition each
group into blocks instead, so only one summary row per block is combined across the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridflow.operators.columns import union_by_name
from gridflow.operators.joins import lookup
from gridflow.session import materialize, materialize_as_table


def max_before(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, value: str, name: str
) -> DataFrame:
    """Add column `name` with the maximum `value` over the group's preceding rows, or null for its first row.

    `block` must be non-decreasing in `order`. It may be null for all rows of a group too small to need splitting.
    """
    return _aggregate_preceding(
        df, keys, order, block, F.max(value), F.max, F.greatest, name
    )


def sum_before(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, value: str, name: str
) -> DataFrame:
    """Add column `name` with the sum of `value` over the group's preceding rows, or 0 for its first row.

    See `max_before` for the requirements on `block`.
    """
    return _aggregate_preceding(
        df, keys, order, block, F.sum(value), F.sum, _add_skipping_nulls, name
    )


def _add_skipping_nulls(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    row_agg: Column,
    block_agg: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    with_block = df.withColumn("_block", block)
    block_prefixes = (
        with_block.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(row_agg.alias("_summary"))
        .select(
            *keys,
            "_block",
            block_agg("_summary")
            .over(preceding_rows_window(keys, "_block"))
            .alias("_carried"),
        )
    )
    return (
        with_block.withColumn(
            "_within", row_agg.over(preceding_rows_window([*keys, "_block"], order))
        )
        .join(block_prefixes, [*keys, "_block"], "left")
        .withColumn(name, combine(F.col("_within"), F.col("_carried")))
        .drop("_block", "_within", "_carried")
    )


def preceding_rows_window(keys: Sequence[str], *order: str) -> WindowSpec:
    """Return a window over all preceding rows of the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_runs(
    df: DataFrame, series: WindowSpec, continues: Column, name: str = "run"
) -> DataFrame:
    """Add a run number that increments at each row of the `series` window where `continues` is false or null."""
    cumulative_window = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn(name, F.when(continues, 0).otherwise(1))
    return flagged.withColumn(name, F.sum(name).over(cumulative_window))


def magnitude_block(value: Column, blocks_per_doubling: int) -> Column:
    """Return a log-scale block number for a positive `value`, with `blocks_per_doubling` blocks per power of two."""
    return F.floor(F.log2(value) * blocks_per_doubling)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    blocks: int = 16_384,
) -> DataFrame:
    """Return exact nearest-rank percentiles for each group as `keys, size, percent, value`.

    Values must be positive and keys non-null. Instead of sorting each group, a histogram locates the block containing
    each target rank. A block with a single distinct value resolves the percentile, which is typical for counts. Any
    other block is split into `blocks` narrower ones in another pass.
    """
    value_col = F.col(value)
    block_stats = [
        F.count("*").alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    histogram = (
        df.groupBy(*keys, magnitude_block(value_col, blocks).alias("block"))
        .agg(*block_stats)
        .withColumn("size", F.sum("rows").over(Window.partitionBy(*keys)))
        .transform(_count_preceding_block_rows, keys)
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("position", F.expr("(size * percent + 99) div 100"))
    )
    resolved = []
    while True:
        target_blocks = materialize(
            histogram.withColumn("position", F.col("position") - F.col("before"))
            .filter(F.col("position").between(1, F.col("rows")))
            .select(*keys, "size", "percent", "position", "low", "high")
        )
        resolved.append(target_blocks.filter(F.col("low") == F.col("high")))
        unresolved = target_blocks.filter(F.col("low") < F.col("high"))
        if unresolved.isEmpty():
            return union_by_name(resolved).select(
                *keys, "size", "percent", F.col("low").alias("value")
            )
        sub_block = F.floor(
            (value_col - F.col("low")) / (F.col("high") - F.col("low")) * blocks
        )
        histogram = (
            lookup(df, materialize_as_table(unresolved), keys, "inner")
            .filter(value_col.between(F.col("low"), F.col("high")))
            .groupBy(*keys, "size", "percent", "position", sub_block.alias("block"))
            .agg(*block_stats)
            .transform(_count_preceding_block_rows, [*keys, "percent"])
        )


def _count_preceding_block_rows(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    return histogram.withColumn(
        "before", F.zeroifnull(F.sum("rows").over(preceding_rows_window(keys, "block")))
    )
