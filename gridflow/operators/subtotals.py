"""Multi-level aggregation using grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtotals(
    df: DataFrame, levels: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` for each grouping set in `levels`. The first set must include every key.

    The `level` column contains the names of the row's grouping keys joined with `_`, or `all` for the grand total.
    Keys outside the row's grouping set are null.
    """
    keys = levels[0]
    grouping_label = F.concat_ws(
        "_", *(F.when(F.grouping(key) == 0, key) for key in keys)
    )
    totals = df.groupingSets(levels, *keys).agg(
        grouping_label.alias("level"), *aggregates
    )
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level"))
    return totals.select(level.alias("level"), *totals.drop("level").columns)
