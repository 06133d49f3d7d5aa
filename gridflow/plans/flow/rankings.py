"""Monthly comparisons across the grid. Each month covers every cell, so it is never sorted in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.dedupe import top_per_group
from gridflow.operators.filters import filter_active, filter_allow_list
from gridflow.operators.joins import flag_study_cells, with_town
from gridflow.operators.levels import monthly_levels, reading_month
from gridflow.operators.ordered import magnitude_block, sum_before
from gridflow.session import materialize

TOP_PLACES = 10


def top_study_places(
    readings: DataFrame, study_cells: DataFrame, grid: DataFrame
) -> DataFrame:
    """Return each month's ten busiest attractions (named places in the study area) and their previous month's rank.

    The previous rank can be outside the top ten. It is computed by counting the attractions ranked at least as high.
    """
    attractions = materialize(
        filter_active(filter_allow_list(readings, "grid_id", study_cells))
        .groupBy("grid_id", reading_month())
        .agg(F.count("*").alias("readings"), F.sum("c2").alias("total"))
        .transform(with_town, grid)
        .filter(F.col("place").isNotNull())
        .groupBy("month", "town", "place")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_c2"),
        )
    )
    # The `name` struct sorts null towns last and also serves as a null-safe join key.
    scored = attractions.withColumn(
        "name", F.struct("place", F.col("town").isNull().alias("no_town"), "town")
    )
    scored = scored.withColumn(
        "standing", F.struct((-F.col("mean_c2")).alias("score"), "name")
    )
    top = top_per_group(scored, ["month"], ["standing"], TOP_PLACES)

    # Each DataFrame broadcast below has at most ten rows per calendar month.
    lagged = scored.select(F.add_months("month", 1).alias("month"), "name", "standing")
    lagged_top = lagged.join(
        F.broadcast(top.select("month", "name")), ["month", "name"]
    ).withColumnRenamed("standing", "own")
    previous_ranks = (
        lagged.drop("name")
        .join(F.broadcast(lagged_top), "month")
        .filter(F.col("standing") <= F.col("own"))
        .groupBy("month", "name")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top.join(F.broadcast(previous_ranks), ["month", "name"], "left").select(
        "month", "rank", "town", "place", "readings", "mean_c2", "previous_rank"
    )


def flow_concentration(readings: DataFrame, study_cells: DataFrame) -> DataFrame:
    """Compute the monthly Gini coefficient of cell levels and the shares of the top decile and the study area.

    The coefficient uses ranks instead of pairwise comparisons: among `n` cells, a cell with `r` cells below it
    contributes `2r + 1 - n` times its level to half the sum of all absolute pairwise differences.
    """
    distribution = materialize(
        flag_study_cells(monthly_levels(readings), study_cells)
        .groupBy("month", "level")
        .agg(F.count("*").alias("equal"), F.count_if("in_study").alias("in_study"))
    )
    # Safe to broadcast: one row per calendar month.
    cell_counts = F.broadcast(
        distribution.groupBy("month").agg(F.sum("equal").alias("cells"))
    )
    level, n_below, n_tied, n_cells = (
        F.col(name) for name in ("level", "below", "equal", "cells")
    )
    n_outside_top_decile = n_cells - F.expr("(cells + 9) div 10")
    n_in_top_decile = F.greatest(
        F.least(n_below + n_tied - n_outside_top_decile, n_tied), F.lit(0)
    )
    total = F.sum(n_tied * level)
    return (
        sum_before(
            distribution,
            ["month"],
            "level",
            magnitude_block(level, 1024),
            "equal",
            "below",
        )
        .join(cell_counts, "month")
        .groupBy("month", "cells")
        .agg(
            total.alias("total_level"),
            (
                F.sum(n_tied * level * (2 * n_below + n_tied - n_cells))
                / (n_cells * total)
            ).alias("gini"),
            (F.sum(n_in_top_decile * level) / total).alias("top_tenth_share"),
            (F.sum(F.col("in_study") * level) / total).alias("study_share"),
        )
    )
