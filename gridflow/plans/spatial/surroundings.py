"""Neighbourhood statistics that compare each cell with adjacent cells or cells within a radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.aggregates import correlation, has_multiple_values
from gridflow.functions.geometry import doubled_box_centre
from gridflow.operators.dimensions import cell_outlines
from gridflow.operators.joins import lookup
from gridflow.operators.levels import hourly_levels, monthly_levels
from gridflow.plans.spatial.shapes import find_neighbour_pairs, find_adjacent_groups
from gridflow.session import materialize, materialize_as_table, get_shuffle_partitions


def study_catchments(
    readings: DataFrame, grid: DataFrame, study_cells: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Compute the total monthly level within `radius_m` of each study cell, and the study cell's share of it.

    Cells are bucketed into square tiles one radius wide, so only the 3x3 tiles around a cell need to be searched.
    Levels are pre-aggregated by distinct centre, so coincident cells do not cause join fan-out.
    """
    doubled_radius = 2 * radius_m
    x, y = F.col("x"), F.col("y")
    centres = materialize(
        cell_outlines(grid).select(
            "grid_id",
            doubled_box_centre(F.col("ring.x")).alias("x"),
            doubled_box_centre(F.col("ring.y")).alias("y"),
        )
    )
    study_centres = centres.join(study_cells, "grid_id", "left_semi")
    search_tiles = (
        study_centres.select("x", "y")
        .distinct()
        .withColumn(
            "column",
            F.explode(
                F.sequence(
                    F.floor(x / doubled_radius) - 1, F.floor(x / doubled_radius) + 1
                )
            ),
        )
        .withColumn(
            "row",
            F.explode(
                F.sequence(
                    F.floor(y / doubled_radius) - 1, F.floor(y / doubled_radius) + 1
                )
            ),
        )
    )
    cell_levels = materialize(monthly_levels(readings))
    centre_totals = (
        cell_levels.join(centres, "grid_id")
        .groupBy("x", "y", "month")
        .agg(F.count("*").alias("cells"), F.sum("level").alias("total_level"))
        .withColumns(
            {"column": F.floor(x / doubled_radius), "row": F.floor(y / doubled_radius)}
        )
        .withColumnsRenamed({"x": "other_x", "y": "other_y"})
    )
    dx = x - F.col("other_x")
    dy = y - F.col("other_y")
    return (
        search_tiles.join(centre_totals, ["column", "row"])
        .filter(dx * dx + dy * dy <= doubled_radius * doubled_radius)
        .groupBy("x", "y", "month")
        .agg(F.sum("cells").alias("cells"), F.sum("total_level").alias("total_level"))
        .join(study_centres, ["x", "y"])
        .join(cell_levels, ["grid_id", "month"], "left")
        .withColumn("own_share", F.zeroifnull("level") / F.col("total_level"))
        .select("grid_id", "month", "cells", "total_level", "own_share")
    )


def hot_spots(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute the monthly Getis-Ord Gi* z-score, which compares each cell and its neighbours with the global mean."""
    members, adjacency = find_adjacent_groups(cell_outlines(grid))
    cell_levels = materialize_as_table(
        monthly_levels(readings).join(members, "grid_id")
    )
    # Small enough to broadcast: one row per calendar month.
    global_stats = F.broadcast(
        cell_levels.groupBy("month").agg(
            F.count("*").alias("map_cells"),
            F.avg("level").alias("map_level"),
            F.when(has_multiple_values("level"), F.stddev_pop("level")).alias(
                "map_spread"
            ),
        )
    )
    local_stats = (
        cell_levels.groupBy("month", F.col("group").alias("neighbour_group"))
        .agg(F.count("*").alias("cells"), F.sum("level").alias("total"))
        .join(adjacency, "neighbour_group")
        .groupBy("month", "group")
        .agg(
            F.sum("cells").alias("local_cells"),
            (F.sum("total") / F.sum("cells")).alias("local_level"),
        )
    )
    k, n = F.col("local_cells"), F.col("map_cells")
    z_score = F.try_divide(
        k * (F.col("local_level") - F.col("map_level")),
        F.col("map_spread") * F.sqrt(F.try_divide(k * (n - k), n - 1)),
    )
    return (
        lookup(cell_levels, local_stats, ["month", "group"], "inner")
        .join(global_stats, "month")
        .select(
            "month",
            "grid_id",
            "level",
            "local_cells",
            "local_level",
            z_score.alias("z_score"),
        )
    )


def neighbour_lead_lag(
    readings: DataFrame, grid: DataFrame, max_lag_hours: int = 2, min_hours: int = 5
) -> DataFrame:
    """Correlate each cell's hourly level with each neighbour's level 0 to `max_lag_hours` hours later.

    A lead for one cell is a lag for the other, so each pair is computed once at positive and negative lags and then
    emitted in both directions.
    """
    hourly = materialize(hourly_levels(readings))
    pairs = _orient_pairs_by_degree(find_neighbour_pairs(cell_outlines(grid)))
    lag = F.col("lag_hours")
    symmetric_pairs = F.stack(F.lit(2), "guest", "host", lag, "host", "guest", -lag)
    return (
        _join_lagged_levels(hourly, pairs, max_lag_hours)
        .groupBy("host", "guest", "lag_hours")
        .agg(
            F.count("*").alias("hours"),
            correlation("level", "host_level").alias("correlation"),
        )
        .filter(F.col("hours") >= min_hours)
        .select(
            symmetric_pairs.alias("grid_id", "neighbour_id", "lag_hours"),
            "hours",
            "correlation",
        )
        .filter(lag >= 0)
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Return each neighbour pair once, with the lower-degree cell as `host` and the other as `guest` to limit skew."""
    degree, neighbour_degree = (
        F.count("*").over(Window.partitionBy(key))
        for key in ("grid_id", "neighbour_id")
    )
    return (
        pairs.withColumn("theirs", neighbour_degree)
        .withColumn("ours", degree)
        .filter("ours > theirs OR ours = theirs AND grid_id > neighbour_id")
        .select(F.col("grid_id").alias("guest"), F.col("neighbour_id").alias("host"))
    )


def _join_lagged_levels(
    hourly: DataFrame, pairs: DataFrame, max_lag_hours: int
) -> DataFrame:
    """Pair each `guest` level with the `host_level` `lag_hours` later, up to `max_lag_hours` in either direction.

    Only the `guest` rows are reshuffled, once for all lags. They are co-partitioned and sorted with the `host` rows,
    then matched with a range window. Joining on the hour would spread each pair across all partitions and require
    another shuffle to aggregate.
    """
    num_partitions = get_shuffle_partitions(hourly.sparkSession)
    by_cell = hourly.repartition(num_partitions, "grid_id")
    guest_levels = by_cell.join(pairs, F.col("grid_id") == F.col("guest")).select(
        "host", "guest", "hour", "level"
    )
    host_levels = by_cell.select(
        F.col("grid_id").alias("host"), F.lit(None).alias("guest"), "hour", "level"
    )
    is_host = F.col("guest").isNull()
    lag_window = (
        Window.partitionBy("host")
        .orderBy("hour")
        .rangeBetween(-max_lag_hours, max_lag_hours)
    )
    return (
        guest_levels.repartition(num_partitions, "host")
        .unionByName(host_levels)
        .withColumn(
            "nearby",
            F.collect_list(F.when(is_host, F.struct("hour", "level"))).over(lag_window),
        )
        .filter(~is_host)
        .select(
            "host",
            "guest",
            "hour",
            "level",
            F.inline("nearby").alias("host_hour", "host_level"),
        )
        .withColumn("lag_hours", (F.col("host_hour") - F.col("hour")).cast("int"))
    )
