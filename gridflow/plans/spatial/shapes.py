"""Derive areas, adjacency and GeoJSON features from cell outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.geometry import ring_moments
from gridflow.operators.dimensions import cell_outlines, cell_shapes
from gridflow.operators.joins import lookup
from gridflow.operators.levels import aggregate_levels, monthly_levels
from gridflow.session import materialize_as_table, get_shuffle_partitions

# Target cells per salt bucket in the vertex self-join. Each pair of buckets gets its own join key to limit skew.
CELLS_PER_SLICE = 256


def _explode_vertices(outlines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `grid_id, *extra_cols, x, y` for each cell vertex, with the number of `cells` that share it."""
    vertices = materialize_as_table(
        outlines.select("grid_id", *extra_cols, F.inline(F.array_distinct("ring")))
    )
    return lookup(
        vertices,
        vertices.groupBy("x", "y").agg(F.count("*").alias("cells")),
        ["x", "y"],
        "inner",
    )


def _self_join_on_vertices(vertices: DataFrame, *extra_cols: str) -> DataFrame:
    num_buckets = F.ceil(F.col("cells") / CELLS_PER_SLICE).cast("int")
    salt = F.pmod(F.hash("grid_id"), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = vertices.filter(F.col("cells") > 1).select(
        "x", "y", salt, all_salts, "grid_id", *extra_cols
    )
    right_cols = ["neighbour_id", *(f"neighbour_{name}" for name in extra_cols)]
    join_keys = ["x", "y", "ours", "theirs"]
    return (
        salted.toDF(*join_keys, "grid_id", *extra_cols)
        .repartition(get_shuffle_partitions(vertices.sparkSession), *join_keys)
        .join(
            salted.toDF("x", "y", "theirs", "ours", *right_cols).hint("shuffle_hash"),
            join_keys,
        )
        .filter(F.col("grid_id") != F.col("neighbour_id"))
        .groupBy("grid_id", *extra_cols, *right_cols)
        .agg(F.count("*").alias("shared_vertices"))
    )


def find_neighbour_pairs(outlines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `grid_id, neighbour_id, shared_vertices` for cells that share a vertex, in both directions.

    Uses an equi-join on vertices, salted to spread the pairs of a skewed vertex across tasks. Each column in
    `extra_cols` is returned for both cells, with the neighbour's value as `neighbour_<name>`.
    """
    return _self_join_on_vertices(_explode_vertices(outlines, *extra_cols), *extra_cols)


def find_adjacent_groups(outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return group membership (`grid_id, group`) and adjacency (`group, neighbour_group`), including self-loops.

    Cells with identical shared vertices have the same neighbours and form a group, identified by its minimum cell id.
    Neighbour sums can then be computed per group, which avoids pairwise joins between coincident cells.
    """
    shared_vertices = F.sort_array(
        F.collect_list(F.when(F.col("cells") > 1, F.struct("x", "y", "cells")))
    )
    rings = materialize_as_table(
        _explode_vertices(outlines)
        .groupBy("grid_id")
        .agg(shared_vertices.alias("shared"))
    )
    groups = (
        rings.filter(F.size("shared") > 0)
        .groupBy("shared")
        .agg(F.min("grid_id").alias("group"))
    )
    members = lookup(rings, groups, "shared").select(
        "grid_id", F.coalesce("group", "grid_id").alias("group")
    )
    pairs = _self_join_on_vertices(
        groups.select(F.col("group").alias("grid_id"), F.inline("shared"))
    ).drop("shared_vertices")
    return members, pairs.union(
        members.filter(F.col("grid_id") == F.col("group"))
    ).toDF("group", "neighbour_group")


def cell_neighbours(grid: DataFrame) -> DataFrame:
    """Return all pairs of adjacent cells with a `same_town` flag, which is null if either town is unknown."""
    same_town = F.col("town") == F.col("neighbour_town")
    return find_neighbour_pairs(cell_outlines(grid), "town").select(
        "grid_id", "neighbour_id", "shared_vertices", same_town.alias("same_town")
    )


def cell_density(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute each cell's area, centroid, level and roaming terminals per square kilometre."""
    area2, x6, y6 = (
        F.col(f"moments.{name}").cast("double") for name in ("area2", "x6", "y6")
    )
    return (
        cell_shapes(grid)
        .withColumn("moments", ring_moments(F.col("ring")))
        .select(
            "grid_id",
            (F.abs(area2) / 2).alias("area_m2"),
            F.try_divide(x6, 3 * area2).alias("centre_x"),
            F.try_divide(y6, 3 * area2).alias("centre_y"),
        )
        .join(
            aggregate_levels(readings).withColumnRenamed("level", "mean_c2"),
            "grid_id",
            "left",
        )
        .withColumn("per_km2", F.try_divide(F.col("mean_c2") * 1_000_000, "area_m2"))
    )


def build_map_features(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the monthly level, coordinates and serialized GeoJSON feature of each cell with an outline."""
    return (
        monthly_levels(readings)
        .withColumnRenamed("level", "mean_c2")
        .join(cell_outlines(grid), "grid_id")
        .select(
            "month",
            "grid_id",
            "town",
            "mean_c2",
            F.col("ring.x").alias("xs"),
            F.col("ring.y").alias("ys"),
        )
        .withColumn(
            "feature", F.to_json(geojson_feature(), {"ignoreNullFields": "false"})
        )
    )


def geojson_feature() -> Column:
    """Build a GeoJSON feature struct from a `build_map_features` row. Coordinates remain in metres."""
    ring = F.zip_with("xs", "ys", lambda x, y: F.array(x, y))
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
        ).alias("geometry"),
        F.struct("grid_id", "month", "town", "mean_c2").alias("properties"),
    )
