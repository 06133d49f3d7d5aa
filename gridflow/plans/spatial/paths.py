"""Graph queries over cell adjacency that traverse paths of arbitrary length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.geometry import vertex_id
from gridflow.operators.dimensions import cell_outlines
from gridflow.operators.graph import connected_components, nearest_sources
from gridflow.operators.harmonic import harmonic_fill
from gridflow.operators.joins import lookup
from gridflow.operators.levels import CROWDED_LEVEL, aggregate_levels, monthly_levels
from gridflow.plans.spatial.shapes import find_adjacent_groups
from gridflow.session import materialize, materialize_as_table


def assign_cell_blocks(
    grid: DataFrame, tile_m: int = 25_600, block_points: int = 200_000
) -> DataFrame:
    """Return `grid_id, ring, node, block` for each cell with an outline, as input for the graph operators.

    A block is a square map tile, split by hash if its outlines exceed `block_points` points. Node ids are
    non-negative; negative ids are reserved for polygon vertices.
    """
    corner = F.col("ring")[0]
    tile = F.xxhash64(F.floor(corner.x / tile_m), F.floor(corner.y / tile_m))
    tiled_cells = materialize(
        cell_outlines(grid).select(
            "grid_id",
            "ring",
            F.monotonically_increasing_id().alias("node"),
            tile.alias("tile"),
        )
    )
    block_counts = tiled_cells.groupBy("tile").agg(
        F.ceil(F.sum(F.array_size("ring")) / block_points).alias("parts")
    )
    block = F.xxhash64("tile", F.pmod(F.hash("grid_id"), "parts"))
    return tiled_cells.join(block_counts, "tile").select(
        "grid_id", "ring", "node", block.alias("block")
    )


def _build_cell_vertex_edges(cells: DataFrame, *keys: str) -> DataFrame:
    """Build a bipartite graph of cells and their shared vertices, in which neighbours are two edges apart.

    Unlike neighbour pairs, the edge count stays linear in the outline size however many cells share a vertex.
    """
    vertex = -1 - vertex_id(F.col("x"), F.col("y"))
    incidence = cells.select(
        *keys, "node", "block", F.inline(F.array_distinct("ring"))
    ).withColumn("other", vertex)
    vertices = incidence.groupBy(*keys, "other").agg(
        F.min("block").alias("other_block"), F.count("*").alias("cells")
    )
    edge_cols = ("node", "block", "other", "other_block")
    reverse_edge = F.struct(
        *(
            F.col(old).alias(new)
            for old, new in zip(edge_cols[2:] + edge_cols[:2], edge_cols)
        )
    )
    edges = incidence.join(vertices.filter(F.col("cells") > 1), [*keys, "other"])
    return materialize(
        edges.select(*keys, F.inline(F.array(F.struct(*edge_cols), reverse_edge)))
    )


def crowd_zones(
    readings: DataFrame, cells: DataFrame, crowded_level: float = CROWDED_LEVEL
) -> DataFrame:
    """Group each month's crowded cells into connected components, each identified by its minimum cell id.

    `cells` is the output of `assign_cell_blocks`.
    """
    crowded_cells = materialize(
        monthly_levels(readings)
        .filter(F.col("level") >= crowded_level)
        .join(cells, "grid_id")
    )
    labels = connected_components(
        _build_cell_vertex_edges(crowded_cells, "month"), ["month"]
    )
    members = materialize(
        crowded_cells.join(labels, ["month", "node"], "left").select(
            "month",
            "grid_id",
            "level",
            F.coalesce("component", "node").alias("component"),
        )
    )
    zones = members.groupBy("month", "component").agg(
        F.min("grid_id").alias("zone_id"),
        F.count("*").alias("zone_cells"),
        F.sum("level").alias("zone_level"),
    )
    return members.join(zones, ["month", "component"]).drop("component")


def steps_to_study_area(
    readings: DataFrame, cells: DataFrame, study_cells: DataFrame
) -> DataFrame:
    """Return each cell's nearest study cell, the hop count to it, and the cell's own level.

    `cells` is the output of `assign_cell_blocks`.
    """
    sources = cells.join(study_cells, "grid_id", "left_semi").withColumnRenamed(
        "grid_id", "source"
    )
    return (
        cells.join(
            nearest_sources(_build_cell_vertex_edges(cells), sources), "node", "left"
        )
        .select(
            "grid_id",
            (F.col("steps") / 2).cast("int").alias("steps"),
            F.col("source").alias("nearest_study_id"),
        )
        .join(
            aggregate_levels(readings).withColumnRenamed("level", "mean_c2"),
            "grid_id",
            "left",
        )
    )


def fill_silent_cells(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell's level, imputing missing values as the mean of its neighbours' observed or imputed levels.

    `cells` is the output of `assign_cell_blocks`. Cells with no path to an observed cell keep a null level.
    Unobserved cells in the same `find_adjacent_groups` group must all get the same level, so they are collapsed into
    a single node, as are the group's observed cells.
    """
    members, adjacency = find_adjacent_groups(cells)
    levels = materialize_as_table(
        cells.drop("ring")
        .join(members, "grid_id")
        .join(aggregate_levels(readings), "grid_id", "left")
    )
    nodes = levels.groupBy("group", F.isnull("level").alias("silent")).agg(
        F.min("block"), F.count("*"), F.avg("level")
    )
    unobserved_nodes = nodes.filter("silent").toDF(
        "node", "silent", "block", "cells", "level"
    )
    edges = (
        adjacency.toDF("node", "other")
        .join(unobserved_nodes, "node")
        .join(
            nodes.drop("silent").toDF("other", "other_block", "other_cells", "known"),
            "other",
        )
        .filter((F.col("node") != F.col("other")) | F.col("known").isNotNull())
        .select(
            "node",
            "block",
            "other",
            "other_block",
            "known",
            F.expr("double(cells) * other_cells AS weight"),
        )
    )
    estimates = harmonic_fill(materialize_as_table(edges)).withColumnRenamed(
        "node", "group"
    )
    return lookup(levels, estimates, "group").select(
        "grid_id",
        F.col("level").isNotNull().alias("observed"),
        F.coalesce("level", "value").alias("level"),
    )
