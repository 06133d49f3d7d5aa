"""Estimate which attraction visitors reach next, using a random walk over the estimated movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.dimensions import cell_directory, cell_outlines
from gridflow.operators.joins import lookup
from gridflow.operators.walks import TOLERANCE, walk_ends
from gridflow.session import keeps_only_result, materialize_as_table


@keeps_only_result
def next_attraction(
    movements: DataFrame,
    grid: DataFrame,
    study_cells: DataFrame,
    min_share: float = 0.01,
    tile_m: int = 12_800,
) -> DataFrame:
    """Return the visitors `leaving` each origin attraction and the `share` who reach each destination attraction next.

    An attraction is a named place within the study. `movements` are rows of `from_id, to_id, visitors`, and transition
    probabilities are proportional to `visitors` summed over all hours. A walk ends at the first attraction it reaches,
    which may be its origin. Shares sum to less than 1 if some walks never reach an attraction, and pairs below
    `min_share` are dropped.
    """
    nodes_df = materialize_as_table(_build_nodes(grid, study_cells))
    edges_df = materialize_as_table(
        movements.groupBy("from_id", "to_id")
        .agg(F.sum("visitors").alias("visitors"))
        .join(nodes_df.select(F.col("grid_id").alias("from_id"), "node"), "from_id")
        .join(
            nodes_df.select(
                F.col("grid_id").alias("to_id"), F.col("node").alias("other")
            ),
            "to_id",
        )
        .filter((F.col("node") != F.col("other")) & (F.col("visitors") > 0))
        .groupBy("node", "other")
        .agg(F.sum("visitors").alias("weight"))
    )
    is_attraction = F.col("attraction").isNotNull()
    attractions_df = (
        nodes_df.filter(is_attraction).select("node", "attraction.*").distinct()
    )
    return (
        walk_ends(
            edges_df, nodes_df.filter(~is_attraction).select("node", "x", "y"), tile_m
        )
        .filter(F.col("chance") >= min_share - TOLERANCE)
        .join(edges_df.groupBy("node").agg(F.sum("weight").alias("leaving")), "node")
        .join(attractions_df.toDF("node", "from_town", "from_place"), "node")
        .join(attractions_df.toDF("other", "to_town", "to_place"), "other")
        .select(
            "from_town",
            "from_place",
            "to_town",
            "to_place",
            "leaving",
            F.col("chance").alias("share"),
        )
    )


def _build_nodes(grid: DataFrame, study_cells: DataFrame) -> DataFrame:
    """Return `grid_id, x, y, attraction, node` for cells with an outline. An attraction's cells share one node id."""
    attraction_cells_df = (
        cell_directory(grid)
        .join(study_cells, "grid_id", "left_semi")
        .filter(F.col("place").isNotNull())
    )
    cells_df = materialize_as_table(
        cell_outlines(grid)
        .select("grid_id", F.col("ring")[0].x.alias("x"), F.col("ring")[0].y.alias("y"))
        .join(
            attraction_cells_df.select(
                "grid_id", F.struct("town", "place").alias("attraction")
            ),
            "grid_id",
            "left",
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    merged_ids_df = (
        cells_df.filter(F.col("attraction").isNotNull())
        .groupBy("attraction")
        .agg(F.min("node").alias("merged"))
    )
    return (
        lookup(cells_df, merged_ids_df, "attraction")
        .withColumn("node", F.coalesce("merged", "node"))
        .drop("merged")
    )
