"""Entry points that run the spatial reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.spatial import (
    attractions,
    jobs,
    movements,
    paths,
    shapes,
    surroundings,
)
from gridflow.session import run_folder
from gridflow.sources.tables import Tables


def cell_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's area, centroid and visitor density."""
    tables = Tables(spark, folder)
    return shapes.cell_density(tables.readings, tables.grid)


def cell_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """List all pairs of adjacent cells."""
    return shapes.cell_neighbours(Tables(spark, folder).grid)


def export_map_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export one GeoJSON layer per month."""
    return jobs.export_map_layers(spark, folder, run_folder(spark, "map-layers"))


def study_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the visitor levels within 500 metres of each study cell."""
    tables = Tables(spark, folder)
    return surroundings.study_catchments(
        tables.readings, tables.grid, tables.study_cells
    )


def hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly hot spot scores that compare each cell's neighbourhood with the global mean."""
    tables = Tables(spark, folder)
    return surroundings.hot_spots(tables.readings, tables.grid)


def neighbour_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each cell's level with its neighbours' at lags of up to two hours."""
    tables = Tables(spark, folder)
    return surroundings.neighbour_lead_lag(tables.readings, tables.grid)


def crowd_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent crowded cells into monthly zones."""
    tables = Tables(spark, folder)
    return paths.crowd_zones(tables.readings, paths.assign_cell_blocks(tables.grid))


def steps_to_study_area(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's nearest study cell by hop count."""
    tables = Tables(spark, folder)
    return paths.steps_to_study_area(
        tables.readings, paths.assign_cell_blocks(tables.grid), tables.study_cells
    )


def fill_silent_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the levels of unobserved cells from their neighbours."""
    tables = Tables(spark, folder)
    return paths.fill_silent_cells(
        tables.readings, paths.assign_cell_blocks(tables.grid)
    )


def visitor_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hourly flow of visitors from each cell to each neighbour."""
    tables = Tables(spark, folder)
    return movements.visitor_movements(tables.readings, tables.grid)


def town_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly flow of visitors across each town border."""
    tables = Tables(spark, folder)
    return movements.town_movements(tables.readings, tables.grid)


def distinct_visitor_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each attraction's daily distinct visitors and mean dwell time."""
    tables = Tables(spark, folder)
    return movements.distinct_visitor_estimate(
        tables.readings, tables.grid, tables.study_cells
    )


def next_attraction(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which attraction visitors reach next after leaving each attraction."""
    tables = Tables(spark, folder)
    moves = movements.visitor_movements(tables.readings, tables.grid)
    return attractions.next_attraction(moves, tables.grid, tables.study_cells)
