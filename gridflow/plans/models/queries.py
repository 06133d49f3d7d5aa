"""Entry points that run the models on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.models import (
    cell_types,
    effects,
    forecast,
    imputation,
    segments,
    visitor_index,
)
from gridflow.sources.tables import Tables


def cluster_cell_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the cells into four types by their time-of-day activity profile."""
    return cell_types.cluster_cell_profiles(Tables(spark, folder).readings)


def forecast_hourly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the hourly levels of the study's last two months."""
    tables = Tables(spark, folder)
    return forecast.forecast_hourly_flow(
        tables.readings, tables.weather, tables.holidays
    )


def predict_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether a cell will be crowded in the next hour."""
    tables = Tables(spark, folder)
    return forecast.predict_crowding(tables.readings, tables.weather, tables.holidays)


def flow_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of temperature, rain, weekends and holidays on each town's visitor numbers."""
    tables = Tables(spark, folder)
    return effects.fit_town_effects(
        tables.readings, tables.grid, tables.weather, tables.holidays
    )


def impute_remaining_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the counts of remaining terminals, using the last two months as a holdout set."""
    return imputation.impute_remaining_terminals(Tables(spark, folder).readings)


def visitor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Model each cell's visitors as a mixture of eight segments."""
    return segments.visitor_segments(Tables(spark, folder).readings)


def town_visitor_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily visitor index per town, adjusted for which cells reported and at which hours."""
    tables = Tables(spark, folder)
    return visitor_index.town_visitor_index(tables.readings, tables.grid)
