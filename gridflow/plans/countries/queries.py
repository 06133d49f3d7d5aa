"""Entry points that run the country reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.countries import presence, together
from gridflow.sources.tables import Tables


def country_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List all spelling variants of each country."""
    return presence.country_spellings(Tables(spark, folder).readings)


def country_month_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each country's coverage and list position by month."""
    return presence.country_month_presence(Tables(spark, folder).readings)


def top_countries_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five countries in each town."""
    tables = Tables(spark, folder)
    return presence.top_countries_per_town(tables.readings, tables.grid)


def leading_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each cell's leading country, with validity periods."""
    return presence.leading_country_history(Tables(spark, folder).readings)


def country_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for country pairs."""
    return together.country_pairs(Tables(spark, folder).readings)


def frequent_country_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all country itemsets with at least 2% support."""
    return together.frequent_country_sets(Tables(spark, folder).readings)
