"""Co-occurrence analysis of home countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.countries import SEPARATOR
from gridflow.operators.itemsets import frequent_itemsets
from gridflow.plans.countries.presence import count_country_lists
from gridflow.session import materialize


def country_pairs(readings: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of countries that appear in the same reading.

    Pairs are generated once per distinct list and aggregated map-side, so each task shuffles at most one row per
    pair regardless of the number of readings. Self-pairs provide the per-country counts.
    """
    list_counts = materialize(
        count_country_lists(readings).withColumn("countries", F.sort_array("countries"))
    )
    (total_readings,) = list_counts.agg(F.zeroifnull(F.sum("readings"))).first()
    list_suffix = F.slice("countries", F.col("at") + 1, F.array_size("countries"))
    pair_counts = materialize(
        list_counts.select("*", F.posexplode("countries").alias("at", "country_a"))
        .select("country_a", F.explode(list_suffix).alias("country_b"), "readings")
        .groupBy("country_a", "country_b")
        .agg(F.sum("readings").alias("together"))
    )
    country_counts = pair_counts.filter(
        F.col("country_a") == F.col("country_b")
    ).select("country_a", "together")
    lift = (
        F.col("together")
        * float(total_readings)
        / (F.col("readings_a").cast("double") * F.col("readings_b"))
    )
    return (
        pair_counts.filter(F.col("country_a") < F.col("country_b"))
        .join(country_counts.toDF("country_a", "readings_a"), "country_a")
        .join(country_counts.toDF("country_b", "readings_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "together",
            "readings_a",
            "readings_b",
            lift.alias("lift"),
        )
    )


def frequent_country_sets(
    readings: DataFrame, min_support_percent: int = 2
) -> DataFrame:
    """Find country itemsets of any size that appear in at least `min_support_percent` percent of the lists."""
    baskets = materialize(
        count_country_lists(readings)
        .select("countries", "readings")
        .toDF("items", "weight")
    )
    return frequent_itemsets(baskets, min_support_percent).select(
        F.array_join(F.sort_array("items"), SEPARATOR).alias("countries"),
        F.array_size("items").alias("set_size"),
        F.col("weight").alias("readings"),
        "support",
    )
