"""Frequency, geographic coverage and ranking of each home country.

Cells report the same country list repeatedly, so identical lists are pre-aggregated and each is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.countries import (
    country_list,
    country_of,
    leading_country,
    tokens,
)
from gridflow.operators.dedupe import first_per_group, top_per_group
from gridflow.operators.filters import filter_active, filter_parsed
from gridflow.operators.joins import with_town
from gridflow.operators.levels import reading_month
from gridflow.operators.ordered import number_runs
from gridflow.session import materialize


def count_country_lists(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Count active readings per key and non-empty country list, returning `keys, countries, readings`.

    Lists are rebalanced by key before parsing, although a skewed key may span several partitions. A downstream
    partial aggregation by key and country then holds only a few keys' countries per task, rather than one entry per
    mention.
    """
    list_counts = (
        filter_active(readings).groupBy(*keys, "d1").agg(F.count("*").alias("readings"))
    )
    if keys:
        list_counts = list_counts.hint("rebalance", *list_counts.columns[: len(keys)])
    parsed = list_counts.withColumn("countries", country_list(F.col("d1"))).drop("d1")
    return filter_parsed(parsed, F.array_size("countries") > 0, "countries")


def cell_country_vectors(readings: DataFrame) -> DataFrame:
    """Build a sparse `id, terms, weights` vector per cell: sorted distinct countries weighted by reading count."""
    return (
        count_country_lists(readings, "grid_id")
        .select(
            F.col("grid_id").alias("id"),
            F.explode("countries").alias("country"),
            "readings",
        )
        .groupBy("id", "country")
        .agg(F.sum("readings").cast("double").alias("readings"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("country", "readings"))).alias(
                "entries"
            )
        )
        .select(
            "id",
            F.col("entries.country").alias("terms"),
            F.col("entries.readings").alias("weights"),
        )
    )


def country_spellings(readings: DataFrame) -> DataFrame:
    """Return each raw token with its counts, its normalized country and that country's most common spelling."""
    is_first_mention = F.array_position("tokens", F.col("token")) == F.col("at") + 1
    spellings = materialize(
        readings.groupBy("d1")
        .count()
        .withColumn("tokens", tokens(F.col("d1")))
        .select("count", "tokens", F.posexplode("tokens").alias("at", "token"))
        .groupBy("token")
        .agg(
            F.sum("count").alias("mentions"),
            F.sum(F.when(is_first_mention, F.col("count"))).alias("readings"),
        )
        .withColumn("country", F.nullif(country_of(F.col("token")), F.lit("")))
    )
    most_common = spellings.groupBy("country").agg(
        F.min_by("token", F.struct(-F.col("mentions"), "token")).alias("usual_spelling")
    )
    return spellings.join(most_common, "country", "left").select(
        "token", "country", "mentions", "readings", "usual_spelling"
    )


def country_month_presence(readings: DataFrame) -> DataFrame:
    """Compute reading and cell counts, list position statistics and share of lists per month and country."""
    presence = materialize(
        count_country_lists(readings, "grid_id", reading_month())
        .select(
            "grid_id",
            "month",
            "readings",
            F.posexplode("countries").alias("at", "country"),
        )
        .groupBy("month", "country")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("grid_id").alias("cells"),
            F.sum(F.when(F.col("at") == 0, F.col("readings")).otherwise(0)).alias(
                "first_places"
            ),
            (F.sum((F.col("at") + 1) * F.col("readings")) / F.sum("readings")).alias(
                "mean_position"
            ),
        )
    )
    # Each list has exactly one first entry, so this sum counts lists. Small enough to broadcast: one row per month.
    monthly_totals = F.broadcast(
        presence.groupBy("month").agg(F.sum("first_places").alias("lists"))
    )
    return (
        presence.join(monthly_totals, "month")
        .withColumn("share", F.col("readings") / F.col("lists"))
        .drop("lists")
    )


def top_countries_per_town(
    readings: DataFrame, grid: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank each town's `top_n` countries by points, from 10 for first position in a list down to 1 for tenth.

    `quotient` is the location quotient: the country's share of the town's points divided by its overall share.
    """
    max_position = 10
    points = materialize(
        count_country_lists(readings, "grid_id")
        .select(
            "grid_id",
            "readings",
            F.posexplode(F.slice("countries", 1, max_position)).alias("at", "country"),
        )
        .groupBy("grid_id", "country")
        .agg(F.sum((max_position - F.col("at")) * F.col("readings")).alias("points"))
        .transform(with_town, grid)
        .groupBy("town", "country")
        .agg(F.sum("points").alias("points"))
    )
    (total_points,) = points.agg(F.sum("points")).first()
    town_totals = points.groupBy(F.col("town").alias("of_town")).agg(
        F.sum("points").alias("town_points")
    )
    overall_shares = points.groupBy("country").agg(
        (F.sum("points") / F.lit(total_points)).alias("overall_share")
    )
    share = F.col("points") / F.col("town_points")
    return (
        top_per_group(points, ["town"], [F.desc("points"), "country"], top_n)
        .join(town_totals, F.col("town").eqNullSafe(F.col("of_town")))
        .join(overall_shares, "country")
        .withColumns({"share": share, "quotient": share / F.col("overall_share")})
        .select("town", "rank", "country", "points", "share", "quotient")
    )


def leading_country_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the country most often listed first in each cell, at monthly granularity.

    `valid_to` is null for each cell's latest period.
    """
    month_window = Window.partitionBy("grid_id").orderBy("month")
    period_window = Window.partitionBy("grid_id").orderBy("valid_from")
    return (
        filter_active(readings)
        .groupBy(
            "grid_id", reading_month(), leading_country(F.col("d1")).alias("country")
        )
        .count()
        .transform(filter_parsed, F.col("country").isNotNull(), "country")
        .transform(
            first_per_group, ["grid_id", "month"], F.struct(-F.col("count"), "country")
        )
        .transform(
            number_runs,
            month_window,
            F.col("country") == F.lag("country").over(month_window),
        )
        .groupBy("grid_id", "run", "country")
        .agg(F.min("month").alias("valid_from"), F.count("*").alias("months"))
        .select(
            "grid_id",
            "valid_from",
            F.lead("valid_from").over(period_window).alias("valid_to"),
            "country",
            "months",
        )
    )
