"""Flow metrics per town.

Every report aggregates per cell before looking up the town, so the grid table, which grows with the mapped area, is
never joined to individual readings. Cells without a town are grouped under a null town.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.aggregates import null_if_negative
from gridflow.functions.bands import band_name, band_number
from gridflow.functions.times import hour_of, is_weekend
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.filters import filter_active, compute_once
from gridflow.operators.joins import flag_holidays, flag_study_cells, lookup, with_town
from gridflow.operators.levels import monthly_levels, reading_date, reading_month
from gridflow.operators.subtotals import subtotals

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def town_daily_flow(
    readings: DataFrame, grid: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate roaming presence and entries per town and date, enriched with weather and day type.

    Presence is the sum of the cells' daily levels, so cells that report more often are not overweighted.
    """
    return (
        filter_active(readings)
        .groupBy("grid_id", reading_date())
        .agg(F.avg("c2").alias("level"), F.sum(null_if_negative("c7")).alias("entries"))
        .transform(with_town, grid)
        .groupBy("town", "reading_date")
        .agg(
            F.count("*").alias("cells"),
            F.sum("level").alias("roaming_terminals"),
            F.sum("entries").alias("entries"),
        )
        .transform(lookup, daily_weather(weather), "reading_date")
        .withColumn("is_weekend", is_weekend(F.col("reading_date")))
        .transform(flag_holidays, holidays)
    )


def flow_rollup(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Roll up roaming counts by town, place and month. `level` distinguishes subtotals from rows with null names."""
    return (
        filter_active(readings)
        .groupBy("grid_id", reading_month())
        .agg(
            F.count("*").alias("readings"),
            F.sum("c2").alias("total"),
            F.max("c2").alias("max_c2"),
        )
        .transform(with_town, grid)
        .transform(
            subtotals,
            [["town", "place", "month"], ["town", "month"], ["town"], ["month"], []],
            F.sum("readings").alias("readings"),
            F.count_distinct("grid_id").alias("cells"),
            (F.sum("total") / F.sum("readings")).alias("mean_c2"),
            F.max("max_c2").alias("max_c2"),
        )
    )


def weekly_hour_profile(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Return 24 hourly rows per town, with the mean roaming count pivoted by day of week."""

    def weekday_mean(weekday: int) -> Column:
        matches_day = F.col("weekday") == weekday
        return F.sum(F.when(matches_day, F.col("total"))) / F.sum(
            F.when(matches_day, F.col("readings"))
        )

    hourly_means = (
        filter_active(readings)
        .groupBy(
            "grid_id",
            hour_of(F.col("clock_time")).alias("hour"),
            F.weekday("clock_time").alias("weekday"),
        )
        .agg(F.count("*").alias("readings"), F.sum("c2").alias("total"))
        .transform(with_town, grid)
        .groupBy("town", "hour")
        .agg(
            F.sum("readings").alias("readings"),
            *(weekday_mean(day).alias(name) for day, name in enumerate(WEEKDAYS)),
        )
    )
    # The collected map has at most 24 entries per town.
    metrics_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct("readings", *WEEKDAYS)))
    )
    return (
        hourly_means.groupBy("town")
        .agg(metrics_by_hour.alias("by_hour"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("figures", F.try_element_at("by_hour", "hour_of_day"))
        .select("town", "hour_of_day", "figures.*")
        .fillna({"readings": 0})
    )


def rain_effect(readings: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare levels on wet and dry dates per town and day band.

    To control for season and location, only (cell, month, band) strata with both wet and dry dates are included.
    """
    rain_flags = (
        daily_weather(weather)
        .select("reading_date", (F.col("precip") > 0).alias("wet"))
        .dropna()
    )
    return (
        filter_active(readings)
        .select("grid_id", "clock_time", "c2", reading_date())
        .transform(lookup, rain_flags, "reading_date", "inner")
        .groupBy(
            "grid_id", reading_month(), band_number(F.col("clock_time")).alias("band")
        )
        .agg(
            F.avg(F.when(F.col("wet"), F.col("c2"))).alias("wet_level"),
            F.avg(F.when(~F.col("wet"), F.col("c2"))).alias("dry_level"),
        )
        .dropna(subset=["wet_level", "dry_level"])
        .transform(with_town, grid)
        .groupBy("town", band_name(F.col("band")).alias("band"))
        .agg(
            F.count("*").alias("strata"),
            F.avg("wet_level").alias("wet_level"),
            F.avg("dry_level").alias("dry_level"),
        )
        .withColumn("ratio", F.col("wet_level") / F.col("dry_level"))
    )


def visitor_mix_ratios(
    readings: DataFrame, grid: DataFrame, study_cells: DataFrame
) -> DataFrame:
    """Compute terminal roaming, stay and entry ratios per town and month, inside and outside the study area.

    Each ratio uses only the readings in which its numerator and denominator are consistent.
    """
    c1, c2, c4, c7 = (F.col(name) for name in ("c1", "c2", "c4", "c7"))
    ratios = {
        "roaming_share": (c2, c1, c1 >= c2),
        "stay_share": (c4, c2, c4.between(0, c2)),
        "entry_ratio": (c7, c2, c7 >= 0),
    }
    sum_exprs = [
        F.sum(F.when(is_valid, count)).alias(f"{name}_{suffix}")
        for name, (numerator, denominator, is_valid) in ratios.items()
        for suffix, count in (("part", numerator), ("whole", denominator))
    ]
    return (
        compute_once(filter_active(readings), "c1", "c4", "c7")
        .groupBy("grid_id", reading_month())
        .agg(F.count("*").alias("readings"), *sum_exprs)
        .transform(with_town, grid)
        .transform(flag_study_cells, study_cells)
        .groupBy("town", "month", "in_study")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                (F.sum(f"{name}_part") / F.sum(f"{name}_whole")).alias(name)
                for name in ratios
            ),
        )
    )


def monthly_growth(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per town, using only cells present in both months."""
    cell_window = Window.partitionBy("grid_id").orderBy("month_number")
    lags = {"month": 1, "year": 12}
    lag_cols = {
        f"{name}_ago": F.max("level").over(cell_window.rangeBetween(-lag, -lag))
        for name, lag in lags.items()
    }
    growth_exprs = []
    for name in lags:
        prior = F.col(f"{name}_ago")
        current = F.when(prior.isNotNull(), F.col("level"))
        growth_exprs += [
            F.count(prior).alias(f"{name}_cells"),
            (F.sum(current) / F.sum(prior)).alias(f"{name}_ratio"),
        ]
    return (
        monthly_levels(readings)
        .withColumn("month_number", F.year("month") * 12 + F.month("month"))
        .withColumns(lag_cols)
        .transform(with_town, grid)
        .groupBy("town", "month")
        .agg(
            F.count("*").alias("cells"),
            F.sum("level").alias("total_level"),
            *growth_exprs,
        )
    )
