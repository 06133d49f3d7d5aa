"""Forecast hourly levels, and the probability that the next hour is crowded.

Effects on visitor numbers are multiplicative, so both models use the log of the level. They are trained on the hours
before a cutoff date and score the hours from that date on, alongside a naive baseline for comparison.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import date_of, hour_of, is_weekend, start_of_hour
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.joins import flag_holidays, lookup
from gridflow.operators.levels import CROWDED_LEVEL, hourly_levels
from gridflow.operators.regression import fit_linear
from gridflow.session import bounded_tasks, materialize, get_shuffle_partitions

CUTOFF = dt.date(2023, 5, 1)

# (Grouping keys, smoothing) for each correction to a cell's mean, from coarse to fine. The smoothing term is the
# number of training hours at which the correction gets half weight.
BASELINE_GROUPINGS = (
    (("part_of_day",), 1),
    (("part_of_day", "hour_of_day"), 2),
    (("day_off",), 5),
)
_MAX_EXPONENT = 700.0


def _build_hourly_features(
    readings: DataFrame, weather: DataFrame, holidays: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return hourly levels with weather features and `habit`, the cell's expected log level from its training hours.

    Repartitions by cell while the rows are still narrow, with an explicit partition count: if partitions were coalesced
    by shuffle size, each task would sort millions of rows several times. Inside `bounded_tasks`, the count scales with
    the size of the readings.
    """
    hourly_df = (
        hourly_levels(readings)
        .repartition(get_shuffle_partitions(readings.sparkSession), "grid_id")
        .withColumn("hour_start", start_of_hour(F.col("hour")))
        .withColumns(
            {
                "reading_date": date_of(F.col("hour_start")),
                "hour_of_day": hour_of(F.col("hour_start")),
            }
        )
        .transform(lookup, daily_weather(weather), "reading_date")
        .transform(flag_holidays, holidays)
        .withColumns(
            {
                "log_level": F.log("level"),
                "training": F.col("reading_date") < cutoff,
                "wet": (F.col("precip") > 0).cast("double"),
                "day_off": is_weekend(F.col("reading_date"))
                | F.col("is_public_holiday"),
                "part_of_day": F.floor(F.col("hour_of_day") / 3),
            }
        )
        # A single sort satisfies the windows by cell, by part of day and by hour of day.
        .sortWithinPartitions("grid_id", "part_of_day", "hour_of_day")
    )
    training_log_level = F.when(F.col("training"), F.col("log_level"))
    hourly_df = hourly_df.withColumn(
        "habit", F.avg(training_log_level).over(Window.partitionBy("grid_id"))
    )
    for keys, smoothing in BASELINE_GROUPINGS:
        window = Window.partitionBy("grid_id", *keys)
        correction = F.sum(training_log_level - F.col("habit")).over(window) / (
            F.count(training_log_level).over(window) + smoothing
        )
        hourly_df = hourly_df.withColumn(
            "habit", F.col("habit") + F.coalesce(correction, F.lit(0.0))
        )
    return hourly_df.select(
        "grid_id",
        "hour",
        "hour_start",
        "level",
        "log_level",
        "training",
        "habit",
        "temp",
        "wet",
    )


def _finite_exp(exponent: Column) -> Column:
    return F.exp(F.least(exponent, F.lit(_MAX_EXPONENT)))


def forecast_hourly_flow(
    readings: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Return the actual level, the cell's training mean and the forecast for each cell and hour from `cutoff` on.

    The forecast combines the cell's expected log level with the day's weather. Unseen cells are treated as average.
    """
    training_level = F.when(F.col("training"), F.col("level"))
    with bounded_tasks(readings):
        hourly_df = _build_hourly_features(readings, weather, holidays, cutoff)
        hourly_df = materialize(
            hourly_df.withColumn(
                "cell_mean", F.avg(training_level).over(Window.partitionBy("grid_id"))
            )
        )
    (overall_mean,) = hourly_df.agg(F.avg(training_level)).first()
    model = fit_linear(
        hourly_df.filter("training"), "log_level", ["habit", "temp", "wet"]
    )
    return hourly_df.filter(~F.col("training")).select(
        "grid_id",
        "hour_start",
        F.col("level").alias("actual"),
        F.coalesce("cell_mean", F.lit(overall_mean)).alias("baseline"),
        (_finite_exp(model.predict()) if model else F.lit(None))
        .cast("double")
        .alias("predicted"),
    )


def predict_crowding(
    readings: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Return the crowding probability and outcome for each hour from `cutoff` on that follows a reported hour.

    The log level is regressed on its one-hour lag, the cell's expected log level in both hours and the weather. The
    probability of reaching `CROWDED_LEVEL` assumes logistic errors with the same spread as the training residuals.
    """
    cell_window = Window.partitionBy("grid_id").orderBy("hour")
    lag_cols = {
        f"previous_{name}": F.lag(name).over(cell_window)
        for name in ("hour", "level", "log_level", "habit")
    }
    with bounded_tasks(readings):
        features_df = materialize(
            _build_hourly_features(readings, weather, holidays, cutoff)
            .withColumns(lag_cols)
            .filter(F.col("previous_hour") == F.col("hour") - 1)
            .withColumn("crowded", F.col("level") >= CROWDED_LEVEL)
            # Fall back to the previous hour's log level for cells with no training history.
            .withColumns(
                {
                    name: F.coalesce(name, "previous_log_level")
                    for name in ("habit", "previous_habit")
                }
            )
        )
    training_df = features_df.filter("training")
    (base_rate,) = training_df.agg(F.avg(F.col("crowded").cast("double"))).first()
    probability = F.lit(None)
    if model := fit_linear(
        training_df,
        "log_level",
        ["previous_log_level", "habit", "previous_habit", "temp", "wet"],
    ):
        scale = max(model.residual_spread, 1e-3) * math.sqrt(3) / math.pi
        probability = 1 / (
            1 + _finite_exp((math.log(CROWDED_LEVEL) - model.predict()) / scale)
        )
    return features_df.filter(~F.col("training")).select(
        "grid_id",
        "hour_start",
        "previous_level",
        "crowded",
        F.lit(base_rate).cast("double").alias("base_rate"),
        probability.cast("double").alias("probability"),
    )
