"""Estimate weather and calendar effects on each town's visitor counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import is_weekend
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.joins import flag_holidays, lookup, with_town
from gridflow.operators.levels import daily_levels

COEFFICIENTS = (
    "intercept",
    "temp_effect",
    "rain_effect",
    "weekend_effect",
    "holiday_effect",
)


def fit_town_effects(
    readings: DataFrame,
    grid: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    min_observations: int = 30,
) -> DataFrame:
    """Fit a least-squares regression per town of daily log levels, mean-centered within each cell.

    The features depend only on the date, so a town's observations are aggregated to one weighted row per date without
    changing the fit. The coefficients are null when the design matrix is rank-deficient.
    """
    response = F.log("level") - F.avg(F.log("level")).over(
        Window.partitionBy("grid_id")
    )
    schema = ", ".join(
        [
            "town string",
            "observations long",
            *(f"{name} double" for name in COEFFICIENTS),
        ]
    )
    return (
        lookup(
            daily_levels(readings),
            daily_weather(weather).dropna(),
            "reading_date",
            "inner",
        )
        .withColumn("response", response)
        .transform(with_town, grid)
        .groupBy("town", "reading_date", "temp", (F.col("precip") > 0).alias("wet"))
        .agg(F.count("*").alias("observations"), F.avg("response").alias("response"))
        .withColumn("weekend", is_weekend(F.col("reading_date")))
        .transform(flag_holidays, holidays)
        .groupBy("town")
        .applyInPandas(_fit_town, schema)
        .where(F.col("observations") >= min_observations)
    )


def _fit_town(dates: pd.DataFrame) -> pd.DataFrame:
    features = dates[["temp", "wet", "weekend", "is_public_holiday"]].to_numpy(float)
    design_matrix = np.column_stack([np.ones(len(dates)), features])
    coefficients = [None] * len(COEFFICIENTS)
    if np.linalg.matrix_rank(design_matrix) == len(COEFFICIENTS):
        sqrt_weights = np.sqrt(dates["observations"].to_numpy())
        coefficients = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], dates["response"] * sqrt_weights
        )[0]
    row = [dates["town"].iloc[0], dates["observations"].sum(), *coefficients]
    return pd.DataFrame([row], columns=["town", "observations", *COEFFICIENTS])
