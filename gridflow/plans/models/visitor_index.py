"""A daily visitor index per town, adjusted for which cells reported and at which hours.

The log of each hourly level is modelled with two effects: one for its *series*, a cell at one hour of day, and one for
its town and date. The model is fitted by least squares with an L2 (ridge) penalty on the date effects.

Given the date effects, a series' effect is just a mean, so it can be eliminated from the equations. This leaves one
linear system per town with a row per date. Its coefficients are sums over the series, aggregated in parallel.
The task that solves it needs memory quadratic in the town's number of dates, regardless of its cell and reading counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.aggregates import mean_without_overflow
from gridflow.functions.times import date_of, hour_of
from gridflow.operators.filters import filter_active
from gridflow.operators.joins import with_town
from gridflow.session import (
    keeps_only_result,
    materialize_as_table,
    get_shuffle_partitions,
)


@keeps_only_result
def town_visitor_index(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the `visitor_index` and the number of cell-hours (`observations`) and `cells` per town and date.

    An index of 1.2 means that the town's cells were 20% busier than they usually are at the same hours. A town's
    indices have a geometric mean of 1, and dates with few observations are shrunk towards it. Cells without a town are
    fitted together under a null town.
    """
    clock_time = F.col("clock_time")
    series_mean = F.avg("response").over(Window.partitionBy("grid_id", "hour"))
    observations_df = materialize_as_table(
        filter_active(readings)
        .groupBy(
            "grid_id",
            hour_of(clock_time).alias("hour"),
            F.unix_date(date_of(clock_time)).alias("day"),
        )
        .agg(F.log(mean_without_overflow("c2")).alias("response"))
        .select(
            "grid_id", "hour", "day", (F.col("response") - series_mean).alias("excess")
        )
        .transform(with_town, grid)
    )
    daily_df = observations_df.groupBy("town", "day").agg(
        F.count("*").alias("observations"),
        F.count_distinct("grid_id").alias("cells"),
        F.sum("excess").alias("excess"),
    )
    # Range partitioning keeps a small town's series together and spreads a large town's over many tasks.
    overlaps_df = (
        observations_df.groupBy("town", "grid_id", "hour")
        .agg(F.collect_list("day").alias("days"))
        .repartitionByRange(
            get_shuffle_partitions(readings.sparkSession), "town", "grid_id"
        )
        .sortWithinPartitions("town")
        .mapInPandas(
            _compute_day_overlaps, "town string, day int, other_day int, overlap double"
        )
        .groupBy("town", "day", "other_day")
        .agg(F.sum("overlap").alias("overlap"))
    )
    cogrouped = daily_df.groupBy("town").cogroup(overlaps_df.groupBy("town"))
    return cogrouped.applyInPandas(
        _solve_day_effects,
        "town string, day int, observations long, cells long, effect double",
    ).select(
        "town",
        F.date_from_unix_date("day").alias("reading_date"),
        "observations",
        "cells",
        F.exp("effect").alias("visitor_index"),
    )


def _compute_day_overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the series observed on both days of each pair (`day <= other_day`), weighting each by 1 / its day count."""
    for batch in batches:
        for _, series in batch.groupby("town", dropna=False):
            lengths = series["days"].map(len).to_numpy()
            days, day_idx = np.unique(
                np.concatenate(series["days"].to_list()), return_inverse=True
            )
            incidence = np.zeros((len(series), len(days)))
            incidence[np.repeat(np.arange(len(series)), lengths), day_idx] = np.repeat(
                lengths**-0.5, lengths
            )
            overlap = np.triu(incidence.T @ incidence)
            rows, cols = overlap.nonzero()
            pairs = pd.DataFrame(
                {
                    "day": days[rows],
                    "other_day": days[cols],
                    "overlap": overlap[rows, cols],
                }
            )
            yield pairs.assign(town=series["town"].iloc[0])


def _solve_day_effects(days: pd.DataFrame, overlaps: pd.DataFrame) -> pd.DataFrame:
    day_index = pd.Index(days["day"])
    rows = day_index.get_indexer(overlaps["day"])
    cols = day_index.get_indexer(overlaps["other_day"])
    overlap_matrix = np.zeros((len(days), len(days)))
    overlap_matrix[rows, cols] = overlap_matrix[cols, rows] = overlaps[
        "overlap"
    ].to_numpy()
    system_matrix = np.diag(days["observations"].to_numpy() + 1.0) - overlap_matrix
    return days.drop(columns="excess").assign(
        effect=np.linalg.solve(system_matrix, days["excess"].to_numpy())
    )
