"""Impute the count of remaining terminals where it is missing or out of range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.times import date_of
from gridflow.operators.filters import filter_active, compute_once
from gridflow.operators.joins import lookup
from gridflow.plans.models.forecast import CUTOFF
from gridflow.session import materialize_as_table

# Smoothing term: the total roaming terminals in a cell's training readings at which its own share gets half weight.
UNCERTAINTY_TERMINALS = 20.0


def impute_remaining_terminals(
    readings: DataFrame, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict `c4` for readings without a valid value, and for all readings from `cutoff` on as a holdout set.

    The share of terminals that remain is a weighted average of two estimates: the cell's historical share, and the
    share that did not just enter. The weight is fitted on the training readings, and shifts towards the second
    estimate for cells with little training data. The baseline applies one overall share to every reading.
    """
    c2 = F.col("c2")
    known_c4 = F.col("known_c4")
    proxy_share = F.col("hint")
    features_df = compute_once(filter_active(readings), "c4", "c7").withColumns(
        {
            "known_c4": F.when(F.col("c4").between(0, c2), F.col("c4")),
            "hint": F.when(F.col("c7") >= 0, 1 - F.least("c7", "c2") / c2),
        }
    )
    is_training = (date_of(F.col("clock_time")) < cutoff) & known_c4.isNotNull()
    cell_stats_df = materialize_as_table(
        features_df.filter(is_training)
        .groupBy("grid_id")
        .agg(
            F.sum(c2).alias("present"),
            F.sum(known_c4).alias("remained"),
            F.regr_sxy(known_c4 / c2, proxy_share).alias("agreement"),
            F.regr_sxx(known_c4 / c2, proxy_share).alias("variation"),
        )
    )
    params_df = cell_stats_df.agg(
        F.sum("remained") / F.sum("present"),
        F.try_divide(F.sum("agreement"), F.sum("variation")),
    )
    overall_share, proxy_weight = params_df.first()
    baseline_share = F.lit(overall_share).cast("double")

    cell_share = F.coalesce(F.col("remained") / F.col("present"), baseline_share)
    reliability = F.zeroifnull(
        F.col("present") / (F.col("present") + UNCERTAINTY_TERMINALS)
    )
    cell_weight = F.when(
        proxy_share.isNotNull(),
        reliability * (1 - min(max(proxy_weight or 0.0, 0.0), 1.0)),
    ).otherwise(reliability)
    predicted_share = cell_weight * cell_share + (1 - cell_weight) * F.coalesce(
        proxy_share, baseline_share
    )
    return lookup(
        features_df.filter(~is_training),
        cell_stats_df.select("grid_id", "present", "remained"),
        "grid_id",
    ).select(
        "record_id",
        "grid_id",
        "c2",
        "known_c4",
        (c2 * baseline_share).alias("baseline"),
        F.when(baseline_share.isNotNull(), F.least(c2 * predicted_share, c2)).alias(
            "predicted"
        ),
    )
