"""Least-squares linear regression on a small number of features, solved from Spark aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on mean-centred data. Null features are mean-imputed in both fitting and prediction."""

    target_mean: float
    means: dict[str, float]
    slopes: dict[str, float]
    residual_spread: float

    def predict(self) -> Column:
        """Return the prediction expression for a DataFrame that contains the feature columns."""
        terms = (
            _centre_feature(name, self.means[name]) * slope
            for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.target_mean))


def _centre_feature(name: str, mean: float) -> Column:
    return F.coalesce(F.col(name) - mean, F.lit(0.0))


def fit_linear(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearModel | None:
    """Fit a linear model of `target` in two passes over `df`.

    Returns None if there are no non-null target values. Constant features get a slope of zero.
    """
    columns = [*features, target]
    averages = df.agg(*(F.avg(name) for name in columns)).first()
    if averages[-1] is None:
        return None
    means = {name: average or 0.0 for name, average in zip(columns, averages)}
    centred = df.select(
        *(_centre_feature(name, means[name]).alias(name) for name in columns)
    )
    products = centred.agg(
        *(F.avg(F.col(left) * F.col(right)) for left in columns for right in columns)
    ).first()
    covariance = np.nan_to_num(np.reshape(products, (len(columns), len(columns))))
    # A small ridge penalty avoids fitting the floating-point noise in a constant feature.
    slopes = np.linalg.lstsq(
        covariance[:-1, :-1] + 1e-9 * np.eye(len(features)), covariance[:-1, -1]
    )[0]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    return LinearModel(
        means[target],
        means,
        dict(zip(features, slopes.tolist())),
        float(np.sqrt(residual_variance)),
    )
