"""Helper expressions for aggregating readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_negative(col_name: str) -> Column:
    """Replace negative counts with null so that aggregates ignore them."""
    return F.when(F.col(col_name) >= 0, F.col(col_name))


def mean_without_overflow(col_name: str) -> Column:
    """Return the mean of a group of finite values, even if their sum overflows a double."""
    scale = 2.0**64
    return F.when(F.abs(F.avg(col_name)) < float("inf"), F.avg(col_name)).otherwise(
        F.avg(F.col(col_name) / scale) * scale
    )


def has_multiple_values(col_name: str) -> Column:
    """Return true if the group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(col_name) < F.max(col_name)


def correlation(left: str, right: str) -> Column:
    """Return the group's Pearson correlation, or null if either column is constant (`corr` would fail in ANSI mode)."""
    coefficient = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(has_multiple_values(left) & has_multiple_values(right), coefficient)
