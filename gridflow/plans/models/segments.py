"""Decompose the cells' home-country distributions into visitor segments by non-negative matrix factorization (NMF).

Weights (per cell) and loadings (per country) are fitted by alternating least squares. Both stay distributed, so there
is no limit on cells or countries; each step collects only fixed-size aggregates to the driver.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridflow.operators.filters import compute_once
from gridflow.operators.joins import lookup
from gridflow.plans.countries.presence import cell_country_vectors
from gridflow.session import materialize_as_table, get_shuffle_partitions


class _FactorMatrix(NamedTuple):
    """A table of `factors` per key, its Gram matrix, and the sum of squared shares explained by the fit."""

    table: DataFrame
    gram: np.ndarray
    explained: float


def visitor_segments(
    readings: DataFrame, num_segments: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return every country's observed and fitted share of every cell's mentions.

    Fitting stops when an iteration reduces the squared error by at most `tolerance` times the remaining error.
    """
    total_mentions = F.aggregate(
        "weights", F.lit(0.0), lambda total, count: total + count
    )
    share_map = F.map_from_arrays(
        "terms", F.transform("weights", lambda count: count / F.col("mentions"))
    )
    vectors_df = compute_once(
        cell_country_vectors(readings).withColumn("mentions", total_mentions),
        "mentions",
    )
    share_maps_df = materialize_as_table(
        vectors_df.select(F.col("id").alias("grid_id"), share_map.alias("mix"))
    )
    shares_df = share_maps_df.select(
        "grid_id", F.explode("mix").alias("country", "share")
    )
    (sum_squares,) = shares_df.agg(F.zeroifnull(F.sum(F.col("share") ** 2))).first()

    # Initialize each segment with a different hash-based perturbation of the overall country distribution.
    initial_factors = (
        F.sum("share") * F.abs(F.xxhash64("country", F.lit(segment)) / 2.0**63)
        for segment in range(num_segments)
    )
    initial_df = shares_df.groupBy("country").agg(
        F.array(*initial_factors).alias("factors"), F.lit(0.0).alias("explained")
    )
    country_factors = _materialize_factors(initial_df, num_segments)
    while True:
        prev_explained = country_factors.explained
        cell_factors = _solve_factors(shares_df, "grid_id", country_factors)
        country_factors = _solve_factors(shares_df, "country", cell_factors)
        if country_factors.explained - prev_explained <= tolerance * max(
            sum_squares - country_factors.explained, 1e-4 * sum_squares
        ):
            return _cross_join_factors(
                cell_factors.table.toDF("grid_id", "weights").join(
                    share_maps_df, "grid_id"
                ),
                country_factors.table,
            )


def _materialize_factors(factors_df: DataFrame, num_segments: int) -> _FactorMatrix:
    observation = Observation()
    gram_sql = ", ".join(
        f"zeroifnull(sum(factors[{i}] * factors[{j}]))"
        for i, j in product(range(num_segments), repeat=2)
    )
    observed_df = factors_df.observe(
        observation,
        F.expr(f"array({gram_sql}, zeroifnull(sum(explained)))").alias("sums"),
    )
    table = materialize_as_table(observed_df.drop("explained"))
    *gram_entries, explained = observation.get["sums"]
    return _FactorMatrix(
        table, np.reshape(gram_entries, (num_segments, num_segments)), explained
    )


def _solve_factors(
    shares_df: DataFrame, key: str, fixed_factors: _FactorMatrix
) -> _FactorMatrix:
    """Solve for the factors of each `key` that best fit the shares, holding `fixed_factors` constant."""
    gram = fixed_factors.gram

    @F.pandas_udf("factors array<double>, explained double")
    def solve(products: pd.Series) -> pd.DataFrame:
        rhs = np.stack(products.to_list())
        factors = _solve_nnls(rhs, gram)
        return pd.DataFrame(
            {
                "factors": list(factors),
                "explained": (factors * (2 * rhs - factors @ gram)).sum(axis=1),
            }
        )

    products = F.array(
        *(
            F.sum(F.col("share") * F.col("factors")[segment])
            for segment in range(len(gram))
        )
    )
    products_df = (
        lookup(shares_df, fixed_factors.table, fixed_factors.table.columns[0], "inner")
        .groupBy(key)
        .agg(products.alias("products"))
    )
    return _materialize_factors(
        products_df.select(key, solve("products").alias("fit")).select(key, "fit.*"),
        len(gram),
    )


def _solve_nnls(rhs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares per row by coordinate descent on the normal equations, until all converge."""
    factors = np.zeros_like(rhs)
    explained = np.zeros(len(rhs))
    while True:
        for segment in np.flatnonzero(np.diag(gram) > 0):
            step = (rhs[:, segment] - factors @ gram[:, segment]) / gram[
                segment, segment
            ]
            factors[:, segment] = np.maximum(factors[:, segment] + step, 0.0)
        prev_explained = explained
        explained = (factors * (2 * rhs - factors @ gram)).sum(axis=1)
        if (explained - prev_explained <= 1e-6 * explained).all():
            return factors


def _cross_join_factors(cells_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Cross join cells and countries by hashing cells into buckets and replicating the countries to every bucket.

    Each cell row carries its shares as a map, so the result needs no further shuffle or join.
    """
    num_buckets = get_shuffle_partitions(cells_df.sparkSession)
    fitted = F.aggregate(
        F.zip_with("weights", "loadings", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    share = F.zeroifnull(F.try_element_at("mix", "country"))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    return (
        cells_df.withColumn("slice", F.pmod(F.hash("grid_id"), F.lit(num_buckets)))
        .join(
            countries_df.toDF("country", "loadings").withColumn("slice", all_buckets),
            "slice",
        )
        .select(
            "grid_id",
            "country",
            share.alias("share"),
            fitted.alias("fitted"),
            "weights",
            "loadings",
        )
    )
