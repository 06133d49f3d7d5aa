"""Check that each approximate query stays within its documented error bound of the exact result."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridflow.operators.nearest import nearest_by_cosine
from gridflow.plans.estimates import jobs, queries, sampling, sketches
from gridflow.sources.tables import Tables
from tests.compare import collect_rows, select

VECTOR_SCHEMA = "id long, terms array<string>, weights array<double>"


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = select(
        folder,
        """SELECT ['town_month', '', 'month', 'all'][grouping(town, month) + 1], town, month, list(c2)
        FROM active LEFT JOIN towns USING (grid_id) GROUP BY GROUPING SETS ((town, month), (month), ())""",
    )
    loads_by_group = {row[:3]: row[3] for row in groups.itertuples(False, None)}
    rows = collect_rows(queries.approx_load_quantiles(spark, folder))
    assert len(rows) == len(loads_by_group)
    for *group_key, reading_count, p50, p90, p99 in rows:
        values = loads_by_group[tuple(group_key)]
        assert reading_count == len(values)
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_monthly_and_cumulative_distinct_counts_are_within_tolerance(spark, folder):
    readings = select(
        folder,
        "SELECT month, grid_id || ' ' || hour_start AS cell_hour, d1 FROM active",
    )
    rows = sorted(collect_rows(queries.approx_distinct_counts(spark, folder)))
    assert [row[0] for row in rows] == sorted(readings["month"].unique())
    for month, count, *estimates in rows:
        periods = (
            readings[readings["month"] == month],
            readings[readings["month"] <= month],
        )
        assert count == len(periods[0])
        assert estimates == [
            approx_count(period[name].nunique())
            for period in periods
            for name in ("cell_hour", "d1")
        ]


def test_stored_sketches_estimate_distinct_counts_for_any_date_range(
    spark, small_folder, tmp_path
):
    jobs.store_daily_summaries(spark, small_folder, str(tmp_path))
    summaries_df = spark.read.parquet(str(tmp_path))
    exact_counts = select(
        small_folder,
        """SELECT count(*), count(DISTINCT (grid_id, hour_start)), count(DISTINCT d1) FROM active
        WHERE reading_date BETWEEN '2022-12-20' AND '2023-02-03'""",
    ).iloc[0]
    (estimate,) = collect_rows(
        sketches.distinct_counts_between(
            summaries_df, dt.date(2022, 12, 20), dt.date(2023, 2, 3)
        )
    )
    assert estimate == (
        exact_counts.iloc[0],
        approx_count(exact_counts.iloc[1]),
        approx_count(exact_counts.iloc[2]),
    )
    assert collect_rows(
        sketches.distinct_counts_between(
            summaries_df, dt.date(2001, 1, 1), dt.date(2001, 1, 9)
        )
    ) == [(0, 0, 0)]


def test_heavy_hitters_include_all_frequent_trios_and_exclude_rare_ones(spark, folder):
    trios = select(
        folder,
        """SELECT string_agg(country, ';' ORDER BY position) AS trio FROM listed WHERE position <= 3
        GROUP BY record_id HAVING count(*) = 3""",
    )["trio"]
    exact_counts = trios.value_counts()
    rows = collect_rows(queries.approx_common_country_trios(spark, folder))
    assert set(exact_counts.index[exact_counts >= 0.001 * len(trios)]) <= {
        trio for trio, _, _ in rows
    }
    for trio, estimate, total in rows:
        assert total == len(trios) and exact_counts[trio] >= 0.0005 * total >= abs(
            estimate - exact_counts[trio]
        )


def assert_approx_nearest_neighbours(rows, vectors):
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similarities = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool), -1
    )
    assert sorted(row[:2] for row in rows) == [
        (cell, rank) for cell in sorted(unit_vectors.index) for rank in (1, 2, 3)
    ]
    assert len({(cell, neighbour) for cell, _, neighbour, _ in rows}) == len(rows)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(similarity - similarities.at[cell, neighbour]) < 1e-9
        for cell, _, neighbour, similarity in rows
    )
    ranked_similarities = dict(
        zip(unit_vectors.index, -np.sort(-similarities.to_numpy()))
    )
    assert (
        np.mean(
            [
                similarity >= ranked_similarities[cell][rank - 1] - 0.01
                for cell, rank, _, similarity in rows
            ]
        )
        >= 0.9
    )


def test_similar_cells_returns_approx_nearest_neighbours(spark, folder):
    cell_countries = select(folder, "SELECT grid_id, country FROM listed")
    vectors = pd.crosstab(cell_countries["grid_id"], cell_countries["country"])
    assert_approx_nearest_neighbours(
        collect_rows(queries.similar_cells(spark, folder)), vectors
    )


def test_neighbour_search_handles_unclustered_vectors_with_many_duplicates(spark):
    vectors = np.random.default_rng(0).random((1500, 24)) ** 4
    vectors[:500] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (vector_id, list(map(str, range(24))), vector.tolist())
        for vector_id, vector in enumerate(vectors)
    ]
    neighbours = collect_rows(
        nearest_by_cosine(spark.createDataFrame(rows, VECTOR_SCHEMA), 3, task_rows=100)
    )
    assert_approx_nearest_neighbours(neighbours, pd.DataFrame(vectors))


@pytest.mark.parametrize("pivot_entries", [4_000_000, 6_000])
def test_neighbour_search_is_accurate_for_high_dimensional_vectors(
    spark, pivot_entries
):
    rng = np.random.default_rng(1)
    topics = rng.random((30, 3000)) < 0.02
    vectors = (
        topics[rng.integers(0, 30, 900)]
        * (rng.random((900, 3000)) < 0.5)
        * rng.random((900, 3000))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (n, list(map(str, np.flatnonzero(row))), row[row > 0].tolist())
        for n, row in enumerate(vectors)
    ]
    neighbours_df = nearest_by_cosine(
        spark.createDataFrame(rows, VECTOR_SCHEMA), 3, pivot_entries=pivot_entries
    )
    assert_approx_nearest_neighbours(collect_rows(neighbours_df), pd.DataFrame(vectors))


def test_neighbour_search_uses_all_terms_and_breaks_ties_by_lowest_id(spark):
    terms = [str(term) for term in range(2_500)]
    rows = [
        (1, terms, [0.02] * len(terms)),
        (2, terms[-1:], [1.0]),
        (3, ["alone"], [1.0]),
    ]
    assert sorted(
        collect_rows(nearest_by_cosine(spark.createDataFrame(rows, VECTOR_SCHEMA), 3))
    ) == [
        (1, 1, 2, 0.02),
        (1, 2, 3, 0.0),
        (2, 1, 1, 0.02),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_two_vectors_have_one_neighbour_each(spark):
    vectors_df = spark.createDataFrame(
        [(1, ["a"], [1.0]), (2, ["b"], [1.0])], VECTOR_SCHEMA
    )
    assert sorted(collect_rows(nearest_by_cosine(vectors_df, 3))) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]


def test_sample_is_stratified_unbiased_and_deterministic(spark, folder):
    sample = queries.sample_readings(spark, folder).toPandas()
    population = select(
        folder,
        """SELECT record_id, grid_id, month, c2, count(*) OVER w AS size, record_id < median(record_id) OVER w AS early
        FROM active WINDOW w AS (PARTITION BY grid_id, month)""",
    )
    joined = sample.merge(
        population, on=["record_id", "grid_id", "month", "c2"], validate="one_to_one"
    )
    strata = joined.groupby(["grid_id", "month"]).agg(
        rows=("size", "size"), weight=("weight", "sum"), whole=("size", "max")
    )
    assert len(joined) == len(sample) and strata["whole"].sum() == len(population)
    assert (strata["rows"] == strata["whole"].clip(upper=10)).all() and np.allclose(
        strata["weight"], strata["whole"]
    )
    downsampled = joined[joined["size"] > 10]
    assert abs(downsampled["early"].mean() - 0.5) <= 0.05 + 2 / np.sqrt(
        len(downsampled)
    )
    resampled_df = sampling.sample_readings(
        Tables(spark, folder).readings.repartition(5)
    )
    assert {row.record_id for row in resampled_df.collect()} == set(sample["record_id"])
