"""Test that the models return the expected rows, beat their baselines on held-out data, and avoid data leakage."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridflow.functions.bands import BANDS
from gridflow.plans.models import (
    cell_types,
    effects,
    forecast,
    imputation,
    queries,
    segments,
)
from gridflow.sources.tables import Tables
from tests.builders import make_df, make_reading, make_typed_readings
from tests.compare import assert_same_rows, collect_rows, select


def assert_non_model_columns_match(result, folder, sql):
    """Assert that the model-independent columns of `result` match the output of `sql`."""
    expected = select(folder, sql)
    rows = expected.astype(object).where(expected.notna(), None).itertuples(False, None)
    assert_same_rows(collect_rows(result.select(*expected.columns)), list(rows))


def test_forecast(spark, folder, small_folder):
    result = queries.forecast_hourly_flow(spark, folder)
    assert_non_model_columns_match(
        result,
        folder,
        """SELECT grid_id, hour_start, level AS actual,
            coalesce(avg(level) FILTER (hour_start < '2023-05-01') OVER (PARTITION BY grid_id),
                avg(level) FILTER (hour_start < '2023-05-01') OVER ()) AS baseline
        FROM hourly QUALIFY hour_start >= '2023-05-01'""",
    )
    predictions = result.toPandas()
    assert (
        np.isfinite(predictions["predicted"]).all()
        and (predictions["predicted"] >= 0).all()
    )
    if folder == small_folder:
        mae = (
            predictions[["predicted", "baseline"]]
            .sub(predictions["actual"], axis=0)
            .abs()
            .mean()
        )
        assert mae["predicted"] < 0.5 * mae["baseline"]


def test_crowding_probabilities(spark, folder, small_folder):
    result = queries.predict_crowding(spark, folder)
    assert_non_model_columns_match(
        result,
        folder,
        """SELECT h.grid_id, h.hour_start, p.level AS previous_level, h.level >= 100 AS crowded,
            avg((h.level >= 100)::INT) FILTER (h.hour_start < '2023-05-01') OVER () AS base_rate
        FROM hourly h JOIN hourly p ON p.grid_id = h.grid_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
        QUALIFY h.hour_start >= '2023-05-01'""",
    )
    predictions = result.toPandas()
    assert predictions["probability"].between(0, 1).all()
    if folder == small_folder:
        brier_scores = (
            predictions[["probability", "base_rate"]]
            .sub(predictions["crowded"].astype(float), axis=0)
            .pow(2)
            .mean()
        )
        assert brier_scores["probability"] < 0.25 * brier_scores["base_rate"]


def test_imputation(spark, folder, small_folder):
    result = queries.impute_remaining_terminals(spark, folder)
    assert_non_model_columns_match(
        result,
        folder,
        """SELECT record_id, grid_id, c2, known_c4,
            c2 * sum(c4) FILTER (training) OVER () / sum(c2) FILTER (training) OVER () AS baseline
        FROM (SELECT *, CASE WHEN c4 BETWEEN 0 AND c2 THEN c4 END AS known_c4,
            known_c4 IS NOT NULL AND clock_time < '2023-05-01' AS training FROM active)
        QUALIFY NOT training""",
    )
    readings = result.toPandas()
    assert readings["predicted"].between(0, readings["c2"]).all()
    if folder == small_folder:
        mae = (
            readings[["predicted", "baseline"]]
            .sub(readings["known_c4"], axis=0)
            .abs()
            .mean()
        )
        assert mae["predicted"] < 0.3 * mae["baseline"]


def test_held_out_targets_do_not_leak_into_predictions(spark, tiny_folder):
    tables = Tables(spark, tiny_folder)

    def perturb_readings(column, start):
        factor = F.when(F.col("clock_time") >= start, 0.5).otherwise(1)
        return tables.readings.withColumn(column, F.col(column) * factor)

    def run_forecast(readings):
        return forecast.forecast_hourly_flow(
            readings, tables.weather, tables.holidays
        ).drop("actual")

    def run_imputation(readings):
        return imputation.impute_remaining_terminals(readings).drop("known_c4")

    def predict_probabilities(readings):
        predictions = forecast.predict_crowding(
            readings, tables.weather, tables.holidays
        )
        return predictions.select("hour_start", "grid_id", "probability")

    assert_same_rows(
        collect_rows(run_forecast(perturb_readings("c2", "2023-05-01"))),
        collect_rows(run_forecast(tables.readings)),
    )
    assert_same_rows(
        collect_rows(run_imputation(perturb_readings("c4", "2023-05-01"))),
        collect_rows(run_imputation(tables.readings)),
    )
    original = collect_rows(predict_probabilities(tables.readings))
    cutoff = min(original, key=lambda row: abs(row[2] - 0.5))[0]
    perturbed = collect_rows(predict_probabilities(perturb_readings("c2", str(cutoff))))
    assert_same_rows(
        [row for row in perturbed if row[0] <= cutoff],
        [row for row in original if row[0] <= cutoff],
    )


def test_predictions_are_null_without_training_data(spark):
    readings = make_typed_readings(
        spark,
        [
            make_reading(1, "2023-05-01 00:00", 5, 1, 1),
            make_reading(1, "2023-05-01 01:00", 5, 1, 1),
        ],
    )
    weather = make_df(spark, "weather_days")
    holidays = make_df(spark, "holidays")
    for result in (
        forecast.forecast_hourly_flow(readings, weather, holidays),
        forecast.predict_crowding(readings, weather, holidays),
        imputation.impute_remaining_terminals(readings),
    ):
        assert {row[-2:] for row in collect_rows(result)} == {(None, None)}


def test_town_effects_match_least_squares_on_individual_observations(spark, folder):
    observations = select(
        folder,
        """SELECT town, ln(level) - avg(ln(level)) OVER (PARTITION BY grid_id) AS response,
            1, temp, precip > 0, isodow(reading_date) >= 6, reading_date IN (FROM holiday_dates)
        FROM daily JOIN weather USING (reading_date) LEFT JOIN towns USING (grid_id)
        WHERE temp IS NOT NULL AND precip IS NOT NULL""",
    )
    expected = []
    for _, group in observations.groupby("town", dropna=False):
        coefficients, _, rank, _ = np.linalg.lstsq(
            group.iloc[:, 2:].to_numpy(float), group["response"]
        )
        if len(group) >= 30:
            expected.append(
                (
                    group["town"].iloc[0],
                    len(group),
                    *(coefficients.tolist() if rank == 5 else [None] * 5),
                )
            )
    assert_same_rows(collect_rows(queries.flow_drivers(spark, folder)), expected)


def test_effects_are_null_when_no_holiday_was_observed(spark, tiny_folder):
    tables = Tables(spark, tiny_folder)
    rows = collect_rows(
        effects.fit_town_effects(
            tables.readings, tables.grid, tables.weather, make_df(spark, "holidays")
        )
    )
    assert {row[2:] for row in rows} == {(None,) * 5}


def test_cell_profile_clustering(spark, folder, small_folder):
    cells = (
        queries.cluster_cell_profiles(spark, folder)
        .toPandas()
        .set_index("grid_id")
        .sort_index()
    )
    levels = (
        select(folder, "SELECT grid_id, band, c2 FROM active")
        .pivot_table("c2", "grid_id", "band")
        .dropna()
    )
    profiles = levels.div(levels.sum(axis=1), axis=0)[list(BANDS)]
    assert list(cells.index) == list(profiles.index) and np.allclose(
        cells[list(BANDS)], profiles
    )
    centroids = profiles.groupby(cells["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        cells["distance"], distances[np.arange(len(cells)), cells["cluster"]]
    )
    assert (distances.argmin(axis=1) == cells["cluster"]).mean() >= 0.95
    if folder == small_folder:
        assert (cells["distance"] ** 2).sum() <= 0.35 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


def test_identical_profiles_form_one_cluster(spark):
    readings = [
        make_reading(cell, f"2022-07-01 {hour}:00", cell * hour)
        for cell in (1, 2)
        for hour in (10, 14, 20)
    ]
    readings += [make_reading(cell, "2022-07-01", cell) for cell in (1, 2)]
    assert [
        row[-2:]
        for row in collect_rows(
            cell_types.cluster_cell_profiles(make_typed_readings(spark, readings))
        )
    ] == [(0, 0.0)] * 2


def test_profiles_do_not_overflow_on_extreme_counts(spark):
    hours = ("03", "03", "10", "14", "20")
    extremes = ((1, 1.7e308), (2, 1e-300))
    readings = [
        make_reading(cell, f"2022-07-01 {hour}:00", c2)
        for cell, c2 in extremes
        for hour in hours
    ]
    readings += [make_reading(3, f"2022-07-01 {hour}:00", hour) for hour in hours]
    cells = sorted(
        collect_rows(
            cell_types.cluster_cell_profiles(make_typed_readings(spark, readings))
        )
    )
    assert cells[0][1:] == cells[1][1:] and cells[0][1:5] == (0.25,) * 4


def test_segments_include_all_countries_at_high_cardinality(spark):
    common, rare = (
        ";".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("c", 1100), ("r", 900))
    )
    readings = [
        make_reading(cell, "2022-07-01", 1, d1=common if cell else rare)
        for cell in range(6)
    ]
    result = segments.visitor_segments(make_typed_readings(spark, readings)).toPandas()
    assert len(result) == 6 * 2000 and np.allclose(
        result["fitted"], result["share"], atol=2e-5
    )


def test_visitor_segments(spark, folder, small_folder):
    result = queries.visitor_segments(spark, folder).toPandas()
    cell_countries = select(folder, "SELECT grid_id, country FROM listed")
    shares = pd.crosstab(
        cell_countries["grid_id"], cell_countries["country"], normalize="index"
    )
    assert np.allclose(
        result.pivot(index="grid_id", columns="country", values="share"), shares
    )
    weights = np.stack(result["weights"])
    loadings = np.stack(result["loadings"])
    assert (
        weights.shape[1] == loadings.shape[1] == 8
        and (weights >= 0).all()
        and (loadings >= 0).all()
    )
    assert np.allclose(result["fitted"], (weights * loadings).sum(axis=1))
    assert (pd.DataFrame(weights).groupby(result["grid_id"]).nunique() == 1).all(
        axis=None
    )
    assert (pd.DataFrame(loadings).groupby(result["country"]).nunique() == 1).all(
        axis=None
    )
    if folder == small_folder:
        residual_sum_of_squares = ((result["fitted"] - result["share"]) ** 2).sum()
        assert (
            residual_sum_of_squares
            <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )
