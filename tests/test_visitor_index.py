"""Test the daily visitor index against a direct least-squares fit that estimates all effects jointly."""

import numpy as np
import pandas as pd
import pytest

from gridflow.plans.models import queries
from gridflow.plans.models.visitor_index import town_visitor_index
from tests.builders import make_df, make_reading, make_typed_readings
from tests.compare import collect_rows, select

OBSERVATIONS_SQL = """SELECT town, grid_id, hour(hour_start) AS hour, hour_start::DATE AS day, ln(level) AS response
    FROM hourly LEFT JOIN towns USING (grid_id)"""


def fit_reference_model(observations):
    expected = {}
    for town, rows in observations.groupby("town", dropna=False):
        cell_hour_dummies = pd.get_dummies(
            rows.groupby(["grid_id", "hour"]).ngroup()
        ).to_numpy(float)
        day_dummies = pd.get_dummies(rows["day"])
        design = np.hstack([day_dummies.to_numpy(float), cell_hour_dummies])
        penalty = np.diag(np.arange(design.shape[1]) < day_dummies.shape[1])
        effects = np.linalg.solve(
            design.T @ design + penalty, design.T @ rows["response"].to_numpy()
        )
        for day, effect in zip(day_dummies.columns, effects):
            grid_ids = rows["grid_id"][day_dummies[day]]
            expected[None if pd.isna(town) else town, day] = (
                len(grid_ids),
                grid_ids.nunique(),
                np.exp(effect),
            )
    return expected


@pytest.mark.parametrize(
    "session, tables", [("spark", "small_folder"), ("awkward_spark", "odd_folder")]
)
def test_index_matches_penalised_least_squares_fit(request, session, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_rows(
        queries.town_visitor_index(request.getfixturevalue(session), folder)
    )
    expected = fit_reference_model(select(folder, OBSERVATIONS_SQL))
    assert len(rows) == len(expected) > 0
    for town, day, *metrics in rows:
        assert metrics == pytest.approx(expected[town, day], rel=1e-8)


@pytest.mark.parametrize("size", [1, 4e307])
def test_index_is_invariant_to_cell_scale(spark, size):
    # Synthetic data: one cell quadruples from day 1 to day 2, and a much busier cell reports only on day 1.
    rising_readings = [
        make_reading(1, "2022-07-01 10:00", size),
        *[make_reading(1, "2022-07-02 10:00", 4 * size)] * 2,
    ]
    readings_df = make_typed_readings(
        spark, [*rising_readings, make_reading(2, "2022-07-01 10:00", 1000)]
    )
    index_df = town_visitor_index(readings_df, make_df(spark, "grid_cells")).orderBy(
        "reading_date"
    )
    assert [row[-1] for row in collect_rows(index_df)] == pytest.approx(
        [2**-0.5, 2**0.5]
    )
