"""Data quality checks for the manually maintained dimension tables, surfacing issues the reports handle silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.aggregates import has_multiple_values
from gridflow.functions.geometry import is_closed, parse_ring_points
from gridflow.functions.times import date_of
from gridflow.operators.columns import union_by_name
from gridflow.operators.dimensions import holiday_date


def dimension_issues(
    grid: DataFrame, study_cells: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return one row per key and issue, with columns `table_name, key_text, issue, table_rows`."""
    is_duplicate = F.count("*") > 1
    grid_ids_df = grid.select("grelha_id").distinct()
    return union_by_name(
        [
            _find_issues(
                grid,
                "grid_cells",
                F.col("grelha_id"),
                repeated=is_duplicate,
                conflicting=has_multiple_values("nome")
                | has_multiple_values("freguesia")
                | has_multiple_values("wkt"),
                no_town=F.count("freguesia") == 0,
                no_outline=F.count_if(is_closed(parse_ring_points(F.col("wkt")))) == 0,
            ),
            _find_issues(
                grid,
                "grid_cells",
                F.lower(F.trim("freguesia")),
                town_spelled_differently=has_multiple_values("freguesia"),
            ),
            _find_issues(
                study_cells.join(
                    grid_ids_df, F.col("grid_id") == F.col("grelha_id"), "left"
                ),
                "study_cells",
                F.col("grid_id"),
                repeated=is_duplicate,
                not_in_grid=F.count("grelha_id") == 0,
            ),
            _find_issues(
                weather,
                "weather_days",
                date_of(F.col("datetime")),
                repeated=is_duplicate,
                conflicting=has_multiple_values("temp") | has_multiple_values("precip"),
                incomplete=F.least(
                    F.count("datetime"), _count_finite("temp"), _count_finite("precip")
                )
                == 0,
            ),
            _find_issues(
                holidays,
                "holidays",
                F.col("holiday_date"),
                repeated=is_duplicate,
                ignored=F.count(holiday_date()) == 0,
            ),
        ]
    )


def _count_finite(col_name: str) -> Column:
    return F.count_if(F.abs(col_name) < float("inf"))


def _find_issues(
    df: DataFrame, table_name: str, key: Column, **checks: Column
) -> DataFrame:
    """Group by `key` and return a row naming each aggregate condition in `checks` that is true for the group."""
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        df.groupBy(key.cast("string").alias("key_text"))
        .agg(issues.alias("issues"), F.count("*").alias("table_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            "key_text",
            F.explode("issues").alias("issue"),
            "table_rows",
        )
    )
