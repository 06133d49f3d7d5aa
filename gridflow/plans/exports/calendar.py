"""Build the calendar dimension for the study period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.times import is_weekend
from gridflow.operators.joins import flag_holidays
from gridflow.sources.inputs import date_spine

STUDY_START = dt.date(2022, 6, 1)
STUDY_END = dt.date(2023, 6, 30)


def build_calendar_dimension(
    holidays: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END
) -> DataFrame:
    """Return one row per date from `start` to `end`, with weekend and public holiday flags.

    Raises `ValueError` if a year has no holiday list, since its holidays would otherwise be treated as regular days.
    """
    required_years = (
        [f"{year:04d}" for year in range(start.year, end.year + 1)]
        if start <= end
        else []
    )
    available_years = (
        holidays.filter(F.col("list_year").isin(required_years))
        .select("list_year")
        .distinct()
        .collect()
    )
    if missing_years := sorted(
        set(required_years) - {year for (year,) in available_years}
    ):
        raise ValueError(f"There is no holiday list for {', '.join(missing_years)}")
    dates = date_spine(holidays.sparkSession, start, end).withColumn(
        "is_weekend", is_weekend(F.col("date"))
    )
    return flag_holidays(dates, holidays, "date")
