"""Look at physical plans."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """The formatted plan."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """The names of the plan's steps, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """The names of all columns that pass through a shuffle."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))
