"""Registry of queries that run on a directory of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "plans.exports",
    "plans.deliveries",
    "plans.loading",
    "plans.quality",
    "plans.flow",
    "plans.countries",
    "plans.spatial",
    "plans.estimates",
    "plans.models",
    "plans.steps",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each subject's `queries` module, keyed by name."""
    modules = [import_module(f"gridflow.{subject}.queries") for subject in SUBJECTS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
