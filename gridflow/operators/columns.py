"""Helpers to select, rename, derive, validate and profile columns, and to union DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark does not parse a dot in a CSV header as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return F.col(quoted(name))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` if it has all `columns`, else raise `ValueError`. Unlike Spark, this check is case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order."""
    return require_columns(df, columns).selectExpr(*map(quoted, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two names can be swapped. Names missing from `df` are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def derive_columns(
    df: DataFrame,
    columns: Iterable[str],
    transform: Callable[[Column], Column],
    prefix: str = "",
) -> DataFrame:
    """Apply `transform` to each of `columns`, replacing them or, if `prefix` is given, adding new columns."""
    return df.withColumns({prefix + name: transform(named(name)) for name in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and non-null count, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, map(quoted, df.columns))).alias("counts"),
    )
    return counts.select(
        "row_count", F.posexplode("counts").alias("at", "filled")
    ).select(
        (F.col("at") + 1).alias("position"),
        F.get(F.lit(df.columns), "at").alias("column_name"),
        F.get(F.lit([type_name for _, type_name in df.dtypes]), "at").alias(
            "type_name"
        ),
        "row_count",
        "filled",
    )
