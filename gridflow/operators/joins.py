"""Join readings to the grid, weather and holiday dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.times import date_of
from gridflow.operators.columns import named, quoted, select_columns
from gridflow.operators.dimensions import cell_directory, holiday_dates
from gridflow.session import materialize_as_table, get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of `df`, as derived from its files, is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than the average shuffle partition, with the partitions each needs in `_copies`.

    There are always fewer hot keys than shuffle partitions, so the result is safe to broadcast.
    """
    counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_task = counts.select(
        F.sum("_rows") / get_shuffle_partitions(facts.sparkSession)
    ).scalar()
    return counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_task).alias("_copies")
    ).filter(F.col("_copies") > 1)


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join unaggregated, possibly skewed facts to a dimension table.

    A small dimension is broadcast to avoid shuffling the facts. A large one uses a salted join: only dimension rows
    with hot keys (see `find_hot_keys`) are replicated, in proportion to key frequency, and each fact is salted by a
    hash of its `record_id` (or of the whole row if absent), so task retries are deterministic. Counting key
    frequencies takes one pass over the facts, so streaming input must be joined one micro-batch at a time.

    `how` may be any join type that drops unmatched dimension rows. The column order of `facts` is preserved.
    """
    keys = [on] if isinstance(on, str) else list(on)
    fact_cols = facts.columns
    if fits_broadcast(dimension):
        joined = facts.join(F.broadcast(dimension), keys, how)
    else:
        hot_keys = F.broadcast(materialize_as_table(find_hot_keys(facts, keys)))
        # Null join keys never match, so their rows can go to any partition.
        has_null_key = reduce(or_, map(F.isnull, keys))
        copies = F.coalesce("_copies", F.lit(1))
        num_salts = F.when(
            has_null_key, get_shuffle_partitions(facts.sparkSession)
        ).otherwise(copies)
        salt = F.pmod(F.xxhash64(*map(quoted, _hashable_columns(facts))), num_salts)
        salted = (
            facts.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_copies")
        )
        replicated = dimension.join(hot_keys, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), copies - 1))
        )
        joined = salted.join(replicated.drop("_copies"), [*keys, "_salt"], how).drop(
            "_salt"
        )
    return joined.selectExpr(*map(quoted, dict.fromkeys([*fact_cols, *joined.columns])))


def _hashable_columns(facts: DataFrame) -> list[str]:
    """Return the columns that identify a fact row, excluding map columns, which Spark cannot hash."""
    if "record_id" in facts.columns:
        return ["record_id"]
    return [name for name, dtype in facts.dtypes if "map<" not in dtype]


def join_grid_using(
    df: DataFrame, grid: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Left join the grid's `columns` on a join key that has the same name on both sides.

    Unmatched rows are kept with nulls. Duplicate keys in the grid produce one output row per match.
    """
    return lookup(df, select_columns(grid, [on, *columns]), on)


def join_grid(
    df: DataFrame,
    grid: DataFrame,
    left_on: str = "grid_id",
    right_on: str = "grelha_id",
    columns: Sequence[str] = ("nome", "freguesia", "wkt"),
) -> DataFrame:
    """Add each cell's name, town and shape, like `join_grid_using` but for join keys with different names."""
    return join_grid_using(
        df, grid.withColumnRenamed(right_on, left_on), left_on, columns
    )


def join_daily_weather(
    df: DataFrame, weather: DataFrame, time: str = "clock_time"
) -> DataFrame:
    """Left join `temp` and `precip` from every weather row on the date of `time`. Unmatched dates get nulls."""
    weather_by_date = weather.select(
        date_of(F.col("datetime")).alias("_date"), "temp", "precip"
    )
    return lookup(
        df.withColumn("_date", date_of(named(time))), weather_by_date, "_date"
    ).drop("_date")


def with_town(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Add `town` and `place` to rows already aggregated per cell, without join fan-out."""
    return cells.join(cell_directory(grid), "grid_id", "left")


def flag_study_cells(cells: DataFrame, study_cells: DataFrame) -> DataFrame:
    """Add a non-null `in_study` flag to rows already aggregated per cell."""
    study_flags = (
        study_cells.select("grid_id").distinct().withColumn("in_study", F.lit(True))
    )
    return cells.join(study_flags, "grid_id", "left").fillna({"in_study": False})


def flag_holidays(
    df: DataFrame, holidays: DataFrame, date: str = "reading_date"
) -> DataFrame:
    """Add a non-null `is_public_holiday` flag for the dates in column `date`."""
    holiday_flags = (
        holiday_dates(holidays).toDF(date).withColumn("is_public_holiday", F.lit(True))
    )
    return lookup(df, holiday_flags, date).fillna({"is_public_holiday": False})
