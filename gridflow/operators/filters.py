"""Row filters."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.bands import DAYTIME_END, DAYTIME_START, is_within_hours
from gridflow.operators.columns import named, quoted
from gridflow.operators.joins import lookup


def filter_parsed(df: DataFrame, condition: Column, *parsed: str) -> DataFrame:
    """Filter like `df.where(condition)` without re-evaluating the expensive `parsed` columns.

    Catalyst pushes a plain filter down by inlining its column expressions, so each string would be parsed once per
    reference, and the scan cannot use such a predicate anyway. Emitting the values from a generator blocks predicate
    pushdown for this filter and any later one, so each string is parsed only once.
    """
    aliases = {name: f"_parsed_{position}" for position, name in enumerate(parsed)}
    generator = F.inline(
        F.when(condition, F.array(F.struct(*map(quoted, parsed))))
    ).alias(*aliases.values())
    exprs = (
        f"{aliases[name]} AS {quoted(name)}" if name in aliases else quoted(name)
        for name in df.columns
    )
    return df.select("*", generator).selectExpr(*exprs)


def compute_once(df: DataFrame, *columns: str) -> DataFrame:
    """Keep all rows, but evaluate `columns` only once, however many later expressions or exploded rows use them."""
    return filter_parsed(df, F.lit(True), *columns)


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is positive. Drop nulls and NaN, which Spark treats as greater than any number.

    The filter is pushed down to the scan for a stored column. For one parsed from text, call `compute_once` first.
    """
    return df.filter((named(column) > 0) & ~F.isnan(named(column)))


def filter_hours(
    df: DataFrame, time_col: str, start: int = DAYTIME_START, end: int = DAYTIME_END
) -> DataFrame:
    """Keep rows whose hour of day is between `start` (inclusive) and `end` (exclusive)."""
    return df.filter(is_within_hours(named(time_col), start, end))


def filter_allow_list(
    df: DataFrame, column: str, allowed: DataFrame | Iterable[int]
) -> DataFrame:
    """Keep rows whose `column` is in `allowed`, a list or a DataFrame's first column. Duplicate IDs have no effect."""
    if not isinstance(allowed, DataFrame):
        return df.filter(named(column).isin(list(allowed)))
    ids = allowed.select(named(allowed.columns[0]).alias(column))
    return lookup(df, ids, column, "left_semi")


def filter_candidates(
    df: DataFrame, wanted: DataFrame, max_words: int = 1 << 20
) -> DataFrame:
    """Prefilter `df` without shuffling it, using a broadcast Bloom filter of the keys in the stored table `wanted`.

    All columns of `wanted` form the key and must have the same types in `df`. Each key sets four bits in one word.
    Too many keys for `max_words` raise the false positive rate, but there are never false negatives.
    """
    num_words = min(wanted.count() // 4 + 1, max_words)
    key_hash = F.xxhash64(*map(quoted, wanted.columns))
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 24) % num_words
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, i) for i in offsets),
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_located(readings: DataFrame) -> DataFrame:
    """Keep typed readings with a non-null `grid_id` and `clock_time`, regardless of their counts."""
    with_cell = readings.filter(F.col("grid_id").isNotNull())
    return filter_parsed(with_cell, F.col("clock_time").isNotNull(), "clock_time")


def filter_by_roaming_count(readings: DataFrame, condition: Column) -> DataFrame:
    """Keep readings with a cell and clock time whose roaming count, `c2`, satisfies `condition`."""
    with_cell = readings.filter(F.col("grid_id").isNotNull())
    return filter_parsed(
        with_cell, F.col("clock_time").isNotNull() & condition, "clock_time", "c2"
    )


def filter_active(readings: DataFrame) -> DataFrame:
    """Keep readings with a cell, a clock time and a positive roaming count. These feed nearly all reports."""
    return filter_by_roaming_count(readings, F.col("c2") > 0)
