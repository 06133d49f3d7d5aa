"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "row key size range shard slot label lot block weight epoch budget score found blocks kept removed spans firsts "
    "id_hash text_hash node group digest words item_ids contaminated payload head code rank"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid shared passages between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 10)))
        for _ in range(count)
    ]


def make_text(count: int, seed: int) -> str:
    """Generate a string of `count` space-separated random words."""
    return " ".join(words(count, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, make_text(150_000, 903)),
        (None, make_text(40, 904)),
        (None, None),
        (905, make_text(40, 905)),
        (905, make_text(40, 905)),
        (905, make_text(40, 906)),
        (907, "\x00😀"),
    ]


def with_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Append deliberately invalid UTF-8 bytes to the `text` column."""
    return docs.withColumn("text", F.concat("text", F.lit(b" \xff\xc3").cast("string")))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, a column with a dotted name, and a map column."""
    extra_columns = {name: F.lit("theirs") for name in [*CLASHING_COLUMNS, "a.b"]}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    """Assert that `result_df` preserves the columns of `input_df`, except those replaced by `added_columns`."""
    assert result_df.columns == [
        *(name for name in input_df.columns if name not in added_columns),
        *added_columns,
    ]
    passthrough_columns = [
        F.col(f"`{name}`")
        for name in [*CLASHING_COLUMNS, "a.b"]
        if name not in added_columns
    ]
    assert {
        value
        for row in result_df.select(*passthrough_columns).distinct().collect()
        for value in row
    } == {"theirs"}
