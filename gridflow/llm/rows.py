"""Helpers for passing input rows through an operator, regardless of column names or duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridflow.session import get_shuffle_partitions

# IDs may be null or duplicated, so documents are keyed by hashes of both ID and text. The hashes are never null, and
# duplicate texts with different IDs get different keys, which spreads them across tasks.
ROW_KEY = ["id_hash", "text_hash"]

_BUCKETS_PER_TASK = 64


def row_key() -> list[Column]:
    """Return the `ROW_KEY` column expressions for a DataFrame with `doc_id` and `text`."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns of `df` into a `row` struct and select `extra_cols` alongside it, avoiding name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the `row` struct and append `added_cols`, which replace any fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return a multiple of the shuffle partition count that keeps buckets at or below about `bucket_size`."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return num_partitions * (total_size // (bucket_size * num_partitions) + 1)


def group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    """Group by the int column `bucket`, spreading buckets evenly over a partition count that scales with `buckets`."""
    return df.repartitionById(
        bucket_count(df, buckets, _BUCKETS_PER_TASK), "bucket"
    ).groupBy("bucket")
