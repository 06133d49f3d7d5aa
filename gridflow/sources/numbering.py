"""Assign sequential numbers to scanned records in their original file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.joins import lookup
from gridflow.operators.ordered import preceding_rows_window, sum_before
from gridflow.session import materialize_as_table


def number_records(
    records: DataFrame, order_col: str, start: int, through: DataFrame | None = None
) -> DataFrame:
    """Replace `order_col`, a scan's `record_order`, with consecutive integers beginning at `start`.

    Numbering restarts in each file unless `through`, a table of `path, file_id`, is given; it then continues across
    files in ID order. Records are not sorted: the scan assigns consecutive row IDs within each file split, so each
    split only needs an offset. `records` must not be filtered after the scan has assigned those IDs.
    """
    scanned = materialize_as_table(
        records.select(f"{order_col}.*", *records.drop(order_col).columns)
    )
    keys = ["path", "file_block_start"]
    splits = scanned.groupBy(*keys).agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    if through is None:
        splits = splits.withColumn(
            "before",
            F.zeroifnull(F.sum("rows").over(preceding_rows_window(keys[:1], keys[1]))),
        )
    else:
        splits = sum_before(
            splits.join(through, "path"),
            [],
            keys[1],
            F.col("file_id"),
            "rows",
            "before",
        )
    offsets = splits.select(
        *keys, (start + F.col("before") - F.col("first_row")).alias("offset")
    )
    numbered = lookup(scanned, materialize_as_table(offsets), keys)
    return numbered.withColumn(order_col, F.col("row") + F.col("offset")).select(
        *records.columns
    )
