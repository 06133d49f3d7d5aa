"""Read deliveries: CSV files with their own headers, represented as rows with a `file_id` and a `file_name`.

A higher `file_id` means a later arrival, and a redelivered file reuses its name. Table rows store the file contents in
`file_bytes`. Rows from `list_deliveries` have a `path` instead, and their contents are read only when selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.functions.csv_text import first_record, split_fields, split_records
from gridflow.operators.filters import compute_once
from gridflow.operators.joins import fits_broadcast, lookup
from gridflow.session import materialize_as_table, get_shuffle_partitions
from gridflow.sources.csv_files import (
    LATIN_1,
    UTF_8,
    collect_header_names,
    read_headers,
    scan_lines,
    with_multiline_flag,
)
from gridflow.sources.listing import Patterns, list_files, open_file, with_scan_path
from gridflow.sources.numbering import number_records

SPLIT_THRESHOLD_BYTES = 128 << 20

# A non-splittable file must fit in a single value. Spark limits values to 2 GB, and decoding may double the size.
WHOLE_FILE_LIMIT = 1 << 30
FILE_TOO_LARGE_ERROR = "The file is too large to be read whole, and line breaks inside quotes keep it from being split."

_BLOCK_BYTES = 1 << 20
_IDS_PER_MILLISECOND = 1_000_000
_LISTING_COLUMNS = ("path", "size", "modified_ms", "error", "by_line")


def with_arrival_id(files: DataFrame) -> DataFrame:
    """Add a `file_id` to a file listing, ordered by modification time and then by path."""
    rank = F.row_number().over(Window.partitionBy("modified_ms").orderBy("path")) - 1
    return files.withColumn(
        "file_id", F.col("modified_ms") * _IDS_PER_MILLISECOND + rank
    )


def list_deliveries(
    spark: SparkSession,
    patterns: Patterns,
    encoding: str = LATIN_1,
    split_above: int = SPLIT_THRESHOLD_BYTES,
    suffix: str = "",
) -> DataFrame:
    """List the matching files, each with its `header`, or an `error` if it is unreadable.

    Files larger than `split_above` bytes are split across tasks, which does not affect the records or their numbering.
    """
    files = materialize_as_table(
        read_headers(with_arrival_id(list_files(spark, patterns, suffix)), encoding)
    )
    large_files = files.filter(
        (F.col("size") > min(split_above, WHOLE_FILE_LIMIT)) & F.col("error").isNull()
    )
    if large_files.isEmpty():
        return files.withColumn("by_line", F.lit(False))
    modes = with_multiline_flag(with_scan_path(large_files)).select(
        "path", (~F.col("quoted_breaks")).alias("by_line")
    )
    too_large = ~F.col("by_line") & (F.col("size") > WHOLE_FILE_LIMIT)
    return materialize_as_table(
        files.join(modes, "path", "left")
        .fillna({"by_line": False})
        .withColumn("header", F.when(~too_large, F.col("header")))
        .withColumn(
            "error", F.coalesce("error", F.when(too_large, FILE_TOO_LARGE_ERROR))
        )
    )


def is_listing(files: DataFrame) -> bool:
    """Return whether `files` is a file listing rather than a table of file contents."""
    return "path" in files.columns


def with_contents(listing: DataFrame) -> DataFrame:
    """Add `file_bytes` to a file listing. Each task loads one file at a time."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                with open_file(path) as stream:
                    yield batch.slice(i, 1).append_column(
                        "file_bytes", pa.array([stream.read()])
                    )

    repartitioned = listing.repartition(
        get_shuffle_partitions(listing.sparkSession), "path"
    )
    return repartitioned.mapInArrow(
        read_contents, StructType([*listing.schema]).add("file_bytes", "binary")
    )


def is_csv_name() -> Column:
    """Return a predicate for deliveries whose name ends in `.csv` (case-sensitive)."""
    return F.col("file_name").endswith(".csv")


def with_header(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Add `header`: the raw column names from each file's first record, or null if it has no records."""
    if is_listing(files):
        return files
    raw_headers = files.withColumn(
        "header", first_record(F.decode("file_bytes", encoding))
    )
    return compute_once(
        raw_headers.withColumn("header", split_fields(F.col("header"))), "header"
    )


def split_by_utf8(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those with valid and invalid UTF-8. Unreadable files count as valid."""
    is_valid = F.is_valid_utf8(F.col("file_bytes").cast("string"))
    if not is_listing(files):
        return files.filter(is_valid), files.filter(~is_valid)
    whole_files, large_files = _split_by_read_mode(files)
    chunks = whole_files.select("path", "file_bytes")
    if large_files is not None:
        chunks = chunks.union(
            scan_lines(large_files).select(
                "record_order.path", F.col("line").cast("binary")
            )
        )
    invalid_paths = materialize_as_table(
        chunks.filter(~is_valid).select("path").distinct()
    )
    return files.join(invalid_paths, "path", "left_anti"), files.join(
        invalid_paths, "path", "left_semi"
    )


def parse_file_records(
    files: DataFrame,
    encoding: str = LATIN_1,
    keep_header: bool = False,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Parse deliveries that have a `header` into one row per record, with a 1-based `record_no` and a `fields` array.

    With `keep_header`, the header is included as record 0. `chosen` is an optional materialized table that is
    inner-joined on `file_id`: each of its rows gets that file's records and keeps its other columns.
    """
    if not is_listing(files):
        raw_df = _split_into_records(files, encoding, chosen)
    else:
        whole_files, large_files = _split_by_read_mode(
            files if chosen is None else files.join(chosen, "file_id")
        )
        raw_df = _split_into_records(whole_files.drop(*_LISTING_COLUMNS), encoding)
        if large_files is not None:
            raw_df = raw_df.unionByName(
                _read_numbered_lines(large_files, encoding).select(*raw_df.columns)
            )
    records = raw_df.filter(F.col("record_no") >= (0 if keep_header else 1))
    return records.withColumn("fields", split_fields(F.col("text"))).drop("text")


def _split_by_read_mode(listing: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split readable files into those read whole (with contents) and those read by line (`None` if there are none)."""
    large_files = listing.filter("by_line")
    whole_files = with_contents(
        listing.filter(~F.col("by_line") & F.col("header").isNotNull())
    )
    return whole_files, None if large_files.isEmpty() else with_scan_path(large_files)


def _read_numbered_lines(large_files: DataFrame, encoding: str) -> DataFrame:
    text = F.decode(F.col("line").cast("binary"), encoding).alias("text")
    lines = scan_lines(
        large_files.select("path", "file_name", "scan_path").dropDuplicates(["path"])
    )
    records = lines.select(
        F.col("record_order.path").alias("file"),
        F.col("record_order").alias("record_no"),
        text,
    )
    return lookup(
        number_records(records, "record_no", 0).withColumnRenamed("file", "path"),
        large_files,
        "path",
    )


def _split_into_records(
    files: DataFrame, encoding: str, chosen: DataFrame | None = None
) -> DataFrame:
    """Explode `file_bytes` into one row per record, with a 0-based `record_no` and its `text`.

    The task that reads a file only finds the record boundaries. Records are then repartitioned in blocks, each with one
    copy of the file's columns, so that field parsing stays balanced even when file sizes are skewed. If `chosen` is too
    large to broadcast, it is joined in the same shuffle.
    """
    block_keys = ["file_id", "block"]
    num_partitions = get_shuffle_partitions(files.sparkSession)
    num_blocks = F.floor(F.length("file_bytes") / _BLOCK_BYTES) + 1
    block_index = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    if chosen is not None:
        # New deliveries have the highest IDs, so this range filter usually lets the scan skip all older ones.
        files = files.filter(
            F.col("file_id").between(
                *chosen.agg(F.min("file_id"), F.max("file_id")).first()
            )
        )
        if fits_broadcast(chosen):
            files, chosen = files.join(F.broadcast(chosen), "file_id"), None

    file_columns = [name for name in files.columns if name != "file_bytes"]
    split_df = files.withColumns(
        {"texts": split_records(F.decode("file_bytes", encoding)), "blocks": num_blocks}
    )
    start, end = (
        (F.size("texts") * (F.col("block") + offset) / F.col("blocks")).cast("int")
        for offset in (0, 1)
    )
    blocks = (
        compute_once(split_df, "texts")
        .select("*", block_index)
        .select(
            *file_columns,
            "block",
            start.alias("start"),
            F.slice("texts", start + 1, end - start).alias("texts"),
        )
        .repartition(num_partitions, *block_keys)
    )
    if chosen is not None:
        blocks = blocks.join(
            files.select("file_id", block_index).join(chosen, "file_id"), block_keys
        )
    records = blocks.select("*", F.posexplode("texts").alias("at", "text"))
    numbered = records.withColumn(
        "record_no", (F.col("start") + F.col("at")).cast("long")
    )
    return numbered.drop("block", "start", "texts", "at")


def field(name: str | Column) -> Column:
    """Return a record's raw value for column `name`, or null if the column is missing or the record is too short."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def last_place(name: str | Column) -> Column:
    """Return the 0-based index of the last occurrence of `name` in `header`, or null if it is missing."""
    return (
        F.array_size("header")
        - F.nullifzero(F.array_position(F.reverse("header"), name))
    ).cast("int")


def scan_csv_raw(
    spark: SparkSession, patterns: Patterns, encoding: str = UTF_8
) -> DataFrame:
    """Read all columns as raw strings, with no null conversion. Empty or missing fields become empty strings.

    Records containing only spaces are kept. A duplicate header name resolves to its last occurrence.
    """
    files = list_deliveries(spark, patterns, encoding, suffix=".csv")
    names = collect_header_names(files)
    indexed_files = compute_once(
        files.withColumn("places", F.transform(F.lit(names), last_place)), "places"
    )
    values = (
        F.coalesce(F.get("fields", F.col("places")[i]), F.lit(""))
        for i in range(len(names))
    )
    return parse_file_records(indexed_files, encoding).select(*values).toDF(*names)
