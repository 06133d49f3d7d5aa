"""List input files and run per-file operations on the executors.

A listing is a DataFrame of `path, file_name, size, modified_ms`. Paths are collected only for Spark's built-in readers.
"""

from __future__ import annotations

import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridflow.operators.columns import union_by_name
from gridflow.operators.joins import lookup
from gridflow.session import (
    materialize_as_table,
    create_scratch_folder,
    get_shuffle_partitions,
)
from gridflow.sources.filesystem import Storage, resolve_arrow_path, escape_glob

Patterns = str | Sequence[str]

# Lineage columns that identify a record's source. `record_order` sorts records in their original file order.
ORIGIN_COLUMNS = ("source_file", "record_order")

# Hadoop marker, checksum and in-progress files. These are the only files excluded from a listing.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_", re.DOTALL)


def list_files(
    spark: SparkSession,
    patterns: Patterns,
    suffix: str = ".csv",
    folders_are_files: bool = False,
) -> DataFrame:
    """List files matching paths or globs, including empty files. A folder expands to its files ending in `suffix`.

    With `folders_are_files`, these are treated as part files and use the folder's name as `file_name`. Raises
    `FileNotFoundError` if a pattern matches no files.
    """
    patterns, storage = (
        [patterns] if isinstance(patterns, str) else list(patterns)
    ), Storage(spark)
    searches = [
        (pattern, *search)
        for pattern in patterns
        for search in storage.searches(pattern)
    ]
    matched_files = materialize_as_table(
        spark.createDataFrame(
            searches, "pattern string, folder string, names string"
        ).mapInArrow(
            partial(
                _list_matching_files, suffix=suffix, folders_are_files=folders_are_files
            ),
            "pattern string, path string, file_name string, size long, modified_ms long",
        )
    )
    if unmatched_patterns := set(patterns) - set(
        matched_files.agg(F.collect_set("pattern")).first()[0]
    ):
        raise FileNotFoundError(
            f"No file matches {', '.join(sorted(unmatched_patterns))}"
        )
    return matched_files.drop("pattern").distinct()


def _list_matching_files(
    batches: Iterator[pa.RecordBatch], suffix: str, folders_are_files: bool
) -> Iterator[pa.RecordBatch]:
    for search in (search for batch in batches for search in batch.to_pylist()):
        rows = []
        for path, match in _iter_matching_entries(search["folder"], search["names"]):
            files = (
                [(path, match)]
                if match.is_file
                else _iter_matching_entries(path, f".*{re.escape(suffix)}")
            )
            for file_path, file in files:
                if file.is_file:
                    name = (match if folders_are_files else file).base_name
                    rows.append(
                        (
                            search["pattern"],
                            file_path,
                            name,
                            file.size,
                            (file.mtime_ns or 0) // 1_000_000,
                        )
                    )
        if rows:
            yield pa.record_batch(
                list(zip(*rows)),
                ["pattern", "path", "file_name", "size", "modified_ms"],
            )


def _iter_matching_entries(
    folder: str, name_regex: str
) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
    fs, fs_path = resolve_arrow_path(folder)
    for entry in fs.get_file_info(arrow_fs.FileSelector(fs_path)):
        if re.fullmatch(
            name_regex, entry.base_name, re.DOTALL
        ) and not _MARKER_FILE_PATTERN.fullmatch(entry.base_name):
            yield f"{folder.rstrip('/')}/{entry.base_name}", entry


def open_file(path: str) -> BinaryIO:
    """Open a listed file as a binary stream, decompressing it based on its extension as Spark's readers do."""
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_stream(fs_path)


def map_files(
    files: DataFrame,
    output_col: str,
    return_type: pa.DataType,
    func: Callable[[str], object],
) -> DataFrame:
    """Apply `func` to each path and store the result in `output_col`. Files are repartitioned across all tasks."""

    def apply_to_batch(paths: pa.Array) -> pa.Array:
        return pa.array([func(path) for path in paths.to_pylist()], return_type)

    result = F.arrow_udf(
        apply_to_batch, from_arrow_type(return_type)
    ).asNondeterministic()("path")
    return files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    ).withColumn(output_col, result)


def with_digest(files: DataFrame) -> DataFrame:
    """Add `digest`, the SHA-256 of each file. Unlike a timestamp, it changes exactly when the contents do."""

    def compute_digest(path: str) -> str:
        with open_file(path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    return materialize_as_table(map_files(files, "digest", pa.string(), compute_digest))


def with_scan_path(files: DataFrame) -> DataFrame:
    """Add `scan_path`, the path from which Spark can read each file.

    Spark silently skips names starting with `_` or `.`, so these files are first copied to the shared scratch folder.
    """
    is_hidden = F.col("path").rlike(r"/[_.][^/]*\z")
    visible = files.where(~is_hidden).withColumn("scan_path", F.col("path"))
    if files.where(is_hidden).isEmpty():
        return visible
    scratch_folder = Storage(files.sparkSession).qualified(
        create_scratch_folder(files.sparkSession)
    )

    def copy(path: str) -> str:
        target = f"{scratch_folder}/{uuid.uuid4().hex}{path.rpartition('/')[2]}"
        fs, fs_path = resolve_arrow_path(target)
        with open_file(path) as source, fs.open_output_stream(fs_path) as sink:
            shutil.copyfileobj(source, sink)
        return target

    return materialize_as_table(
        visible.unionByName(
            map_files(files.where(is_hidden), "scan_path", pa.string(), copy)
        )
    )


def scan_files(
    files: DataFrame,
    group_by: Sequence[str],
    reader: Callable[[list[str], Row], DataFrame],
) -> DataFrame:
    """Scan files that have a `scan_path`, calling `reader` once per distinct combination of the `group_by` columns.

    `reader` receives the paths and a row with those columns. The scans are unioned by name with `ORIGIN_COLUMNS` added.
    """
    is_renamed = F.col("file_name") != file_name_of(F.col("scan_path"))
    groups = files.groupBy(*group_by).agg(
        F.sort_array(F.collect_list("scan_path")).alias("paths"),
        F.bool_or(is_renamed).alias("renamed"),
    )
    scans = []
    for group in sorted(groups.collect(), key=lambda group: group.paths):
        scan = reader([escape_glob(path) for path in group.paths], group)
        scan_path = decode_scan_path(F.col("_metadata.file_path"))
        row_id = F.monotonically_increasing_id()
        tagged = scan.select(
            "*",
            scan_path.alias("scan_path"),
            "_metadata.file_block_start",
            row_id.alias("row"),
        )
        if group.renamed:
            tagged = lookup(
                tagged, files.select("scan_path", "path", "file_name"), "scan_path"
            )
        else:
            tagged = tagged.withColumns(
                {
                    "path": F.col("scan_path"),
                    "file_name": file_name_of(F.col("scan_path")),
                }
            )
        record_order = F.struct("path", "file_block_start", "row")
        scans.append(
            tagged.select(*scan.columns, "file_name", record_order).toDF(
                *scan.columns, *ORIGIN_COLUMNS
            )
        )
    return union_by_name(scans)


def file_name_of(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def decode_scan_path(uri: Column) -> Column:
    """Percent-decode a path reported by a scan to match the listing format. Literal plus signs are preserved."""
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
