"""Read and write large numbers of small text outputs directly from tasks, with one partition directory per source.

The layout matches `DataFrameWriter.partitionBy`. Spark's writer and reader spend milliseconds on each directory,
and commit or index them all in a single process. Here that work is distributed to the task assigned to each source.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.session import materialize_as_table, get_shuffle_partitions
from gridflow.sources.filesystem import Storage, resolve_arrow_path

_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_BATCH_ROWS = 4096
_LINES_PER_PART = 10_000


def is_arrow_accessible(storage: Storage, folder: str) -> bool:
    """Return whether PyArrow can access `folder`. Some filesystems are only accessible through Spark."""
    try:
        filesystem, base_path = resolve_arrow_path(storage.qualified(folder))
        filesystem.get_file_info(base_path)
    except (OSError, ValueError, ImportError, pa.ArrowException):
        return False
    return True


def source_partition_value(source: Column) -> Column:
    """Return the partition value for a source. As in Spark, null and empty values map to the default partition."""
    return F.coalesce(F.nullif(source, F.lit("")), F.lit(_DEFAULT_PARTITION_NAME))


def write_new_outputs(
    lines: DataFrame, folder: str, column: str, header: str
) -> DataFrame:
    """Write `source, line` rows as one file per source. Skip and return the sources whose partition already exists.

    A null `line` declares its source without adding a record. Files are staged and moved into place once complete, so
    a failed task leaves no partial output, and its retry reports the completed partitions as already existing.
    """
    spark = lines.sparkSession
    storage = Storage(spark)
    folder = storage.qualified(folder)
    staging = storage.new_folder(folder, prefix=".staging-")
    write_batches = partial(
        _write_output_batches,
        folder=folder,
        staging=staging.path,
        column=column,
        header=header,
    )
    sorted_df = lines.repartition(
        get_shuffle_partitions(spark), "source"
    ).sortWithinPartitions("source")
    try:
        return materialize_as_table(
            sorted_df.mapInArrow(write_batches, "source string")
        )
    finally:
        staging.remove()


def write_part_files(lines: DataFrame, folder: str, column: str) -> None:
    """Write `source, number, line` rows to a new `folder`. Each source's part file names sort in line number order.

    Large sources are split across tasks. Each part is written as a hidden file and renamed once complete, so task
    retries are idempotent. The `_SUCCESS` marker is written after all tasks finish.
    """
    spark = lines.sparkSession
    storage = Storage(spark)
    source = source_partition_value(F.col("source"))
    part_index = F.floor(F.col("number") / _LINES_PER_PART)
    parts_df = lines.withColumns({"source": source, "part": part_index}).fillna(
        {"line": ""}
    )
    sorted_df = parts_df.repartition(
        get_shuffle_partitions(spark), "source", "part"
    ).sortWithinPartitions("source", "number")
    write_partition = partial(
        _write_parts, folder=storage.qualified(folder), column=column
    )
    sorted_df.select("source", "part", "line").foreachPartition(write_partition)
    storage.write_text(f"{folder}/_SUCCESS", "")


def read_outputs(sources_df: DataFrame, folder: str, column: str) -> DataFrame:
    """Read the outputs of the distinct sources in `column` as one `source, line` row per record, skipping headers.

    Files are repartitioned by path after listing, so the part files of a large output are read in parallel.
    """
    spark = sources_df.sparkSession
    folder = Storage(spark).qualified(folder)
    num_partitions = get_shuffle_partitions(spark)
    distinct_sources = (
        sources_df.select(sources_df[column].alias("source"))
        .repartition(num_partitions, "source")
        .distinct()
    )
    part_files = distinct_sources.mapInArrow(
        partial(_find_parts, folder=folder, column=column), "source string, path string"
    )
    return part_files.repartition(num_partitions, "path").mapInArrow(
        partial(_read, folder=folder), "source string, line string"
    )


def _write_output_batches(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    staging: str,
    column: str,
    header: str,
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_path(folder)
    attempt_dir = f"{resolve_arrow_path(staging)[1]}/{uuid.uuid4().hex}"
    filesystem.create_dir(attempt_dir)

    def write_if_absent(source: str, rows: Iterable[tuple]) -> bool:
        partition_dir = f"{base_path}/{_partition_folder_name(column, source)}"
        temp_path = f"{attempt_dir}/draft"
        if filesystem.get_file_info(partition_dir).type != arrow_fs.FileType.NotFound:
            return False
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as output:
            output.write(f"{header}\n".encode())
            output.writelines(
                f"{line}\n".encode() for _, line in rows if line is not None
            )
        filesystem.create_dir(partition_dir)
        filesystem.move(temp_path, f"{partition_dir}/part-00000.csv")
        return True

    existing_sources = (
        (source,)
        for source, rows in groupby(_rows(batches), itemgetter(0))
        if not write_if_absent(source, rows)
    )
    return _to_record_batches(existing_sources, "source")


def _write_parts(lines: Iterator[tuple], folder: str, column: str) -> None:
    filesystem, base_path = resolve_arrow_path(folder)
    temp_name = f".draft-{uuid.uuid4().hex}"
    for (source, part_index), rows in groupby(lines, itemgetter(0, 1)):
        partition_dir = f"{base_path}/{_partition_folder_name(column, source)}"
        filesystem.create_dir(partition_dir)
        with filesystem.open_output_stream(
            f"{partition_dir}/{temp_name}", compression=None, buffer_size=1 << 16
        ) as output:
            output.writelines(f"{line}\n".encode() for _, _, line in rows)
        filesystem.move(
            f"{partition_dir}/{temp_name}", f"{partition_dir}/part-{part_index:09d}.txt"
        )


def _find_parts(
    batches: Iterator[pa.RecordBatch], folder: str, column: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_arrow_path(folder)

    def list_part_files(source: str) -> list[str]:
        selector = arrow_fs.FileSelector(
            f"{base_path}/{_partition_folder_name(column, source)}",
            allow_not_found=True,
        )
        return [
            entry.path
            for entry in filesystem.get_file_info(selector)
            if not entry.base_name.startswith(("_", "."))
        ]

    return _to_record_batches(
        (
            (source, path)
            for (source,) in _rows(batches)
            for path in list_part_files(source)
        ),
        "source",
        "path",
    )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_arrow_path(folder)

    def read_records(path: str) -> Iterator[str]:
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8", newline="\n"
        ) as stream:
            yield from islice(_iter_csv_records(stream), 1, None)

    return _to_record_batches(
        (
            (source, line)
            for source, path in _rows(batches)
            for line in read_records(path)
        ),
        "source",
        "line",
    )


def _iter_csv_records(lines: Iterable[str]) -> Iterator[str]:
    """Yield CSV records. Embedded quotes are doubled, so a newline ends a record only when the quote count is even."""
    buffer, quote_count = [], 0
    for line in lines:
        buffer.append(line)
        quote_count += line.count('"')
        if quote_count % 2 == 0:
            yield "".join(buffer).removesuffix("\n")
            buffer.clear()
    if buffer:
        raise ValueError("A stored output ends inside a quoted field.")


def _partition_folder_name(column: str, source: str) -> str:
    return "=".join(
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (column, source)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(values, pa.string()) for values in zip(*chunk)],
            list(column_names),
        )
