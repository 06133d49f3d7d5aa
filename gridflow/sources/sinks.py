"""Distributed writers that save results as directories of part files. Each sink overwrites its previous output."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.functions.times import as_utc_clock
from gridflow.operators.columns import named, quoted
from gridflow.operators.joins import lookup
from gridflow.session import (
    with_isolated_session,
    materialize_as_table,
    open_output_files,
    scratch_scope,
    get_shuffle_partitions,
)
from gridflow.sources.filesystem import Storage, escape_glob
from gridflow.sources.source_folders import (
    write_new_outputs,
    write_part_files,
    read_outputs,
    source_partition_value,
    is_arrow_accessible,
)

# By default, Spark trims whitespace and escapes quotes with a backslash.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

COMPRESSIONS = ("none", "gzip")

# Gzipped and multiline CSV files are not splittable (one task reads the whole file), so file size must be bounded.
ROWS_PER_FILE = 250_000

_MAX_OPEN_FILES = 32

# Break-even point: passing about this many lines through Python costs as much as Spark's per-directory write overhead.
_LINES_PER_SUBFOLDER = 250


def format_as_strings(df: DataFrame) -> DataFrame:
    """Convert every column to its export string format. Timestamps use UTC, and nested types are serialized as JSON."""

    def format_column(value: Column, dtype: str) -> Column:
        if dtype == "timestamp":
            return F.concat(as_utc_clock(value).cast("string"), F.lit("+00:00"))
        return (
            F.to_json(value)
            if dtype.startswith(("array", "map", "struct"))
            else value.cast("string")
        )

    return df.withColumns(
        {
            name: format_column(named(name), dtype)
            for name, dtype in df.dtypes
            if dtype != "string"
        }
    )


def partitioned(df: DataFrame, column: str, gathered: bool = False) -> DataFrameWriter:
    """Return a writer that partitions by `column` and overwrites the entire target.

    Rebalancing compacts each small partition into one file and splits large ones across tasks. Set `gathered` to
    skip the shuffle when the rows are already distributed that way.
    """
    writer = (df if gathered else df.hint("rebalance", column)).write.mode("overwrite")
    return writer.option("partitionOverwriteMode", "static").partitionBy(column)


def _get_max_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or ROWS_PER_FILE


def _build_text_writer(df: DataFrame, compression: str) -> DataFrameWriter:
    """Build a text export writer. Exports are repetitive, so the fastest gzip level already compresses them well."""
    max_rows = _get_max_rows_per_file(df.sparkSession)
    writer = df.write.mode("overwrite").options(
        compression=compression, maxRecordsPerFile=max_rows
    )
    return writer.option("zlib.compress.level", "BEST_SPEED")


def write_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write UTF-8 CSV with a header, preserving strings. Null is an empty field, and an empty string is `""`."""
    _build_text_writer(format_as_strings(df), compression).csv(
        folder, header=True, **CSV_DIALECT
    )


def write_csv_per_source(
    df: DataFrame,
    folder: str,
    source: str = "source",
    all_sources: DataFrame | None = None,
    compression: str = "none",
) -> None:
    """Write CSV like `write_csv`, partitioned by `source`. Partitions of other sources are left unchanged.

    A source in `all_sources` that has no rows gets a header-only file, which overwrites its stale rows.
    """
    text = format_as_strings(df)
    sources_df = (
        text.select(source).limit(0)
        if all_sources is None
        else format_as_strings(all_sources.select(source))
    )
    has_many_sources = (
        text.select(source).union(sources_df).distinct().limit(_MAX_OPEN_FILES).count()
        == _MAX_OPEN_FILES
    )
    with scratch_scope():
        if (
            has_many_sources
            and compression == "none"
            and is_arrow_accessible(Storage(df.sparkSession), folder)
        ):
            text, sources_df = (
                frame.withColumn(source, source_partition_value(named(source)))
                for frame in (text, sources_df)
            )
            sources_df = _write_small_sources(text, sources_df, folder, source)
            if sources_df.isEmpty():
                return
            text = lookup(text, sources_df, source, "left_semi")
        _overwrite_source_partitions(
            text, folder, source, compression, has_many_sources, header=True
        )
        if all_sources is not None:
            empty_sources = sources_df.distinct().join(
                text.select(source).distinct(), source, "left_anti"
            )
            header_rows = empty_sources.select(
                source,
                *(F.lit(name).alias(name) for name in df.columns if name != source),
            )
            _overwrite_source_partitions(
                header_rows, folder, source, compression, has_many_sources, header=False
            )


def _write_small_sources(
    text: DataFrame, sources_df: DataFrame, folder: str, source: str
) -> DataFrame:
    """Write new partitions that fit in a single file, and return the remaining sources for Spark's writer."""
    spark = text.sparkSession
    columns = [name for name in text.columns if name != source]
    (header,) = (
        spark.range(1, numPartitions=1)
        .select(F.to_csv(F.struct(*map(F.lit, columns)), CSV_DIALECT))
        .first()
    )
    row_counts = text.groupBy(source).agg(F.count("*").alias("_rows"))
    large_sources = materialize_as_table(
        row_counts.filter(F.col("_rows") > _get_max_rows_per_file(spark)).select(source)
    )
    lines = (
        text.select(
            source, F.to_csv(F.struct(*map(named, columns)), CSV_DIALECT).alias("_line")
        )
        .union(sources_df.distinct().withColumn("_line", F.lit(None)))
        .transform(lookup, large_sources, source, "left_anti")
    )
    return large_sources.union(
        write_new_outputs(lines.toDF("source", "line"), folder, source, header)
    )


def _overwrite_source_partitions(
    text: DataFrame,
    folder: str,
    source: str,
    compression: str,
    has_many_sources: bool,
    header: bool,
) -> None:
    """Overwrite the partitions present in `text`. Shuffle only if there are many sources, to reduce the file count.

    Range partitioning splits a large source across tasks. The task count is fixed, as many tiny sources are costly too.
    """
    spark = text.sparkSession
    if has_many_sources:
        text = text.repartitionByRange(
            get_shuffle_partitions(spark), source, F.hash(*map(quoted, text.columns))
        )
    else:
        # A concurrent write would fail if the open file limit changed between its planning and execution.
        text = with_isolated_session(text)
    writer = (
        _build_text_writer(text, compression)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(source)
    )
    with (
        nullcontext()
        if has_many_sources
        else open_output_files(text.sparkSession, _MAX_OPEN_FILES)
    ):
        writer.csv(folder, header=header, **CSV_DIALECT)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` or `write_csv_per_source` and cast it to its original `schema`."""
    string_schema = _build_string_schema(schema.names)
    text = spark.read.csv(
        escape_glob(folder),
        schema=string_schema,
        header=True,
        multiLine=True,
        **CSV_DIALECT,
    )
    return _cast_to_schema(text, schema)


def read_csv_per_source(
    sources_df: DataFrame, folder: str, schema: StructType, source: str = "source"
) -> DataFrame:
    """Read the `write_csv_per_source` partitions listed in `sources_df`. Scales to any number of sources."""
    spark = sources_df.sparkSession
    if not is_arrow_accessible(Storage(spark), folder):
        return lookup(
            read_csv_export(spark, folder, schema),
            sources_df.select(source),
            source,
            "left_semi",
        )
    fields = F.from_csv(
        "line",
        _build_string_schema([name for name in schema.names if name != source]),
        CSV_DIALECT,
    )
    lines = read_outputs(sources_df, folder, source)
    return _cast_to_schema(
        lines.select(F.col("source").alias(source), F.inline(F.array(fields))), schema
    )


def _build_string_schema(column_names: list[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in column_names)


def _cast_to_schema(text: DataFrame, schema: StructType) -> DataFrame:
    return text.select(*(named(field.name).cast(field.dataType) for field in schema))


def write_json(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write UTF-8 JSON Lines with one object per row, including null fields."""
    _build_text_writer(df, compression).json(folder, ignoreNullFields=False)


def write_lines_per_source(
    df: DataFrame, folder: str, source: str, line_number: str, line: str
) -> None:
    """Write the `line` column as UTF-8 text, partitioned by `source`.

    `line_number` starts at 1 for each source, and part files sorted by name follow that order. With many sources that
    are small on average, tasks write a new directory through PyArrow. Only Spark's writer overwrites existing output.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    if not storage.exists(folder) and is_arrow_accessible(storage, folder):
        line_count, source_count = df.agg(
            F.count("*"), F.count_if(named(line_number) == 1)
        ).first()
        if (
            source_count >= _MAX_OPEN_FILES
            and line_count < source_count * _LINES_PER_SUBFOLDER
        ):
            write_part_files(
                df.select(source, line_number, line).toDF("source", "number", "line"),
                folder,
                source,
            )
            return
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(spark), source, line_number
    ).sortWithinPartitions(source, line_number)
    partitioned(sorted_df.select(source, line), source, gathered=True).text(folder)


def write_table(df: DataFrame, folder: str, partition: str | None = None) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the `partition` column, and return the stored rows."""
    writer = partitioned(df, partition) if partition else df.write.mode("overwrite")
    writer.parquet(folder)
    return read_table(df.sparkSession, folder, df.schema)


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in `schema` order."""
    return spark.read.schema(schema).parquet(escape_glob(folder)).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty and eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_table_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a table like `read_table`, or return an empty DataFrame if it does not exist yet."""
    return (
        read_table(spark, folder, schema)
        if Storage(spark).exists(folder)
        else empty_table(spark, schema)
    )
