"""Read CSV files of any size, resolving their columns by name.

Spark resolves CSV columns by position, so a single scan over files with header drift would silently swap values.
These readers inspect the headers first, scan each group of files with the same header separately, and union the
groups by name. A duplicate header name resolves to its first occurrence.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.csv_text import ends_inside_quotes
from gridflow.functions.values import (
    align_key,
    is_malformed,
    parse_timestamp_or_null,
    text_or_null,
    to_number_or_null,
)
from gridflow.operators.columns import derive_columns
from gridflow.session import materialize_as_table
from gridflow.sources.filesystem import escape_glob
from gridflow.sources.listing import (
    ORIGIN_COLUMNS,
    Patterns,
    file_name_of,
    list_files,
    decode_scan_path,
    open_file,
    map_files,
    scan_files,
    with_scan_path,
)

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
NO_HEADER_ERROR = "The file has no header."

# Month names as they appear in the operator's file names, independent of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def scan_headers(
    spark: SparkSession, patterns: Patterns, encoding: str = LATIN_1
) -> DataFrame:
    """Return `path, file_name, header, error` for every matching file."""
    return read_headers(list_files(spark, patterns), encoding).select(
        "path", "file_name", "header", "error"
    )


def read_headers(files: DataFrame, encoding: str) -> DataFrame:
    """Add `header` and `error` to a file listing. Unreadable files get an `error` and a null header.

    Executors read only the first record of each file, so the cost is independent of file size.
    """

    def read_header(path: str) -> tuple[list[str] | None, str | None]:
        try:
            with io.TextIOWrapper(
                open_file(path), encoding, errors="replace", newline=""
            ) as stream:
                header = next(filter(None, csv.reader(stream)), None)
        except (OSError, ValueError, csv.Error) as exc:
            return None, str(exc)
        return (header, None) if header else (None, NO_HEADER_ERROR)

    return_type = pa.struct({"header": pa.list_(pa.string()), "error": pa.string()})
    return map_files(files, "outcome", return_type, read_header).select(
        *files.columns, "outcome.*"
    )


def collect_header_names(files: DataFrame, required: Sequence[str] = ()) -> list[str]:
    """Return the distinct column names across all headers, in order of first appearance.

    Raises `ValueError` if a file has an `error` or lacks a `required` column. Headers are grouped on the executors.
    """
    distinct_headers = files.groupBy("header", "error").agg(F.min("path").alias("path"))
    header_rows = sorted(distinct_headers.collect(), key=lambda row: row.path)
    for header, error, path in header_rows:
        if error:
            raise ValueError(f"{path}: {error}")
        if missing := [name for name in required if name not in header]:
            raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return list(dict.fromkeys(name for row in header_rows for name in row.header))


def scan_csv_glob(
    spark: SparkSession,
    patterns: Patterns | DataFrame,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = (),
    encoding: str = LATIN_1,
    multiline: bool | None = None,
) -> DataFrame:
    """Read all matching or listed files as string columns, followed by `ORIGIN_COLUMNS`. Empty fields are null.

    `columns` defaults to the union of all headers; a column missing from a file is null in that file's rows. Raises
    `ValueError` before reading any records if a file has no header or lacks a `required` column.

    Files with line breaks inside quotes cannot be split across tasks. By default, an extra pass detects these files
    and all others are split. Set `multiline` to `False` or `True` to skip that pass.
    """
    listing = (
        patterns if isinstance(patterns, DataFrame) else list_files(spark, patterns)
    )
    files = materialize_as_table(read_headers(listing, encoding))
    header_names = collect_header_names(files, required)
    columns = header_names if columns is None else columns
    files = with_scan_path(files)
    files = (
        with_multiline_flag(files)
        if multiline is None
        else files.withColumn("quoted_breaks", F.lit(multiline))
    )

    def read_group(paths: list[str], group: Row) -> DataFrame:
        """Read one file group with positional column names, since Spark treats `c2` and `C2` as the same name."""
        header = group.header
        is_multiline = group.quoted_breaks
        schema = ", ".join(
            f"field_{position} string" for position in range(len(header))
        )
        raw_df = spark.read.csv(
            paths,
            schema,
            header=True,
            encoding=encoding,
            escape='"',
            multiLine=is_multiline,
        )
        selected = [
            F.col(f"field_{header.index(name)}") if name in header else F.lit(None)
            for name in columns
        ]
        return raw_df.select(
            *(
                field.cast("string").alias(f"column_{i}")
                for i, field in enumerate(selected)
            )
        )

    return scan_files(files, ["header", "quoted_breaks"], read_group).toDF(
        *columns, *ORIGIN_COLUMNS
    )


def with_multiline_flag(files: DataFrame) -> DataFrame:
    """Add `quoted_breaks`, which is true for files with multiline records. Requires a `scan_path` column."""
    flagged = (
        scan_lines(files)
        .filter(ends_inside_quotes(F.col("line")))
        .select("record_order.path")
        .distinct()
    )
    return files.join(
        flagged.withColumn("quoted_breaks", F.lit(True)), "path", "left"
    ).fillna({"quoted_breaks": False})


def scan_lines(files: DataFrame) -> DataFrame:
    """Return `line` and `ORIGIN_COLUMNS` for every non-empty line. Requires a `scan_path` column."""
    return scan_files(
        files,
        [],
        lambda paths, _: files.sparkSession.read.text(paths)
        .filter("value != ''")
        .toDF("line"),
    )


def scan_csv_columns(
    spark: SparkSession,
    patterns: Patterns,
    columns: Sequence[str],
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read only `columns`, which every file must have, as strings. Missing values are null."""
    raw_df = scan_csv_glob(spark, patterns, columns, columns, encoding).drop(
        *ORIGIN_COLUMNS
    )
    return derive_columns(raw_df, columns, text_or_null)


def scan_csv(
    spark: SparkSession,
    patterns: Patterns,
    encoding: str = LATIN_1,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Read all columns, inferring the narrowest of bigint, double and string for each. Missing values are null.

    The `as_text` columns are required in every file and remain strings. Inferring the other types takes an extra
    pass. If the schema is known, cast the result of `scan_csv_columns` instead.
    """
    raw_df = scan_csv_glob(spark, patterns, required=as_text, encoding=encoding).drop(
        *ORIGIN_COLUMNS
    )
    df = raw_df.toDF(*(f"field_{position}" for position in range(len(raw_df.columns))))
    candidate_casts = [
        [
            convert(F.col(name))
            for convert in (align_key, to_number_or_null, text_or_null)
        ]
        for name in df.columns
    ]
    rank_exprs = [
        F.max(
            F.when(~is_malformed(F.col(name), as_bigint), 0)
            .when(as_double.isNotNull(), 1)
            .otherwise(2)
        )
        for name, (as_bigint, as_double, _) in zip(df.columns, candidate_casts)
    ]
    ranks = [
        -1 if name in as_text else rank or 0
        for name, rank in zip(raw_df.columns, df.agg(*rank_exprs).first())
    ]
    return df.select(
        *(casts[rank] for casts, rank in zip(candidate_casts, ranks))
    ).toDF(*raw_df.columns)


def scan_csv_dated(
    spark: SparkSession,
    patterns: Patterns,
    date_columns: Sequence[str],
    encoding: str = LATIN_1,
    time_pattern: str | None = None,
) -> DataFrame:
    """Read files like `scan_csv`, parsing `date_columns` as timestamps without a time zone."""
    df = scan_csv(spark, patterns, encoding, as_text=date_columns)
    return derive_columns(
        df, date_columns, lambda col: parse_timestamp_or_null(col, time_pattern)
    )


def month_file_names(months: Sequence[str], start_year: int) -> list[str]:
    """Return `<Month><Year>.csv` for each month of a season, using `start_year + 1` from January onward."""
    if unknown := [month for month in months if month not in MONTH_NAMES]:
        raise ValueError(f"Not a month name: {', '.join(unknown)}")
    january_index = (
        list(months).index("January") if "January" in months else len(months)
    )
    return [
        f"{month}{start_year + (position >= january_index)}.csv"
        for position, month in enumerate(months)
    ]


def scan_months(
    spark: SparkSession,
    folder: str,
    months: Sequence[str],
    start_year: int,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read a season's monthly files from `folder` with `scan_csv_glob`. All of them must exist.

    A monthly path may also be a folder of part files.
    """
    paths = [
        escape_glob(f"{folder}/{name}") for name in month_file_names(months, start_year)
    ]
    files = list_files(spark, paths, folders_are_files=True)
    return scan_csv_glob(spark, files, columns, required, multiline=multiline)


def source_name(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def tag_source_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add `source`, the `source_name` of each row's file, from `file_col` if present or else from file metadata."""
    name = (
        F.col(file_col)
        if file_col in df.columns
        else file_name_of(decode_scan_path(F.col("_metadata.file_path")))
    )
    return df.withColumn("source", source_name(name))
