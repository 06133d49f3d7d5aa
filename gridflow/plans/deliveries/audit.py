"""Validate file headers before loading any data.

The functions take one row per file, with a `header` array (null if the file has none) and an optional `error` column,
as returned by `sources.csv_files.scan_headers` or `sources.deliveries.with_header`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.sources.csv_files import NO_HEADER_ERROR
from gridflow.sources.deliveries import is_csv_name, with_header
from gridflow.sources.inputs import REQUIRED_COLUMNS


def _missing_columns(required: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required)), "header")


def _header_error(headers: DataFrame) -> Column:
    return (
        F.col("error")
        if "error" in headers.columns
        else F.when(F.col("header").isNull(), NO_HEADER_ERROR)
    )


def audit_headers(
    headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Assign each file the first matching `status`: `unreadable`, `missing_columns`, `wrong_order` or `ok`.

    Column names must match exactly. An extra column counts as `wrong_order`, since it would misalign a positional load.
    """
    status = (
        F.when(F.col("header").isNull(), "unreadable")
        .when(F.array_size(_missing_columns(required)) > 0, "missing_columns")
        .when(F.col("header") != F.lit(list(required)), "wrong_order")
        .otherwise("ok")
    )
    id_columns = [
        name
        for name in headers.columns
        if name not in ("header", "error", "file_bytes")
    ]
    audit_columns = (
        status.alias("status"),
        "header",
        _missing_columns(required).alias("missing_columns"),
    )
    return headers.select(
        *id_columns, *audit_columns, _header_error(headers).alias("error")
    )


def missing_columns(
    headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the files that are missing required columns, listing those columns in `required` order."""
    return _filter_by_status(headers, required, "missing_columns").drop(
        "header", "error"
    )


def column_order_mismatch(
    headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the files that have all required columns but do not match `required` exactly, with their headers."""
    return _filter_by_status(headers, required, "wrong_order").drop(
        "missing_columns", "error"
    )


def unreadable_files(headers: DataFrame) -> DataFrame:
    """Return the files whose header could not be read, with the error message."""
    return _filter_by_status(headers, REQUIRED_COLUMNS, "unreadable").drop(
        "header", "missing_columns"
    )


def _filter_by_status(
    headers: DataFrame, required: Sequence[str], status: str
) -> DataFrame:
    return (
        audit_headers(headers, required)
        .filter(F.col("status") == status)
        .drop("status")
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every file in an `audit_headers` report is `ok`. Unreadable files count as failures."""
    return report.filter(F.col("status") != "ok").isEmpty()


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Add `header`, `status` and `reason` columns indicating whether each delivery can be loaded by column name.

    The status is `ignored` (not a `.csv` file), `unreadable` (no header, or too large), `refused` (a required column
    is missing) or `accepted`. `reason` is null only for accepted deliveries.
    """
    missing = _missing_columns(REQUIRED_COLUMNS)
    status = (
        F.when(~is_csv_name(), "ignored")
        .when(F.col("header").isNull(), "unreadable")
        .when(F.array_size(missing) > 0, "refused")
        .otherwise("accepted")
    )
    reason = (
        F.when(status == "ignored", "The name does not end in .csv.")
        .when(status == "unreadable", _header_error(files))
        .when(
            status == "refused",
            F.format_string("The header lacks %s.", F.array_join(missing, ", ")),
        )
    )
    return with_header(files).withColumns({"status": status, "reason": reason})


def accepted_files(files: DataFrame) -> DataFrame:
    """Return the deliveries accepted by `validate_deliveries`, with their `header`."""
    return (
        validate_deliveries(files.filter(is_csv_name()))
        .filter(F.col("status") == "accepted")
        .drop("status", "reason")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return `file_id, file_name, status, reason` for each delivery that was not accepted."""
    return (
        validate_deliveries(files)
        .filter(F.col("status") != "accepted")
        .select("file_id", "file_name", "status", "reason")
    )
