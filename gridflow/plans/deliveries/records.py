"""Read delivered records, parsing each file by its own header to handle schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.values import (
    align_key,
    is_missing,
    parse_timestamp_or_null,
    parse_timestamp_utc,
    text_or_null,
    to_number_or_null,
)
from gridflow.operators.filters import compute_once, filter_parsed
from gridflow.operators.ordered import max_before
from gridflow.plans.deliveries.audit import accepted_files
from gridflow.session import materialize_as_table
from gridflow.sources.csv_files import source_name
from gridflow.sources.deliveries import (
    field,
    parse_file_records,
    is_csv_name,
    with_header,
)
from gridflow.sources.inputs import READING_COLUMNS
from gridflow.sources.tables import parse_raw_readings


def parse_readings(records: DataFrame) -> DataFrame:
    """Convert `parse_file_records` output to typed readings, with the file metadata columns first.

    Columns missing from a file's header are null.
    """
    string_columns = {
        name.lower(): field(name) for name in ("Datetime", "C2", "C4", "C7", "D1")
    }
    raw_readings = records.withColumns(
        {"grid_id": align_key(field("Grid_ID")), **string_columns}
    )
    return parse_raw_readings(raw_readings.drop("header", "fields"))


def read_accepted_readings(
    files: DataFrame, selected_files: DataFrame | None = None
) -> DataFrame:
    """Read the accepted deliveries as typed readings, optionally restricted to `selected_files`."""
    return parse_readings(
        parse_file_records(accepted_files(files), chosen=selected_files)
    )


def scan_reading_files(files: DataFrame) -> DataFrame:
    """Return the accepted readings with their source name, original clock time and UTC timestamp."""
    return read_accepted_readings(files).select(
        "file_id",
        "record_no",
        source_name(F.col("file_name")).alias("source"),
        "grid_id",
        "clock_time",
        parse_timestamp_utc(F.col("datetime"), strict=False).alias("utc_time"),
        "c2",
        "c4",
        "c7",
        "d1",
    )


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest accepted delivery for each file name."""
    latest_deliveries = (
        accepted_files(files)
        .groupBy("file_name")
        .agg(F.max("file_id").alias("file_id"))
    )
    return materialize_as_table(latest_deliveries.select("file_id"))


def union_drifted_files(files: DataFrame) -> DataFrame:
    """Union all `.csv` deliveries that have a `Datetime` column by column name, keeping values as strings.

    Unexpected columns go into `other_names` and `other_values`, so the output schema stays stable when the
    operator adds columns.
    """
    files_with_datetime = with_header(files.filter(is_csv_name())).filter(
        F.array_contains("header", "Datetime")
    )
    files_with_extras = files_with_datetime.withColumn(
        "other_names", F.array_except("header", F.lit(list(READING_COLUMNS)))
    )
    return parse_file_records(compute_once(files_with_extras, "other_names")).select(
        "file_id",
        "record_no",
        *(text_or_null(field(name)).alias(name.lower()) for name in READING_COLUMNS),
        "other_names",
        F.transform("other_names", lambda name: text_or_null(field(name))).alias(
            "other_values"
        ),
    )


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-missing values, per `.csv` delivery and column position."""
    integer_flag = 1
    number_flag = 2
    time_flag = 4
    text_flag = 8
    value = F.col("pair.fields")
    is_data_row = F.col("record_no") > 0
    type_flag = (
        F.when(~is_data_row | is_missing(value), None)
        .when(align_key(value).isNotNull(), integer_flag)
        .when(to_number_or_null(value).isNotNull(), number_flag)
        .when(parse_timestamp_or_null(value).isNotNull(), time_flag)
        .otherwise(text_flag)
    )
    type_mask = F.bit_or("kind")
    inferred_type = (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask == integer_flag, "integer")
        .when(type_mask <= integer_flag + number_flag, "number")
        .when(type_mask == time_flag, "time")
        .otherwise("text")
    )
    # Include the header as record 0 so that files without data rows still report their columns.
    return (
        parse_file_records(with_header(files.filter(is_csv_name())), keep_header=True)
        .select(
            "file_id",
            "record_no",
            F.posexplode(F.arrays_zip("header", "fields")).alias("at", "pair"),
        )
        .filter(F.col("pair.header").isNotNull())
        .withColumn("kind", type_flag)
        .groupBy(
            "file_id",
            (F.col("at") + 1).alias("position"),
            F.col("pair.header").alias("column_name"),
        )
        .agg(
            inferred_type.alias("inferred_type"),
            F.count_if(is_data_row).alias("records"),
            F.count("kind").alias("filled"),
        )
    )


def redelivery_changes(files: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged records between consecutive accepted deliveries of a file name.

    Records are keyed by cell and clock time. If a key is duplicated within a file, its last record is used.
    """
    redeliveries = (
        accepted_files(files)
        .select("file_id", "file_name")
        .transform(
            max_before,
            ["file_name"],
            "file_id",
            F.shiftright("file_id", 20),
            "file_id",
            "previous_file_id",
        )
        .filter(F.col("previous_file_id").isNotNull())
        .select("file_id", "file_name", "previous_file_id")
        .transform(materialize_as_table)
    )
    files_to_compare = redeliveries.select(
        F.col("file_id").alias("renewal"),
        F.explode(F.array("file_id", "previous_file_id")).alias("file_id"),
    )
    keyed_readings = filter_parsed(
        read_accepted_readings(files, files_to_compare),
        F.col("grid_id").isNotNull() & F.col("clock_time").isNotNull(),
        "grid_id",
        "clock_time",
    )
    is_new_version = F.col("file_id") == F.col("renewal")
    new_values = F.col("new")
    old_values = F.col("old")
    change_counts = (
        keyed_readings.withColumn("content", F.struct("c2", "c4", "c7", "d1"))
        .groupBy("renewal", "grid_id", "clock_time")
        .agg(
            F.max_by("content", F.when(is_new_version, F.col("record_no"))).alias(
                "new"
            ),
            F.max_by("content", F.when(~is_new_version, F.col("record_no"))).alias(
                "old"
            ),
        )
        .groupBy(F.col("renewal").alias("file_id"))
        .agg(
            F.count_if(old_values.isNull()).alias("added"),
            F.count_if(new_values.isNull()).alias("removed"),
            F.count_if(new_values != old_values).alias("changed"),
            F.count_if(new_values == old_values).alias("unchanged"),
        )
    )
    return redeliveries.join(change_counts, "file_id", "left").fillna(
        0, change_counts.columns[1:]
    )
