"""Convert UTF-8 CSV files with arbitrary headers to JSON objects, keeping all values as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.columns import union_by_name
from gridflow.operators.filters import compute_once
from gridflow.session import materialize_as_table
from gridflow.sources.csv_files import NO_HEADER_ERROR, UTF_8
from gridflow.sources.deliveries import (
    parse_file_records,
    is_listing,
    last_place,
    split_by_utf8,
    with_header,
)

# JSON key for the extra fields of a record that is longer than the header.
EXTRA_FIELDS_KEY = "null"

NOT_UTF_8 = "The file is not valid UTF-8."
AMBIGUOUS_KEY = f"The header has a column {EXTRA_FIELDS_KEY}, so records with surplus fields have that key twice."


def convert(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert deliveries to JSON, returning the objects and a problem report.

    The objects are rows of `file_id, file_name, record_no, json`, one per record; the report has
    `file_id, file_name, problem`. JSON keys come from the file's header. A duplicate column name takes its last value,
    and fields missing from a short record are null. A file with any problem other than `AMBIGUOUS_KEY` produces no
    objects.
    """
    decodable, undecodable = split_by_utf8(files)
    with_names = with_header(decodable, UTF_8).withColumn(
        "names", F.array_distinct("header")
    )
    with_indices = compute_once(
        with_names.withColumn("places", F.transform("names", last_place)),
        "names",
        "places",
    )
    objects = materialize_as_table(
        _to_json_objects(parse_file_records(with_indices, UTF_8))
    )
    problems = [
        (undecodable, F.lit(NOT_UTF_8)),
        (objects.filter("ambiguous"), F.lit(AMBIGUOUS_KEY)),
    ]
    if is_listing(files):
        problems.append(
            (files.filter(F.col("error") != NO_HEADER_ERROR), F.col("error"))
        )
    report = union_by_name(
        df.select("file_id", "file_name", problem.alias("problem"))
        for df, problem in problems
    )
    return objects.drop("ambiguous"), report.distinct()


def _to_json_objects(records: DataFrame) -> DataFrame:
    num_columns = F.array_size("header")
    base_json = F.to_json(
        F.map_from_arrays(
            "names", F.transform("places", lambda index: F.get("fields", index))
        )
    )
    # Map values must share one type, so the array of extra fields is spliced in before the closing brace.
    json_with_extra_fields = F.concat(
        F.left("named", F.length("named") - 1),
        F.lit(f',"{EXTRA_FIELDS_KEY}":'),
        F.to_json(F.slice("fields", num_columns + 1, F.array_size("fields"))),
        F.lit("}"),
    )
    has_extra_fields = F.array_size("fields") > num_columns
    return records.withColumn("named", base_json).select(
        "file_id",
        "file_name",
        "record_no",
        F.when(has_extra_fields, json_with_extra_fields)
        .otherwise(F.col("named"))
        .alias("json"),
        (has_extra_fields & F.array_contains("names", EXTRA_FIELDS_KEY)).alias(
            "ambiguous"
        ),
    )


def parse_json_objects(objects: DataFrame) -> DataFrame:
    """Parse the JSON objects from `convert` into `field_names`, `field_values` and `surplus` (extra fields)."""
    has_extra_fields = F.col("json").endswith("]}")
    names = F.map_keys("members")
    values = F.map_values("members")
    num_columns = F.array_size(names) - has_extra_fields.cast("int")
    extra_fields = F.when(
        has_extra_fields, F.from_json(F.element_at(values, -1), "array<string>")
    )
    return objects.withColumn(
        "members", F.from_json("json", "map<string,string>")
    ).select(
        "file_id",
        "record_no",
        F.slice(names, 1, num_columns).alias("field_names"),
        F.slice(values, 1, num_columns).alias("field_values"),
        F.coalesce(extra_fields, F.array().cast("array<string>")).alias("surplus"),
    )
