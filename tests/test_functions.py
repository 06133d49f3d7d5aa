"""Edge-case tests for type conversions and other column expressions. Malformed inputs are synthetic."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gridflow.functions import bands, countries, csv_text, times, values
from tests.compare import at, collect_rows
from tests.odd_tables import INVALID_NUMBERS, INVALID_TIMESTAMPS, MISSING_VALUES


def apply_column_function(spark, column_fn, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string").coalesce(1)
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def assert_function_results(spark, column_fn, expected):
    assert apply_column_function(spark, column_fn, expected) == expected


def test_number_parsing(spark):
    valid = {
        "12": 12.0,
        " 12. ": 12.0,
        ".5": 0.5,
        "+7": 7.0,
        "-3": -3.0,
        "510e-1": 51.0,
        "1E0": 1.0,
        "1e-999": 0.0,
    }
    assert_function_results(
        spark,
        values.to_number_or_null,
        valid | dict.fromkeys(MISSING_VALUES + INVALID_NUMBERS),
    )
    assert_function_results(
        spark, values.to_double, valid | dict.fromkeys(MISSING_VALUES)
    )


def test_join_key_parsing(spark):
    valid = {" 07": 7, "-1": -1, "+2": 2, str(2**63 - 1): 2**63 - 1}
    assert_function_results(
        spark,
        values.align_key,
        valid
        | dict.fromkeys(["7.0", "1e1", str(2**63), "Grid_ID", "\t7", *MISSING_VALUES]),
    )


def test_local_timestamp_parsing_ignores_offsets_and_dst(awkward_spark):
    valid = {
        "2022-07-01": at("2022-07-01"),
        " 2022-07-01T00:30+01:00 ": at("2022-07-01 00:30"),
        "2023-03-26 02:30:00.25Z": at("2023-03-26 02:30:00.25"),
    }
    assert_function_results(
        awkward_spark,
        values.parse_timestamp_or_null,
        valid | dict.fromkeys(MISSING_VALUES + INVALID_TIMESTAMPS),
    )


def test_utc_timestamp_parsing_applies_offsets(awkward_spark):
    expected = {
        "2022-07-01T00:30:00+01:00": at("2022-06-30 23:30"),
        "2022-07-01 23:00-01:30": at("2022-07-02 00:30"),
        "2023-03-26 02:30": at("2023-03-26 02:30"),
        "1969-12-31 23:59:59.000001Z": at("1969-12-31 23:59:59.000001"),
        "2022-07-01": at("2022-07-01"),
        "NA": None,
    }
    assert_function_results(awkward_spark, values.parse_timestamp_utc, expected)


def test_timestamp_parsing_with_custom_format(spark):
    expected = {
        "07/01/2023 09:05": at("2023-01-07 09:05"),
        "30/02/2023 09:05": None,
        "soon": None,
    }
    assert_function_results(
        spark,
        lambda text: values.parse_timestamp_or_null(text, "dd/MM/yyyy HH:mm"),
        expected,
    )
    expected = {"07/01/2023 09:05+02:00": at("2023-01-07 07:05")}
    assert_function_results(
        spark,
        lambda text: values.parse_timestamp_utc(text, "dd/MM/yyyy HH:mmXXX"),
        expected,
    )


@pytest.mark.parametrize(
    ("convert", "text"),
    [
        (values.to_double, "1d"),
        (values.parse_timestamp_utc, "2023-02-30"),
        (lambda key: values.align_key(key, strict=True), "7.0"),
    ],
)
def test_strict_conversion_errors_include_invalid_value(awkward_spark, convert, text):
    with pytest.raises(SparkRuntimeException, match=f"Not a valid .*'{text}'"):
        awkward_spark.range(1).select(convert(F.lit(text))).collect()


def test_floor_to_hour_handles_pre_epoch_times_and_dst_gaps(awkward_spark):
    expected = {
        "1969-12-31 23:59:59.9": at("1969-12-31 23:00"),
        "2023-03-26 02:30": at("2023-03-26 02:00"),
        None: None,
    }
    assert_function_results(
        awkward_spark,
        lambda text: times.floor_to_hour(text.cast("timestamp_ntz")),
        expected,
    )


def test_band_divisor_at_band_boundaries(spark):
    divisor_by_time = {
        "00:00": 6,
        "08:59:59": 6,
        "09:00": 4,
        "12:59:59": 4,
        "13:00": 5,
        "17:59:59": 5,
        "18:00": 6,
    }
    expected = {
        f"2022-07-01 {time}": divisor for time, divisor in divisor_by_time.items()
    } | {None: 6}
    assert_function_results(
        spark, lambda text: bands.band_divisor(text.cast("timestamp_ntz")), expected
    )


def test_holiday_must_be_listed_under_matching_year(spark):
    holidays_by_year = {
        2022: [dt.date(2022, 6, 10), "2023-01-01"],
        "2023": ["2023-04-25", "2023-5-1"],
    }
    expected = {
        "2022-06-10": True,
        "2023-04-25": True,
        "2023-01-01": False,
        "2023-05-01": False,
    }
    assert_function_results(
        spark,
        lambda text: times.is_holiday(text.cast("date"), holidays_by_year),
        expected,
    )


def test_distinct_tokens_are_counted_without_normalization(spark):
    assert_function_results(
        spark,
        countries.count_distinct_tokens,
        {"ES;FR;ES": 2, "ES;FR;": 3, "ES; ES;es": 3, "": 0, "NA": 0},
    )
    assert_function_results(
        spark, lambda text: countries.count_distinct_tokens(text, "|"), {"ab|c|ab": 2}
    )


def test_countries_are_normalized_and_deduplicated_in_order(spark):
    expected = {
        " ; Éire;alba;ÉIRE ;;Eire": ["éire", "alba", "eire"],
        ";": [],
        "null": None,
    }
    assert_function_results(spark, countries.country_list, expected)
    assert_function_results(
        spark,
        countries.leading_country,
        {text: (names or [None])[0] for text, names in expected.items()},
    )


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    fragments = ['"', ",", "\n", "\r\n", " ", "\\", "é", "a"]
    csv_contents = ['a"b,c""\n\n,\r\n""\nlast', "\n\r\n"]
    for _ in range(200):
        buffer = io.StringIO()
        rows = [
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(num_fields)
            ]
            for num_fields in rng.choices(range(4), k=4)
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        csv_contents.append(buffer.getvalue())
    expected = {
        content: [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        for content in csv_contents
    }
    assert_function_results(
        spark,
        lambda text: F.transform(csv_text.split_records(text), csv_text.split_fields),
        expected,
    )
