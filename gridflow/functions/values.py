"""Parse raw string fields into typed values.

Input is *missing* (a known placeholder), valid, or *malformed* (anything else). Lenient parsers return null for
missing and malformed input; strict parsers fail the job on malformed input. Spark's casts are too permissive on their
own (`1d`, `Infinity`, `2022-7`), so every parser validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.times import as_utc_instant, minute_interval

# Placeholders for missing values in the operator's files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE = r"(?:19|20)\d\d-\d\d-\d\d"
_TIME_OF_DAY = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
# Group 1 captures the wall-clock timestamp. A UTC offset may follow a time of day, but not a date alone.
_TIME = rf"\A *+({_DATE}(?:{_TIME_OF_DAY}|(?= *+\z)))(?:{_OFFSET})? *+\z"


def is_missing(text: Column) -> Column:
    """Return true for null and for the placeholders in `MISSING_TOKENS`."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return true if `text` is not missing but its lenient parse result, `parsed`, is null."""
    return ~is_missing(text) & parsed.isNull()


def text_or_null(text: Column) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def default_if_missing(text: Column, default: str = "") -> Column:
    """Return the text unchanged, or `default` if it is missing."""
    return F.coalesce(text_or_null(text), F.lit(default))


def to_number_or_null(text: Column) -> Column:
    """Parse a finite double, or return null. Surrounding spaces, a sign and an exponent are allowed."""
    parsed = F.when(text.rlike(_NUMBER), text).cast("double")
    # Exponent overflow yields infinity. Infinity times zero is NaN, which `nanvl` replaces with null.
    return F.nanvl(parsed + parsed * 0, F.lit(None).cast("double"))


def to_double(text: Column) -> Column:
    """Parse like `to_number_or_null`, but fail the job on malformed input."""
    return _raise_if_malformed(text, to_number_or_null(text), "number")


def align_key(key: Column, strict: bool = False) -> Column:
    """Normalize a string or integer join key to a 64-bit integer: `' 07'` becomes 7, and `'7.0'` is malformed."""
    text = key.cast("string")
    parsed = F.when(text.rlike(_INTEGER), text).try_cast("long")
    return _raise_if_malformed(text, parsed, "integer") if strict else parsed


def parse_timestamp_or_null(text: Column, pattern: str | None = None) -> Column:
    """Parse a `timestamp_ntz`, ignoring any UTC offset. Return null for missing or malformed input.

    Accepts ISO dates and timestamps from 1900 to 2099. For other formats, pass a Spark datetime `pattern`.
    """
    if pattern:
        text = normalize_timestamp_text(text, pattern)
    return F.nullif(F.regexp_extract(text, _TIME, 1), F.lit("")).try_cast(
        "timestamp_ntz"
    )


def normalize_timestamp_text(text: Column, pattern: str) -> Column:
    """Convert text matching the Spark datetime `pattern` to ISO format, leaving other text unchanged.

    Patterns with a UTC offset must end in `XXX`. The date part may also be uppercase, such as `DD/MM/YYYY`.
    """
    return F.coalesce(_as_iso(text, pattern), text)


def parse_timestamp_with_pattern(text: Column, pattern: str) -> Column:
    """Parse like `parse_timestamp_or_null`, but return null for text not matching `pattern`, even if valid ISO."""
    return parse_timestamp_or_null(_as_iso(text, pattern))


def _as_iso(text: Column, pattern: str) -> Column:
    # Spark rejects `YYYY`, so `DD` in the same pattern cannot be Spark's day-of-year symbol.
    if "YYYY" in pattern:
        pattern = pattern.replace("YYYY", "yyyy").replace("DD", "dd")
    trimmed = F.trim(text)
    offset = (
        F.regexp_extract(trimmed, rf"(?:{_OFFSET})\z", 0)
        if pattern.endswith("XXX")
        else F.lit("")
    )
    iso_text = F.concat(
        F.to_timestamp_ntz(trimmed, F.lit(pattern)).cast("string"), offset
    )
    return F.when(F.try_to_timestamp(trimmed, F.lit(pattern)).isNotNull(), iso_text)


def offset_minutes(text: Column) -> Column:
    """Return the UTC offset of a valid timestamp string in minutes: 60 for `+01:00`, 0 for `Z` or no offset."""
    suffix = F.substring(F.rtrim(text), -6, 6)
    minutes = F.substring(suffix, 2, 2).try_cast("int") * 60 + F.substring(
        suffix, 5, 2
    ).try_cast("int")
    has_colon = F.substring(suffix, 4, 1) == ":"
    return (
        F.when(suffix.startswith("+"), minutes)
        .when(suffix.startswith("-") & has_colon, -minutes)
        .otherwise(0)
    )


def parse_utc_timestamp(
    text: Column, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse text into a `timestamp_ntz` normalized to UTC. Input without an offset is assumed to be UTC."""
    if pattern:
        text = normalize_timestamp_text(text, pattern)
    parsed = parse_timestamp_or_null(text)
    return (
        _raise_if_malformed(text, parsed, "time") if strict else parsed
    ) - minute_interval(offset_minutes(text))


def parse_timestamp_utc(
    text: Column, pattern: str | None = None, strict: bool = True
) -> Column:
    """Parse text into an instant (`timestamp`). Malformed input fails the job unless `strict` is False."""
    return as_utc_instant(parse_utc_timestamp(text, pattern, strict))


def _raise_if_malformed(text: Column, parsed: Column, type_name: str) -> Column:
    error = F.raise_error(
        F.concat(F.lit(f"Not a valid {type_name}: '"), text, F.lit("'"))
    )
    return F.coalesce(parsed, F.when(~is_missing(text), error))
