"""Parse the `;`-separated list of home countries in each reading."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.values import text_or_null

SEPARATOR = ";"


def tokens(text: Column, separator: str = SEPARATOR) -> Column:
    """Split the list into raw tokens, including empty ones. Return null if the list is missing."""
    return F.split(text_or_null(text), re.escape(separator))


def count_distinct_tokens(text: Column, separator: str = SEPARATOR) -> Column:
    """Count distinct raw tokens: `ES; ES;es` and `ES;FR;` both return 3, and a missing list returns 0."""
    return F.coalesce(
        F.array_size(F.array_distinct(tokens(text, separator))), F.lit(0)
    ).cast("long")


def country_of(token: Column) -> Column:
    """Normalize a country token by trimming and lowercasing it. Accents are preserved."""
    return F.lower(F.trim(token))


def country_list(text: Column) -> Column:
    """Return the normalized countries in order, without empty tokens or duplicates, or null if the list is missing."""
    return F.array_remove(F.array_distinct(F.transform(tokens(text), country_of)), "")


def leading_country(text: Column) -> Column:
    """Return the first element of `country_list` without parsing the whole list, or null if there is none."""
    token = F.regexp_extract(text_or_null(text), f"[^{SEPARATOR} ][^{SEPARATOR}]*", 0)
    return F.nullif(country_of(token), F.lit(""))
