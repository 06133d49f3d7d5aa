"""Time-of-day bands used to report visitor counts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.countries import count_distinct_tokens
from gridflow.functions.times import hour_of

# Band names, their exclusive end hours, and the per-band divisors used in exports.
# Exports have no separate divisor for the night band and reuse the evening divisor.
BANDS = ("night", "morning", "afternoon", "evening")
BAND_ENDS = (9, 13, 18, 24)
BAND_DIVISORS = (6, 4, 5, 6)

# The daytime export covers 09:00 to midnight.
DAYTIME_START, DAYTIME_END = 9, 24


def band_number(timestamp: Column) -> Column:
    """Return the zero-based index in `BANDS` of the band containing `timestamp`."""
    return _lookup_band_value(range(len(BANDS)), timestamp)


def _lookup_band_value(band_values: Sequence[int], timestamp: Column) -> Column:
    values_by_hour = [band_values[bisect_right(BAND_ENDS, hour)] for hour in range(24)]
    return F.get(F.expr(f"array{tuple(values_by_hour)}"), hour_of(timestamp))


def band_name(band_index: Column) -> Column:
    """Return the band name for an index produced by `band_number`."""
    return F.get(F.lit(list(BANDS)), band_index)


def band_divisor(timestamp: Column) -> Column:
    """Return the export divisor: 4 for morning, 5 for afternoon, and 6 otherwise, including for null timestamps."""
    return F.coalesce(
        _lookup_band_value(BAND_DIVISORS, timestamp), F.lit(BAND_DIVISORS[-1])
    )


def band_rate(value: Column, timestamp: Column) -> Column:
    """Divide a reading's value by its band divisor to get an hourly rate. This is per row, not a mean across rows."""
    return value / band_divisor(timestamp)


def country_band_rate(country_list: Column, timestamp: Column) -> Column:
    """Divide a country list's distinct token count by the band divisor to get an hourly rate."""
    return band_rate(count_distinct_tokens(country_list), timestamp)


def is_within_hours(
    timestamp: Column, start_hour: int = DAYTIME_START, end_hour: int = DAYTIME_END
) -> Column:
    """Return true if the hour of day is between `start_hour` (inclusive) and `end_hour` (exclusive)."""
    return hour_of(timestamp).between(start_hour, end_hour - 1)
