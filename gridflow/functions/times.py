"""Calendar arithmetic on wall-clock timestamps (`timestamp_ntz`) and dates.

Spark's `date_trunc` and `timestamp_diff` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap. These functions use offsets from a fixed origin instead, so every day has 24 hours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _origin() -> Column:
    """Return a midnight earlier than any valid timestamp, so integer division of offsets always rounds down."""
    return F.expr("TIMESTAMP_NTZ'1800-01-01 00:00:00'")


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def minute_interval(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, including the fractional part."""
    return interval.cast("decimal(18,6)").cast("double")


def date_of(timestamp: Column) -> Column:
    """Return the calendar date of the timestamp."""
    return timestamp.cast("date")


def hour_of(timestamp: Column) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.hour(timestamp)


def month_of(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def slot_number(timestamp: Column, slot_minutes: int) -> Column:
    """Return the index of the time bucket containing `timestamp`, using buckets of `slot_minutes` minutes."""
    return F.call_function(
        "div", (timestamp - _origin()).cast("long"), F.lit(60 * slot_minutes)
    )


def hour_number(timestamp: Column) -> Column:
    """Return a sequential hour index. Consecutive hours differ by one, including across midnight."""
    return slot_number(timestamp, 60)


def start_of_hour(hour_index: Column) -> Column:
    """Return the start timestamp for an index produced by `hour_number`."""
    return _origin() + hours(hour_index)


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return start_of_hour(hour_number(timestamp))


def as_utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to an instant (`timestamp`), interpreting it as UTC."""
    return F.timestamp_seconds((timestamp_ntz - _unix_epoch()).cast("decimal(18,6)"))


def as_utc_clock(instant: Column) -> Column:
    """Convert an instant (`timestamp`) to a `timestamp_ntz` in UTC."""
    return _unix_epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def format_date(date: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Format the date as a string using `pattern`."""
    return F.date_format(date, pattern)


def is_weekend(date: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= 5


def is_holiday(
    date: Column, holidays: Mapping[int | str, Iterable[dt.date | str]]
) -> Column:
    """Return true if the date appears, as `YYYY-MM-DD`, in the holiday list for its year.

    Takes an in-memory mapping. For a holiday table, use `operators.joins.flag_holidays`.
    """
    holiday_dates = [
        str(day)
        for year, days in holidays.items()
        for day in days
        if str(day).startswith(f"{year}-")
    ]
    return date.cast("string").isin(holiday_dates)
