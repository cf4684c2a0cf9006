"""Strict date and time parsing, and time-zone-independent arithmetic.

A valid date is a real calendar day formatted exactly as ``yyyy-MM-dd``, and a valid time is exactly
``HH:mm:ss``. Spark's casts are far more lenient, so the format is checked first. Invalid input
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column | str) -> Column:
    return _cast_if_matches(text, _DATE, "date")


def parse_timestamp(text: Column | str) -> Column:
    return _cast_if_matches(text, f"{_DATE} {_TIME}", "timestamp_ntz")


def parse_date_and_time(date: Column | str, time: Column | str) -> Column:
    """Combine a date and a time into a timestamp, or return null if either is invalid."""
    return parse_timestamp(F.concat(date, F.lit(" "), time))


def parse_time_of_day(time: Column | str) -> Column:
    """Parse a time as a timestamp on 1970-01-01, so the result is independent of the run date."""
    return parse_date_and_time(F.lit("1970-01-01"), time)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, truncated towards zero.

    Avoids ``timestampdiff``, which interprets its arguments in the session time zone.
    """
    return F.expr(f"cast({end} - {start} AS bigint)")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
