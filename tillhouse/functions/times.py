"""Strict date and timestamp parsing, and time arithmetic. The session time zone must be UTC.

The parsers validate the format with a regex and rely on Spark's cast to reject invalid dates. This is faster than using
a formatter, and does not depend on the session's time parser policy.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    lit,
    replace,
    timestamp_diff,
    to_date,
    unix_date,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}\z"
_MIXED_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}(?:-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?|/\d\d/\d\d {_TIME_PATTERN})\z"


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Create a UTC datetime. Pass timezone-aware datetimes to the library, as Python treats naive ones as local time."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return timestamp.astimezone(timezone.utc).date()


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime, regardless of the system time zone."""
    return None if micros is None else utc(1970, 1, 1) + timedelta(microseconds=micros)


def date_literal(value: date) -> Column:
    """Create a date literal for any year. ``lit`` fails on years before 1000, which are common in placeholder dates."""
    return expr(f"DATE '{value.isoformat()}'")


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid timestamps become null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``. Other formats and invalid dates become null."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse any known source format: ``yyyy-MM-dd HH:mm:ss``, its ``T`` and slash variants, or ``yyyy-MM-dd``."""
    return when(
        text.rlike(_MIXED_TIMESTAMP_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp"),
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours, truncated toward zero. This is not a count of hour boundaries crossed."""
    return timestamp_diff("HOUR", start, end)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour periods, truncated toward zero. This is not a difference of calendar dates."""
    return timestamp_diff("DAY", start, end)


def to_date_key(date_column: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return (
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + dayofmonth(date_column)
    ).cast("long")


def epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def format_date_label(date_column: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return coalesce(date_column.cast("string"), lit("unknown"))
