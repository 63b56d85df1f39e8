"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {"hours": 3600, "days": 86400}
_ISO_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "weekday": F.weekday,
    "hour": F.hour,
}


def parse_timestamp(value: Column | str) -> Column:
    """Cast a date, timestamp or trusted string to `timestamp_ntz`, or null if the cast fails."""
    column = F.col(value) if isinstance(value, str) else value
    return column.try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse a full ISO date with an optional time (seconds required). Other text becomes null."""
    return parse_timestamp(F.when(text.rlike(_ISO_TIME), text))


def timestamp_literal(value: date | str | None) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would interpret a datetime in the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp, "month")


def month_range(start: Column, end: Column) -> Column:
    """Return an array of months from `start` to `end` inclusive. Both must be month starts."""
    return F.sequence(start, end, F.expr("interval 1 month"))


def month_label(month: Column | str) -> Column:
    """Format a month as YYYY-MM."""
    return F.date_format(month, "yyyy-MM")


def month_index(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def calendar_part(timestamp: Column | str, part: str) -> Column:
    """Extract the 'year', 'month', 'weekday' (Monday is 0) or 'hour' from a timestamp."""
    return _CALENDAR_PARTS[part](timestamp)


def elapsed(start: Column | str, end: Column | str, unit: str = "days") -> Column:
    """Return the signed duration from `start` to `end` in fractional 'days' or 'hours'."""
    seconds = (parse_timestamp(end) - parse_timestamp(start)).cast("decimal(18,6)")
    return seconds.cast("double") / _UNIT_SECONDS[unit]


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods, rather than calendar days, from `start` to a later `end`."""
    return (
        (parse_timestamp(end) - parse_timestamp(start))
        .cast("interval day")
        .cast("long")
    )
