"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

These functions ignore the session time zone, so every day has 24 hours and results are the same
in any session. Durations are integer microseconds, which keeps window boundaries exact.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_S = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. A date maps to midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def micros_between(start: str, end: str) -> Column:
    """Return the signed difference between two timestamp columns in microseconds."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def minutes_between(start: str, end: str) -> Column:
    """Return the signed difference between two timestamp columns in fractional minutes."""
    return micros_between(start, end) / MINUTE_US


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, f"cast({timestamp_col} AS timestamp_ntz)")


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def floor_to(micros: str, step: int) -> Column:
    """Floor a column or SQL expression to a multiple of ``step``, including negative values."""
    return F.expr(f"({micros}) - pmod({micros}, {step})")


def timestamp_at_time(day: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and the number of seconds since midnight."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def next_timestamp_at_time(date_col: str, anchor_col: str, time_col: str) -> Column:
    """Return the first occurrence of ``time_col`` at or after ``anchor_col`` on ``date_col``.

    Both times are in seconds since midnight. A time before the anchor rolls over to the next day.
    The result is null if any input is null.
    """
    return timestamp_at_time(
        F.col(date_col),
        F.expr(f"{anchor_col} + pmod({time_col} - {anchor_col}, {DAY_S})"),
    )


def day_of(timestamp_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return F.expr(f"date({timestamp_col})")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(day_of(timestamp_col), "week")
