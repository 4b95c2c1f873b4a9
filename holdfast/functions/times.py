"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def week_of(time_col: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return F.trunc(day_of(time_col), "week")


def week_number(timestamp: Column) -> Column:
    """Return the seven-day bucket index since the Unix epoch, for use as a partition key."""
    return F.floor(F.unix_date(timestamp.cast("date")) / 7)


def month_of(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(day_of(time_col), "month")


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode each input row into one row per distinct date."""
    return F.explode(
        F.array(*map(date_literal, sorted(set(dates)))).cast("array<date>")
    )


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal, truncated to whole seconds."""
    return F.expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the tumbling window index; times in one window are less than ``duration`` apart."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return F.floor(seconds / int(duration.total_seconds()))
