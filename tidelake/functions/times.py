"""Helpers for dates and timezone-naive timestamps.

All timestamps are stored as naive UTC. Spark's `date_trunc`, `timestampdiff` and Python
`datetime` literals all depend on the session time zone, so these helpers avoid them.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def add_days_clamped(start_date: date, days: int) -> date:
    """Add `days` to `start_date`, clamping the result to the supported date range."""
    return date.fromordinal(
        min(max(start_date.toordinal() + days, 1), date.max.toordinal())
    )


def is_on_dates(time: Column | str, dates: Iterable[date]) -> Column:
    """Return whether `time` falls on one of `dates`."""
    return F.to_date(time).isin([F.expr(f"DATE'{day}'") for day in sorted(dates)])


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`; 23:00 to 01:00 counts as one day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def week_of(time: Column | str) -> Column:
    """Return the Monday of the week containing `time`."""
    return F.trunc(F.to_date(time), "week")


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month containing `time`."""
    return F.trunc(F.to_date(time), "month")


def period_start(time: Column | str, minutes: int) -> Column:
    """Truncate `time` to a multiple of `minutes` past the hour."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"periods of {minutes} minutes do not divide an hour")
    minute = F.minute(time) - F.minute(time) % minutes
    midnight = F.to_date(time).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time), mins=minute)
