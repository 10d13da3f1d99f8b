"""UTC date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Default reporting date and model training cutoff.
# The system clock is never used, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)
DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)

_NULL_TIME_SORT_KEY = 2**63 - 1


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def time_sort_key(time_col: Column | str) -> Column:
    """Return a non-null numeric sort key that orders timestamps with nulls last."""
    return F.coalesce(F.unix_micros(time_col), F.lit(_NULL_TIME_SORT_KEY))


def time_range_aggregates(start_col: str, end_col: str) -> dict[str, Column]:
    """Return aggregates for the min start (`first`) and max end (`last`), in epoch microseconds."""
    return {
        "first": F.min(F.unix_micros(start_col)),
        "last": F.max(F.unix_micros(end_col)),
    }


def time_range_bounds(
    time_range: Mapping[str, int], margin: timedelta = timedelta()
) -> tuple[Column, Column]:
    """Convert a `time_range_aggregates` result to timestamp bounds for predicate pushdown.

    The range is widened by `margin` at both ends.
    """
    lower = time_range["first"] - to_micros(margin)
    upper = time_range["last"] + to_micros(margin)
    return F.timestamp_micros(F.lit(lower)), F.timestamp_micros(F.lit(upper))


def period_index(time_col: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(time_col) / period.total_seconds())


def utc_date(time_col: Column | str) -> Column:
    """Extract the UTC date."""
    return F.date_from_unix_date(period_index(time_col, DAY).cast("int"))


def utc_hour(time_col: Column | str) -> Column:
    """Extract the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(time_col, HOUR), F.lit(24)).cast("int")


def truncate_to_utc_hour(time_col: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(time_col, HOUR) * to_micros(HOUR))


def is_on_dates(time_col: str, dates: Sequence[date]) -> Column:
    """Check whether the UTC date is in `dates`, adding a range filter for Parquet data skipping."""
    first, last = (
        datetime(day.year, day.month, day.day) for day in (min(dates), max(dates))
    )
    in_range = (F.col(time_col) >= timestamp_literal(first)) & (
        F.col(time_col) < timestamp_literal(last + DAY)
    )
    return in_range & utc_date(time_col).isin(*dates)


def is_weekend(time_col: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(time_col)) >= 5
