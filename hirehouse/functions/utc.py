"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def year(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC year."""
    return F.year(date(timestamp))


def quarter(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC calendar quarter, 1 to 4."""
    return F.quarter(date(timestamp))


def start_of_year(target_year: int) -> Column:
    """Return midnight UTC on January 1 of the given year."""
    return F.lit(datetime(target_year, 1, 1, tzinfo=UTC))


def in_years(column: str, first_year: int, last_year: int) -> Column:
    """Return whether the timestamp falls in ``first_year`` to ``last_year``, inclusive.

    Uses a range predicate, which is pushed down to Parquet and JDBC scans; ``year(c) = y`` is not.
    """
    return (F.col(column) >= start_of_year(first_year)) & (
        F.col(column) < start_of_year(last_year + 1)
    )


def in_year(column: str, target_year: int) -> Column:
    """Return whether the timestamp falls in the given year."""
    return in_years(column, target_year, target_year)


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)
