"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    lit,
    timestamp_add,
    translate,
    trunc,
)


def calendar_date(column: str) -> Column:
    """Cast a date, timestamp or string column to a date. Unparseable strings become null."""
    return col(column).try_cast("date")


def month(column: str) -> Column:
    """Truncate the column to the first day of the month."""
    return trunc(calendar_date(column), "month")


def days_between(start: str, end: str) -> Column:
    """Return the calendar days between two columns, so 23:59 to 00:01 counts as one day."""
    return datediff(calendar_date(end), calendar_date(start))


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double") / 3600


def all_dates_on_or_before(
    columns: Iterable[str], cutoff_date: dt.date | Column
) -> Column:
    """Check whether every column contains a valid date on or before ``cutoff_date``. Never returns null."""
    condition = lit(True)
    for column in columns:
        condition &= calendar_date(column).isNotNull() & (
            calendar_date(column) <= lit(cutoff_date)
        )
    return condition


def utc_from_micros(unix_micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros, lit("1970-01-01").cast("timestamp_ntz")
    )


def format_iso_timestamp(column: str) -> Column:
    """Format a UTC timestamp as ISO 8601, e.g. ``2025-01-31T08:00:00Z``."""
    return concat(
        translate(col(column).cast("string").substr(1, 19), " ", "T"), lit("Z")
    )
