"""Expressions for date and ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_date,
    minute,
    timestamp_add,
    try_make_timestamp,
    when,
)

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Office-hours categories as (name, weekday range, hour range). Both ranges are inclusive.
OFFICE_HOURS = (
    ("Early_Morning", (MONDAY, FRIDAY), (9, 10)),
    ("Late_Morning", (MONDAY, FRIDAY), (11, 12)),
    ("Early_Afternoon", (MONDAY, FRIDAY), (13, 15)),
    ("Late_Afternoon", (MONDAY, THURSDAY), (16, 18)),
    ("Just_before_weekend", (FRIDAY, FRIDAY), (16, 21)),
)
OUT_OF_OFFICE = "Out_of_Office_Hour"


def log_date() -> Column:
    """Build a log row's date from its year, month and day partition columns."""
    return make_date("year", "month", "day").alias("log_date")


def filed_between(
    start: date, end: date, parts: Sequence[str] = ("year", "month", "day")
) -> Column:
    """Check whether a row's date partition columns fall within an inclusive range.

    The columns are compared directly to allow partition pruning and Parquet predicate pushdown.
    """
    return _lexicographic_bound_condition(
        start, parts, operator.gt
    ) & _lexicographic_bound_condition(end, parts, operator.lt)


def _lexicographic_bound_condition(
    bound: date, parts: Sequence[str], compare: Callable[[Column, int], Column]
) -> Column:
    if not parts:
        return lit(True)
    column = col(parts[0])
    value = getattr(bound, parts[0])
    return compare(column, value) | (
        (column == value) & _lexicographic_bound_condition(bound, parts[1:], compare)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_day(column: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(column).cast("date")


def half_hour_slot(column: str) -> Column:
    """Round a timestamp down to a 30-minute boundary."""
    minutes = F.hour(column) * 60 + minute(column)
    return timestamp_add(
        "MINUTE", minutes - minutes % 30, calendar_day(column).cast("timestamp_ntz")
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (col(end) - col(start)).cast("decimal(20, 6)").cast("double")


def valid_timezone_or_null(column: str) -> Column:
    """Return the time zone name, or null if Spark does not recognize it."""
    probe_timestamp_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return when(
        try_make_timestamp(*probe_timestamp_parts, col(column)).isNotNull(), col(column)
    )


def classify_office_hours(local_time: str) -> Column:
    """Map a local time to its office-hours category. Null times are classified as out of office."""
    weekday = F.weekday(local_time)
    hour = F.hour(local_time)
    categories = [
        when(weekday.between(*days) & hour.between(*hours), name)
        for name, days, hours in OFFICE_HOURS
    ]
    return coalesce(*categories, lit(OUT_OF_OFFICE))
