"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)


def sorted_set(column: Column | str) -> Column:
    """Collect a group's distinct non-null values in code-point order."""
    return sort_array(collect_set(column))


def sorted_set_with_null(column: str) -> Column:
    """Collect a group's distinct values in code-point order. Null is retained and sorts first."""
    return sorted_set(struct(column))[column]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def integer_stddev(column: str) -> Column:
    """Compute the sample standard deviation of an integer column, with bit-identical results for any row order.

    Spark's built-in stddev has order-dependent rounding errors, so equal deviations may not compare equal.
    The sums here are exact 38-digit decimals, which suffice while the row count times the largest value stays
    below 10^19. Beyond that, Spark reports an overflow.
    """
    value = col(column).cast("decimal(19, 0)")
    n = count(column)
    total = F.sum(value)
    sum_squares = F.sum(value * value)
    return sqrt(
        try_divide(
            (n * sum_squares - total * total).cast("double"), n.cast("double") * (n - 1)
        )
    )
