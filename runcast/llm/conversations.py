"""Skew-tolerant ordering of conversation turns, for conversations of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, shiftright, zeroifnull

# Conversations are split into buckets of 2**_STRETCH_BITS turn numbers, which can be processed by different tasks.
_STRETCH_BITS = 12


class MergeableAggregate(NamedTuple):
    """An aggregate function with identity 0, and a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: a + b)
XOR = MergeableAggregate(bit_xor, lambda a, b: a.bitwiseXOR(b))


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, filling null strings and dropping rows with a null id."""
    long_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select(*long_cols, *string_cols).filter("conv_id IS NOT NULL")


def with_turn_depth(
    turns: DataFrame, tiebreakers: Sequence[str] = ("role", "text")
) -> DataFrame:
    """Add a 1-based ``depth`` within each conversation, ordered by ``turn`` (nulls first), then ``tiebreakers``."""
    return accumulate(turns, col("turn"), {"depth": lit(1)}, SUM, tiebreakers)


def accumulate(
    df: DataFrame,
    position: Column,
    values: Mapping[str, Column],
    agg: MergeableAggregate,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate of each value per conversation, including the current row. ``df`` is read twice.

    Each window covers one bucket of the integer ``position``; its result is merged with the total of earlier buckets.
    """
    bucket_keys = ["conv_id", "_stretch"]
    df = df.withColumn(
        "_stretch", shiftright(coalesce(position, lit(-(2**63))), _STRETCH_BITS)
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(position, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(agg.aggregate(value).alias(name) for name, value in values.items())
    )
    prefix_cols = (
        agg.aggregate(col(name)).over(prefix_window).alias(f"_before_{name}")
        for name in values
    )
    prefix_totals = bucket_totals.select(*bucket_keys, *prefix_cols).dropna()
    running = df.withColumns(
        {
            name: agg.aggregate(value).over(bucket_window)
            for name, value in values.items()
        }
    )
    merged_cols = {
        name: agg.join(zeroifnull(f"_before_{name}"), col(name)) for name in values
    }
    return (
        running.join(prefix_totals, bucket_keys, "left")
        .withColumns(merged_cols)
        .drop(*prefix_totals.columns[1:])
    )
