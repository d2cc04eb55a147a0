"""Running aggregates over arbitrarily large ordered groups.

A standard window function processes an entire group in one task. This module range partitions the rows into
sorted blocks of similar size instead. Each block is aggregated independently, then merged with the state
carried over from the group's preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    lag,
    last,
    lead,
    spark_partition_id,
    when,
)

from runcast.operators.frames import get_shuffle_partitions
from runcast.operators.lookup import join_on
from runcast.sources.scratch import stage

BLOCK = "_block"
_IS_BLOCK_END = "_ends_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose partial states can be merged across blocks.

    ``state`` is a single row's contribution, ``accumulate`` aggregates the states in a window up to the current
    row, and ``merge`` combines an earlier state, which may be null, with a later one.
    """

    state: Column
    accumulate: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum aggregate. ``value`` must not be null."""
    return RunningAggregate(
        value,
        lambda state, window: F.sum(state).over(_cumulative_window(window)),
        lambda earlier, later: coalesce(earlier + later, later),
    )


def running_last(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda state, window: last(state, ignorenulls=True).over(
            _cumulative_window(window)
        ),
        lambda earlier, later: coalesce(later, earlier),
    )


def running_last_two(value: Column) -> RunningAggregate:
    """Build an aggregate that returns an array of the last two non-null values, newest first, or null if none."""

    def merge(earlier: Column, later: Column) -> Column:
        return coalesce(F.slice(concat(later, earlier), 1, 2), later, earlier)

    def accumulate(state: Column, window: WindowSpec) -> Column:
        previous = last(state, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(
            when(state.isNotNull(), merge(previous, state)), ignorenulls=True
        ).over(_cumulative_window(window))

    return RunningAggregate(when(value.isNotNull(), array(value)), accumulate, merge)


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], n_blocks: int | None = None
) -> DataFrame:
    """Range partition by ``order`` and add a non-decreasing block id. Without ``n_blocks``, Spark sizes the blocks.

    Range boundaries are sampled, so stage the result before reading it more than once.
    """
    partitioned = (
        df.repartitionByRange(n_blocks, *order)
        if n_blocks
        else df.repartitionByRange(*order)
    )
    return partitioned.withColumn(BLOCK, spark_partition_id())


def repartition_by_block(blocks: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Repartition directly by block id. Hash partitioning would give some tasks several blocks and others none."""
    return blocks.repartitionById(n_blocks or get_shuffle_partitions(blocks), BLOCK)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column per aggregate, computed over the group's rows up to and including the current row.

    ``order`` is sorted ascending with nulls first and should be unique within a group. Null keys form a group.
    """
    within_block = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    columns = {
        name: agg.accumulate(agg.state, within_block)
        for name, agg in aggregates.items()
    }
    columns[_IS_BLOCK_END] = lead(BLOCK).over(within_block).isNull()
    blocks = stage(
        repartition_by_block(assign_range_blocks(df, [*keys, *order])).withColumns(
            columns
        ),
        "blocks",
    )

    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carryover_cols = {
        f"_before_{name}": lag(agg.accumulate(col(name), across_blocks)).over(
            across_blocks
        )
        for name, agg in aggregates.items()
    }
    carryover_df = (
        blocks.filter(_IS_BLOCK_END)
        .withColumns(
            {**carryover_cols, "_continues": lag(BLOCK).over(across_blocks).isNotNull()}
        )
        .filter("_continues")
        .select(*keys, BLOCK, *carryover_cols)
    )
    # Only a block's first group can start in an earlier block, so the broadcast has at most one row per partition.
    joined = join_on(blocks, broadcast(carryover_df), [*keys, BLOCK], match_nulls=True)
    merged_cols = {
        name: agg.merge(col(f"_before_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(merged_cols).drop(BLOCK, _IS_BLOCK_END, *carryover_cols)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
