"""Subtree aggregation for hierarchies that may be deep or contain cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_sum

from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.sources.scratch import stage


def subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each node and its descendants, given rows of ``(node, parent, *value_cols)``.

    A node with a null or unknown parent is a root. Each node is counted once, so every member of a cycle gets
    the total of the cycle and all of its descendants.

    Pointer jumping doubles the distance covered in each iteration: a node propagates its totals to the nearest
    ``ancestor`` that does not include them yet, then points to that ancestor's ancestor. The state stays at one
    row per node, and the number of iterations is logarithmic in the depth.
    """
    initial = nodes.select(
        "node",
        col("parent").alias("ancestor"),
        col("node").alias("lowest"),
        *value_cols,
    )
    state = initial = stage(initial, "hierarchy")
    n_ancestors = None
    while True:
        state = stage(_pointer_jump(state, value_cols), "hierarchy")
        progress = state.agg(
            count_distinct("ancestor").alias("ancestors"),
            count_if("moved").alias("moved"),
        )
        prev_n_ancestors, (n_ancestors, n_changed) = n_ancestors, progress.first()
        if n_ancestors == 0:
            return state.select("node", *value_cols)
        if n_ancestors == prev_n_ancestors and n_changed == 0:
            return _resolve_cycles(initial, state, value_cols)


def _pointer_jump(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Run one iteration. ``lowest`` tracks the minimum node id visited, which eventually identifies each cycle."""
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS next_ancestor", "lowest AS next_lowest"
    )
    advanced = lookup_join(state, ancestors, ["ancestor"], spread_by="node").selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "least(lowest, next_lowest) AS lowest",
        "next_lowest < lowest AS moved",
        *value_cols,
    )
    contributions = state.filter("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node", *value_cols
    )
    # Totals in a cycle are summed repeatedly and may overflow; _resolve_cycles replaces them afterwards.
    totals = [try_sum(name).alias(name) for name in value_cols]
    return (
        advanced.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("ancestor", "lowest", "moved")),
            *totals,
        )
        .filter("lowest IS NOT NULL")
    )


def _resolve_cycles(
    initial: DataFrame, state: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Assign each cycle member the total of its cycle and the cycle's descendants.

    After convergence, cycle members are the only nodes still referenced as ancestors.
    """
    unresolved = state.filter("ancestor IS NOT NULL")
    ancestor_totals = (
        unresolved.select("node", "ancestor")
        .join(initial.select("node", *value_cols), "node")
        .groupBy(col("ancestor").alias("node"))
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    members = stage(
        ancestor_totals.join(state.selectExpr("node", "lowest AS ring"), "node"),
        "ring-members",
    )
    cycles = ensure_size_stats(
        members.groupBy("ring").agg(*(F.sum(name).alias(name) for name in value_cols)),
        "rings",
    )
    totals = lookup_join(
        members.select("node", "ring"), cycles, ["ring"], spread_by="node"
    ).select("node", *value_cols)
    return (
        state.select("node", *value_cols)
        .join(members, "node", "left_anti")
        .unionByName(totals)
    )
