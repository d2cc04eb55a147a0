"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return a ``(node, component)`` row for each node with a neighbour other than itself.

    ``component`` is a representative node of the component. Each iteration merges every node into the node with the
    smallest hash among itself and its neighbours. This contracts even a long chain by a constant factor, so the
    number of iterations is logarithmic and the total work is linear (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    merges = []
    remaining_df = _distinct_edges(edges_df)
    while not remaining_df.isEmpty():
        merges.append(_choose_merge_targets(remaining_df, seed=len(merges)))
        remaining_df = _distinct_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_df, "a", "b", merges[-1]), "b", "a", merges[-1]
            )
        )
    if not merges:
        return remaining_df.toDF("node", "component")

    components_df = merges.pop()
    for merges_df in reversed(merges):
        components_df = stage(
            _relabel_nodes(merges_df, "component", "node", components_df), "components"
        )
    return components_df.select("node", "component")


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(canonical_df.distinct(), "edges")


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return stage(
        candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component")),
        "merges",
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, other_col: str, merges_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, leaving unmatched nodes unchanged."""
    targets_df = merges_df.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    joined_df = lookup_join(df, targets_df, [node_col], spread_by=other_col)
    return joined_df.select(other_col, coalesce("_target", node_col).alias(node_col))
