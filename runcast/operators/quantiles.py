"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, when

from runcast.operators.frames import unpivot_features
from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.operators.running import running_sum, with_running_aggregates
from runcast.sources.scratch import stage_with_metrics


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per quantile, ignoring nulls and interpolating linearly.

    Spark's built-in ``percentile`` collects all of a group's values in one task. This ranks the values in
    blocks instead and selects each quantile by rank. ``df`` is scanned twice.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = non_null.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    ranked = with_running_aggregates(
        counts, keys, [value_col], {"_reached": running_sum(col("_count"))}
    )
    sizes = ensure_size_stats(
        non_null.groupBy(*keys).agg(F.count("*").alias("_size")), "group-sizes"
    )
    return (
        lookup_join(ranked, sizes, keys, spread_by=value_col, match_nulls=True)
        .groupBy(*keys)
        .agg(
            *(
                _quantile(col(value_col), probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )


def bucket_edges(df: DataFrame, buckets: int) -> dict[str, list[float]]:
    """Compute the split points for up to ``buckets`` equal-frequency buckets per column.

    ``df`` must not contain nulls. Each edge is the inclusive lower bound of a bucket. A value frequent enough to
    fill two buckets gets its own. Every bucket holds at least a quarter of the target row count, so a sample of
    10,000 rows covers all buckets.
    """
    return bucket_edges_by_group(df.withColumn("_group", lit(0)), "_group", [buckets])[
        0
    ]


def bucket_edges_by_group(
    df: DataFrame, key: str, buckets: Sequence[int]
) -> list[dict[str, list[float]]]:
    """Compute `bucket_edges` for multiple groups in a single pass. Column ``key`` holds the zero-based group id."""
    columns = df.drop(key).columns
    edges: list[dict[str, list[float]]] = [
        {name: [] for name in columns} for _ in buckets
    ]
    if not columns:
        return edges
    counts = (
        unpivot_features(df, [key], columns)
        .groupBy(key, "feature", "value")
        .agg(F.count("*").alias("own"))
    )
    size_exprs = [
        expr(f"sum(if({key} = {group_id}, own, 0)) div {len(columns)}")
        for group_id in range(len(buckets))
    ]
    counts, sizes = stage_with_metrics(counts, "value-counts", size_exprs)
    if not any(sizes):
        return edges
    ranked = with_running_aggregates(
        counts, [key, "feature"], ["value"], {"reached": running_sum(col("own"))}
    )
    n_buckets_sql, group_size_sql = (
        f"array({', '.join(map(str, values))})[{key}]" for values in (buckets, sizes)
    )
    to_bucket_sql = f"* {n_buckets_sql} div {group_size_sql}"
    boundaries = ranked.filter(
        f"reached {to_bucket_sql} > (reached - own) {to_bucket_sql}"
    )

    last_edge_ranks: dict[tuple[int, str], int] = {}
    for group_id, name, value, count, cum_count in sorted(
        boundaries.select(*counts.columns, "reached").collect()
    ):
        group_size = sizes[group_id]
        target_size = sizes[group_id] / buckets[group_id]
        lower_edges = [(value, cum_count - count)] if count >= 2 * target_size else []
        for edge, rank in [*lower_edges, (math.nextafter(value, math.inf), cum_count)]:
            if min(
                rank - last_edge_ranks.get((group_id, name), 0), group_size - rank
            ) >= max(1, target_size / 4):
                edges[group_id][name].append(edge)
                last_edge_ranks[group_id, name] = rank
    return edges


def _quantile(value: Column, probability: float) -> Column:
    position = (col("_size") - 1) * probability
    lower = F.min(when(col("_reached") > floor(position), value))
    upper = F.min(when(col("_reached") > ceil(position), value))
    return lower + (upper - lower) * F.max(position - floor(position))
