"""Generate candidate pairs among many similar sets by prefix filtering, with no false negatives.

Each set's elements are sorted by ascending frequency. The overlap of two sets is limited to their suffixes starting
at the first common element, which bounds the size of any match first found at that position (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008). A set with too many unique elements is therefore
pruned before any pairs are generated. The remaining pairs must also pass the filter in `runcast.llm.bitmaps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, expr, sort_array, struct

from runcast.llm.bitmaps import bitmap_filter_sql, build_set_bitmaps
from runcast.llm.corpus import staged
from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage

# Sets sharing an element are salted into slices of about this size to spread the join across tasks.
_SETS_PER_SLICE = 256


@staged
def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs ``(a, b, root_a, root_b)`` from ``(node, root, set)`` rows.

    Pairs have ``a < b`` and different roots. Every such pair with a Jaccard similarity of at least
    ``percent`` / 100 is included.
    """
    entries = _with_partners(_prefixes(sets, percent))
    # Sets in an element's largest component are already connected, so only the other sets probe the index.
    probes = entries.filter("NOT in_majority").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    salted_index = entries.withColumn("slice", expr("pmod(xxhash64(node), slices)"))
    join_condition = f"""x.element = y.element AND x.slice = y.slice
        AND x.size <= y.reach AND y.size <= x.reach
        AND x.root != y.root AND (y.in_majority OR x.node < y.node) AND {bitmap_filter_sql(percent)}"""
    return canonicalise_pairs(
        probes.alias("x").join(
            salted_index.alias("y").hint("merge"), expr(join_condition)
        )
    ).distinct()


def canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    """Convert a join of nodes aliased ``x`` and ``y`` to ``(a, b, root_a, root_b)`` rows with ``a < b``."""
    endpoints_sql = "struct(x.node, x.root), struct(y.node, y.root)"
    ordered = pairs.selectExpr(
        f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
    )
    return ordered.selectExpr(
        "low.node AS a", "high.node AS b", "low.root AS root_a", "high.root AS root_b"
    )


@staged
def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix elements with ``reach``, the maximum size of a matching set first found at each."""
    elements = stage(
        sets.selectExpr("node", "root", "explode_outer(set) AS element"), "elements"
    )
    shared_elements = stage(
        elements.groupBy("element").agg(count("*").alias("sets")).filter("sets > 1"),
        "shared",
    )
    bitmaps = build_set_bitmaps(elements, "node", "root")

    with_counts = lookup_join(
        elements.drop("root"),
        shared_elements,
        ["element"],
        how="inner",
        spread_by="node",
    )
    rarest_first = sort_array(collect_list(struct("sets", "element")))["element"]
    sorted_sets = (
        with_counts.repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(bitmaps, "node")
    )
    prefix_sql = f"slice(shared, 1, int(greatest(size(shared) - (size * {percent} + 99) div 100 + 1, 0)))"
    prefix_entries = sorted_sets.selectExpr(
        "node",
        "root",
        "size",
        "bitmap",
        "bigint(size(shared)) AS n_shared",
        f"posexplode({prefix_sql}) AS (at, element)",
    )
    max_size_sql = f"(n_shared - at) * {100 + percent} div {percent} - size"
    return prefix_entries.selectExpr(
        "element", "node", "root", "size", "bitmap", f"{max_size_sql} AS reach"
    )


@staged
def _with_partners(entries: DataFrame) -> DataFrame:
    """Keep entries whose element occurs in multiple components and whose size bounds could allow a match."""
    by_component = entries.groupBy("element", "root").agg(
        count("*").alias("n_sets"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    by_element = by_component.groupBy("element").agg(
        count("*").alias("n_components"),
        F.max(struct("n_sets", "root"))["root"].alias("majority"),
        ceil(F.sum("n_sets") / _SETS_PER_SLICE).alias("slices"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    candidate_elements = stage(
        by_element.filter("n_components > 1 AND smallest <= farthest"), "contested"
    )
    with_stats = lookup_join(
        entries, candidate_elements, ["element"], how="inner", spread_by="node"
    )
    within_bounds = with_stats.filter("smallest <= reach AND size <= farthest")
    return within_bounds.selectExpr(
        *entries.columns, "slices", "root = majority AS in_majority"
    )
