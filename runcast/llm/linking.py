"""Build connected components of verified matches from LSH buckets, avoiding all-pairs comparison in large buckets.

1. Compare each text with one *pivot*, the most central text in its buckets. This resolves most of a
   near-duplicate cluster in linear time, regardless of its size.
2. Skip buckets with no *minority members*, i.e. members outside the bucket's largest component. In small buckets,
   compare minority members with the others using `runcast.llm.bitmaps`. Members of larger buckets go through
   `runcast.llm.prefix_filter`. Neither filter has false negatives, and the resulting candidate pairs are verified.

Two texts that share a bucket and meet the threshold therefore always end up in the same component. All steps are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
)

from runcast.llm.bitmaps import bitmap_filter_sql, build_set_bitmaps
from runcast.llm.corpus import staged
from runcast.llm.prefix_filter import canonicalise_pairs, possible_links
from runcast.llm.union_find import compress_paths, union
from runcast.operators.lookup import lookup_join
from runcast.operators.sieve import BloomFilter
from runcast.sources.scratch import stage

_SLICE_MEMBERS = 1024
# Sentinel value. A fingerprint is no more likely to collide with it than with any other value.
_DIVIDER = f"{2**63 - 1}L"


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two texts match if their shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``shingles`` maps a text to an array of 64-bit fingerprints, which may contain duplicates. Bitmaps are compared
    directly in buckets of up to ``small_bucket`` members.
    """

    shingles: Callable[[Column], Column]
    percent: int
    small_bucket: int


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Return the ``(node, bucket)`` rows of multi-member buckets, with the bucket ``size``. Reads ``bands`` twice."""
    bucket_sizes = stage(
        bands.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "bucket-sizes",
    )
    prefiltered = stage(BloomFilter(bucket_sizes, ["bucket"]).passed(bands), "bands")
    return lookup_join(
        prefiltered, bucket_sizes, ["bucket"], how="inner", spread_by="node"
    )


@staged
def similarity_forest(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build the union-find forest of matches among the members returned by `shared_buckets`.

    ``texts`` is a materialised table with one ``(node, text, copies)`` row per member.
    """
    pivot_pairs = _verify_pairs(_build_pivot_pairs(members, texts), texts, similarity)
    forest = compress_paths(
        pivot_pairs.filter("linked").selectExpr("a AS node", "b AS root")
    )
    rejected_pairs = pivot_pairs.filter("NOT linked").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    unresolved = _in_mixed_buckets(members, forest, rejected_pairs)

    def with_shingle_sets(nodes: DataFrame) -> DataFrame:
        node_texts = nodes.join(texts.hint("merge"), "node")
        return node_texts.select(
            *nodes.columns,
            array_distinct(similarity.shingles(col("text"))).alias("set"),
        )

    small_bucket_entry = when(
        col("size") <= similarity.small_bucket,
        expr("struct(bucket, root != majority AS stray)"),
    )
    nodes = (
        unresolved.repartition("node")
        .groupBy("node", "root")
        .agg(
            (F.max("size") > similarity.small_bucket).alias("crowded"),
            collect_list(small_bucket_entry).alias("seats"),
        )
    )
    nodes = stage(nodes, "unsettled")
    small_bucket_nodes = nodes.filter("size(seats) > 0")
    bitmaps = build_set_bitmaps(
        with_shingle_sets(small_bucket_nodes.select("node")).selectExpr(
            "node", "explode_outer(set) AS element"
        ),
        "node",
    )
    pairs = _find_candidate_pairs(
        stage(small_bucket_nodes.join(bitmaps, "node"), "seated"), similarity.percent
    )
    large_bucket_nodes = nodes.filter("crowded").select("node", "root")
    if not large_bucket_nodes.isEmpty():
        pairs = pairs.unionByName(
            possible_links(with_shingle_sets(large_bucket_nodes), similarity.percent)
        )
    matches = _verify_pairs(
        pairs.join(rejected_pairs, ["a", "b"], "anti"), texts, similarity
    ).filter("linked")
    return union(forest, matches.selectExpr("root_a AS a", "root_b AS b"))


def _build_pivot_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each text ``a`` with the most frequent pivot ``b`` of its buckets. Pivots rank higher, preventing cycles.

    Ties in centrality go to the text with the most exact duplicates, because the others are likely its variants.
    """
    centrality = F.sum("size").over(Window.partitionBy("node"))
    with_counts = members.join(texts.select("node", "copies").hint("merge"), "node")
    ranked = with_counts.select(
        "bucket", "size", struct(centrality, "copies", "node").alias("rank")
    )
    pivots = ranked.groupBy("bucket", "size").agg(F.max("rank")["node"].alias("b"))
    candidates = (
        _salted_bucket_join(members, pivots)
        .selectExpr("node AS a", "b")
        .filter("a != b")
        .repartition("a")
    )
    return (
        candidates.groupBy("a", "b")
        .count()
        .groupBy("a")
        .agg(F.max(struct("count", "b"))["b"].alias("b"))
    )


@staged
def _in_mixed_buckets(
    members: DataFrame, forest: DataFrame, refuted: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, with their ``root`` and the bucket's largest component, ``majority``.

    ``refuted`` holds already rejected pairs ``a < b``. A bucket containing only such a pair has no match and is skipped.
    """
    with_roots = members.join(forest, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = with_roots.groupBy("bucket", "size", "root").agg(
        count("*").alias("count"), F.min("node").alias("a"), F.max("node").alias("b")
    )
    mixed_buckets = (
        components.filter("count < size")
        .groupBy("bucket", "size")
        .agg(
            F.max(struct("count", "root"))["root"].alias("majority"),
            F.min("a").alias("a"),
            F.max("b").alias("b"),
        )
    )
    unresolved = mixed_buckets.join(
        refuted.selectExpr("a", "b", "2L AS size"), ["a", "b", "size"], "anti"
    )
    return _salted_bucket_join(with_roots, unresolved.drop("a", "b"))


def _salted_bucket_join(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to one row per bucket, salting the join key to spread large buckets across tasks."""
    salted_members = members.withColumn(
        "slice", expr(f"pmod(xxhash64(node), size div {_SLICE_MEMBERS} + 1)")
    )
    replicated_buckets = buckets.withColumn(
        "slice", expr(f"explode(sequence(0, size div {_SLICE_MEMBERS}))")
    )
    return salted_members.join(
        replicated_buckets.hint("merge"), ["bucket", "size", "slice"]
    ).drop("slice")


def _find_candidate_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Return distinct cross-component pairs that share a small bucket (listed in ``seats``) and pass the bitmap filter.

    The left side of the join holds only minority members, so no pairs are formed within a bucket's largest component.
    """
    entries = nodes.selectExpr("*", "seats.bucket AS buckets", "inline(seats)").drop(
        "seats"
    )
    join_condition = f"""x.bucket = y.bucket AND (NOT y.stray OR x.node < y.node)
        AND x.root != y.root AND NOT (x.crowded AND y.crowded)
        AND if({bitmap_filter_sql(percent)}, x.bucket = array_min(array_intersect(x.buckets, y.buckets)), NULL)"""
    return canonicalise_pairs(
        entries.filter("stray")
        .alias("x")
        .join(entries.alias("y").hint("merge"), expr(join_condition))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a ``linked`` flag to each pair ``(a, b)``, true if its exact Jaccard similarity meets the threshold."""
    joined = pairs = stage(pairs, "pairs")
    for side, other_side in ("ab", "ba"):
        side_texts = texts.selectExpr(f"node AS {side}", f"text AS text_{side}")
        joined = lookup_join(
            joined, side_texts, [side], spread_by=other_side, count_keys_in=pairs
        )
    shingled = joined.withColumns(
        {f"of_{side}": similarity.shingles(col(f"text_{side}")) for side in "ab"}
    )
    # array_distinct preserves order, so the sentinel's position in the union gives the size of the first set.
    with_union = shingled.selectExpr(
        *pairs.columns,
        "of_b",
        f"array_distinct(of_a || array({_DIVIDER}) || of_b) AS united",
    )
    sizes = with_union.selectExpr(
        *pairs.columns,
        "of_b",
        f"array_position(united, {_DIVIDER}) - 1 AS n_a",
        "size(united) - 1L AS n_united",
    )
    # Short-circuit: deduplicate the second array only if the pair meets the threshold with duplicates counted.
    threshold_template = (
        f"100 * (n_a + size({{}}) - n_united) >= {similarity.percent} * n_united"
    )
    linked_sql = f"{threshold_template.format('of_b')} AND {threshold_template.format('array_distinct(of_b)')} AS linked"
    return stage(sizes.selectExpr(*pairs.columns, linked_sql), "verified")
