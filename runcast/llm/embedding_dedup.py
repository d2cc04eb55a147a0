"""Near-duplicate detection for embeddings, using range search on a robustly pruned graph.

1. Collapse identical vectors into one node, and assign nodes to overlapping shards (`runcast.llm.vector_shards`).
2. Build a graph per shard (`runcast.llm.vector_graph`), and merge each node's neighbour lists.
3. Query every node in each of its shards, starting from the medoid and expanding over all nodes in range.
   Verify candidates by exact cosine similarity. A pair is counted only in the first shard that contains both nodes.
4. Estimate recall by comparing a sample of nodes with all nodes. If recall is too low, widen the search.

Matched pairs are never shuffled: each task emits only a link count and one connected node per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    sort_array,
    when,
    zeroifnull,
)

from runcast.llm.arrays import list_array, lengths_to_offsets
from runcast.llm.corpus import staged
from runcast.llm.embeddings import as_matrix, is_finite, rescale_rows, normalise_rows
from runcast.llm.union_find import union
from runcast.llm.vector_graph import (
    FlatGraph,
    GraphSettings,
    paired_dot_products,
    label_components,
)
from runcast.llm.vector_shards import (
    ShardingSettings,
    assign_shards,
    pack_unit_vectors,
    unpack_unit_vectors,
)
from runcast.operators.lookup import lookup_join
from runcast.reporting import LOGGER
from runcast.sources.scratch import stage

_DIGEST_SQL = (
    "struct(xxhash64(0, vector) AS high, xxhash64(1, vector) AS low) AS digest"
)
_AUDIT_BATCH_SIZE = 512


@dataclass(frozen=True)
class CosineSearch:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``, which must be positive.

    Recall is audited by comparing ``audit_queries`` distinct vectors with all others. While it is below
    ``min_recall``, the search is retried with double the overlap and beam width, up to ``retries`` times.
    """

    threshold: float = 0.9
    sharding: ShardingSettings = ShardingSettings()
    graph: GraphSettings = GraphSettings()
    audit_queries: int = 2000
    min_recall: float = 0.95
    retries: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def angle(self) -> float:
        """The maximum angle between linked vectors, in radians."""
        return math.acos(self.threshold)

    def widened(self) -> CosineSearch:
        """Return the settings for the next retry, with double the overlap and beam width."""
        sharding = replace(self.sharding, overlap=2 * self.sharding.overlap)
        graph = replace(self.graph, beam=2 * self.graph.beam)
        return replace(self, sharding=sharding, graph=graph, retries=self.retries - 1)


@staged
def embedding_components(
    rows: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found to meet the threshold, in double precision. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. A warning is logged if the final recall
    is below ``min_recall``.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Duplicate rows are linked to each other, and each appears in the output. A null id is kept only if
    its component has no other id.
    """
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    vectors = rows.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    nodes = by_vector.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    numbered = nodes.selectExpr(
        "*",
        _DIGEST_SQL,
        "size(vector) AS size",
        "monotonically_increasing_id() AS node",
    )
    nodes = stage(numbered, "nodes")
    dimension = nodes.agg(F.max("size")).first()[0] or 1

    while True:
        matches = _search(_build_index(nodes, dimension, search), dimension, search)
        link_counts = stage(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "link-counts",
        )
        recall = _estimate_recall(nodes, link_counts, dimension, search)
        if recall >= search.min_recall or not search.retries:
            break
        search = search.widened()
    if recall < search.min_recall:
        LOGGER.warning("the search found only %.3f of the audited links", recall)

    results = _summarise_nodes(
        nodes, link_counts, matches.selectExpr("node AS a", "peer AS b")
    )
    return lookup_join(
        vectors.selectExpr("vec_id", _DIGEST_SQL),
        results,
        ["digest"],
        spread_by="vec_id",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
        f"double({recall!r}) AS audited_recall",
    )


@staged
def _build_index(nodes: DataFrame, dimension: int, search: CosineSearch) -> DataFrame:
    """Return each node's shard assignments (``seats``) and merged ``neighbours``. A core assignment is exclusive."""
    points = nodes.select("node", "vector").mapInArrow(
        partial(_normalise_vectors, dimension), "node long, direction binary"
    )
    members = assign_shards(points, search.angle, search.sharding)
    parts = members.selectExpr("*", "seat.shard", "seat.part").groupBy("shard", "part")
    schema = f"{members.drop('direction').schema.toDDL()}, neighbours array<long>"
    adjacency = parts.applyInArrow(
        lambda part: _build_graph(part, search.graph), schema
    ).repartition("node")
    merged = adjacency.groupBy("node").agg(
        sort_array(collect_list("seat"), asc=False).alias("seats"),
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
    )
    assignments_sql = "if(seats[0].core, slice(seats, 1, 1), seats) AS seats"
    return nodes.join(merged.hint("merge"), "node").selectExpr(
        "node", "vector", "copies", assignments_sql, "neighbours"
    )


@staged
def _search(index: DataFrame, dimension: int, search: CosineSearch) -> DataFrame:
    """Return ``(node, n_links, peer)`` rows, each with a partial link count and a node in the same component.

    Shard parts are searched pairwise, with the earlier part querying the later. Pairs of core parts are skipped.
    """
    assigned = index.selectExpr(
        "node",
        "vector",
        "copies",
        "neighbours",
        "seats.shard AS shards",
        "inline(seats)",
    )
    replicas = assigned.filter("n_open > 0").selectExpr(
        "*", "explode(sequence(0, if(core, n_open, n_parts) - 1)) AS other"
    )
    part_pairs = replicas.selectExpr(
        "shard",
        "least(part, other) AS guest",
        "greatest(part, other) AS host",
        "node",
        "vector",
        "copies",
        "if(part >= other, neighbours, NULL) AS neighbours",
        "filter(shards, own -> own < shard) AS earlier",
    )
    matches = part_pairs.groupBy("shard", "guest", "host").applyInArrow(
        lambda rows: _search_part_pair(rows, dimension, search),
        "node long, n_links long, peer long",
    )
    core_nodes = assigned.filter("core").select("shard", "node", "copies")
    cores = stage(
        core_nodes.groupBy("shard").agg(
            F.sum("copies").alias("total"), F.min("node").alias("peer")
        ),
        "cores",
    )
    core_matches = lookup_join(core_nodes, cores, ["shard"], spread_by="node")
    return matches.unionByName(
        core_matches.selectExpr("node", "total - copies AS n_links", "peer")
    )


def _estimate_recall(
    nodes: DataFrame, link_counts: DataFrame, dimension: int, search: CosineSearch
) -> float:
    """Return the lower of micro-averaged and macro-averaged link recall on a sample of nodes.

    The search has no false positives, so comparing link counts is sufficient. Recall is 1 if there are no true links.
    """
    sample = stage(
        nodes.orderBy("digest").select("node").limit(search.audit_queries), "audited"
    )
    queries = nodes.join(broadcast(sample), "node").select("node", "vector").toArrow()
    count_true_links = partial(
        _count_links, queries=queries, dimension=dimension, threshold=search.threshold
    )
    true_counts = nodes.select("node", "vector", "copies").mapInArrow(
        count_true_links, "node long, n_true long"
    )
    counts = true_counts.unionByName(
        link_counts.join(broadcast(sample), "node"), allowMissingColumns=True
    )
    totals = counts.groupBy("node").agg(
        F.sum("n_true").alias("n_true"), zeroifnull(F.sum("n_links")).alias("n_found")
    )
    recall = totals.selectExpr(
        "least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1D)"
    )
    return recall.first()[0]


def _summarise_nodes(
    nodes: DataFrame, link_counts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(digest, n_links, component_id)`` for each node that has links or exact duplicates."""
    forest = union(links.limit(0).toDF("node", "root"), links)
    linked = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .filter("copies > 1 OR n_links > 0")
    )
    with_roots = stage(
        linked.join(forest, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        "rooted",
    )
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    labelled = lookup_join(with_roots, component_ids, ["root"], spread_by="node")
    n_links_sql = "coalesce(n_links, 0) + copies - 1 AS n_links"
    return stage(
        labelled.selectExpr("digest", n_links_sql, "component_id"), "described"
    )


def _normalise_vectors(
    dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = normalise_rows(
            rescale_rows(as_matrix(batch["vector"], dimension))
        )
        yield pa.record_batch(
            {"node": batch["node"], "direction": pack_unit_vectors(unit_vectors)}
        )


def _build_graph(members: pa.Table, settings: GraphSettings) -> pa.Table:
    members = members.sort_by("direction").take(
        np.random.default_rng(0).permutation(len(members))
    )
    graph = FlatGraph(unpack_unit_vectors(members["direction"]), settings)
    graph.insert_all()
    is_edge = graph.neighbours < graph.size
    neighbours = list_array(
        lengths_to_offsets(is_edge.sum(axis=1)),
        members["node"].to_numpy()[graph.neighbours[is_edge]],
    )
    return members.select(["node", "seat"]).append_column("neighbours", neighbours)


def _search_part_pair(rows: pa.Table, dimension: int, search: CosineSearch) -> pa.Table:
    """Find links within one part or between two. Rows with non-null ``neighbours`` form the base set to search."""
    base = rows.filter(rows["neighbours"].is_valid()).sort_by("node")
    is_self_join = rows["guest"][0] == rows["host"][0]
    queries = (
        base
        if is_self_join
        else rows.filter(rows["neighbours"].is_null()).sort_by("node")
    )
    if not (len(base) and len(queries)):
        return pa.table({})
    base_vectors, query_vectors = (
        rescale_rows(as_matrix(part["vector"], dimension)) for part in (base, queries)
    )

    graph = FlatGraph(normalise_rows(base_vectors), search.graph)
    edges = _extract_edges(base)
    graph.offer_edges(*edges)
    candidates = graph.range_search(normalise_rows(query_vectors), search.angle, *edges)
    if is_self_join:
        candidates = np.triu(candidates | candidates.T, 1)
    _mask_already_compared_pairs(candidates, queries["earlier"], base["earlier"])

    query_idx, base_idx = np.nonzero(candidates)
    norm_products = np.sqrt(
        np.square(query_vectors).sum(axis=1)[query_idx]
        * np.square(base_vectors).sum(axis=1)[base_idx]
    )
    is_match = (
        paired_dot_products(query_vectors, base_vectors, query_idx, base_idx)
        / norm_products
        >= search.threshold
    )
    if is_self_join:
        return _summarise_links(base, query_idx[is_match], base_idx[is_match])
    return _summarise_links(
        pa.concat_tables([queries, base]),
        query_idx[is_match],
        len(queries) + base_idx[is_match],
    )


def _extract_edges(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    targets = pc.index_in(
        pc.list_flatten(members["neighbours"]), members["node"].combine_chunks()
    )
    sources = pc.list_parent_indices(members["neighbours"].combine_chunks()).filter(
        targets.is_valid()
    )
    return sources.to_numpy(), targets.drop_null().to_numpy()


def _mask_already_compared_pairs(
    candidates: np.ndarray, query_shards: pa.ChunkedArray, base_shards: pa.ChunkedArray
) -> None:
    (query_idx, query_shard_ids), (base_idx, base_shard_ids) = (
        (pc.list_parent_indices(shards).to_numpy(), shards.flatten().to_numpy())
        for shards in (query_shards.combine_chunks(), base_shards.combine_chunks())
    )
    for shard in np.intersect1d(
        query_shard_ids[candidates.any(axis=1)[query_idx]], base_shard_ids
    ):
        candidates[
            np.ix_(
                query_idx[query_shard_ids == shard], base_idx[base_shard_ids == shard]
            )
        ] = False


def _summarise_links(members: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    size = len(members)
    n_links = (
        np.bincount(src, copies[dst], size) + np.bincount(dst, copies[src], size)
    ).astype(np.int64)
    peers = nodes[label_components(size, src, dst)]
    return pa.table({"node": nodes, "n_links": n_links, "peer": peers}).filter(
        n_links > 0
    )


def _count_links(
    batches: Iterable[pa.RecordBatch],
    queries: pa.Table,
    dimension: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Count the rows linked to each query by brute force, excluding rows of the query's own node."""
    query_vectors = normalise_rows(
        rescale_rows(as_matrix(queries["vector"], dimension))
    )
    query_ids = queries["node"].to_numpy()
    totals = np.zeros(len(queries), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
            block = batch[start : start + _AUDIT_BATCH_SIZE]
            vectors = normalise_rows(
                rescale_rows(as_matrix(block["vector"], dimension))
            )
            query, row = np.nonzero(query_vectors @ vectors.T >= threshold)
            np.add.at(
                totals,
                query,
                block["copies"].to_numpy()[row]
                * (block["node"].to_numpy()[row] != query_ids[query]),
            )
    yield pa.record_batch({"node": query_ids[totals > 0], "n_true": totals[totals > 0]})
