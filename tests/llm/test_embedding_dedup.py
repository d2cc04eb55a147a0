"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import logging
import math

import numpy as np
import pytest

from runcast.llm.embedding_dedup import CosineSearch, embedding_components
from runcast.llm.embeddings import normalise_rows
from runcast.llm.queries import near_duplicate_embeddings
from runcast.llm.vector_graph import FlatGraph, GraphSettings
from runcast.llm.vector_shards import ShardingSettings, assign_shards, pack_unit_vectors
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import INVALID_VECTORS, make_embeddings_df

DIMENSION = 64


def random_unit_vectors(seed, n_vectors):
    return normalise_rows(
        np.random.default_rng(seed).standard_normal((n_vectors, DIMENSION))
    )


def rotate_vectors(vectors, seed, cosine):
    """Rotate each vector in a random direction so it has the given cosine similarity to the original."""
    noise = random_unit_vectors(seed, len(vectors))
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosine = np.reshape(cosine, (-1, 1))
    return vectors * cosine + orthogonal * np.sqrt(1 - cosine**2)


def random_cluster(seed, n_vectors, cosine):
    return rotate_vectors(
        np.repeat(random_unit_vectors(seed, 1), n_vectors, axis=0), seed + 1, cosine
    )


def brute_force_dedup(vectors):
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (
            min_neighbour_ids := np.where(adjacency, component_ids, len(vectors)).min(
                axis=1
            )
        )
    ).any():
        component_ids = min_neighbour_ids
    return adjacency.sum(axis=1) - 1, component_ids


def run_embedding_dedup(spark, vectors, search):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()), "double")
    table = embedding_components(embeddings_df, search).orderBy("vec_id").toArrow()
    assert table["vec_id"].to_pylist() == list(range(len(vectors)))
    return (
        table["n_links"].to_numpy(),
        table["component_id"].to_numpy(),
        table["audited_recall"][0].as_py(),
    )


def test_pruning_drops_occluded_neighbour():
    angles = np.radians([0, 10, 15, -40])
    graph = FlatGraph(
        np.column_stack([np.cos(angles), np.sin(angles)]), GraphSettings(degree=3)
    )
    graph.offer_edges(np.zeros(3, int), np.arange(1, 4))
    assert graph.neighbours[0].tolist() == [1, 3, graph.size]


def test_range_search_is_not_limited_by_beam_width():
    vectors = np.random.default_rng(0).permutation(
        np.concatenate([random_unit_vectors(1, 400), random_cluster(2, 300, 0.98)])
    )
    graph = FlatGraph(vectors, GraphSettings())
    graph.insert_all()
    sources, slots = np.nonzero(graph.neighbours < graph.size)
    matches = graph.range_search(
        vectors, math.acos(0.9), sources, graph.neighbours[sources, slots]
    )
    in_cluster = (vectors @ vectors.T >= 0.9).sum(axis=1) == 300
    assert (matches[in_cluster] == in_cluster).all()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        *[(5, [1.0, 0.0, 0.0, 0.0, 0.0])] * 2,
        (None, [1e300]),
        (7, [9.0, 3.0, 3.0, 1.0, 0.0]),
        (8, [9.0, -3.0, -3.0, -1.0, 1e-6]),
        (3, [0.0, 1e-300]),
        (3, [0.0, -1.0]),
        (None, [0.0, 0.0, 1.0]),
        *enumerate([*INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0]] * 2, 10),
    ]
    expected = [
        *[(5, 3, 5, True)] * 2,
        (None, 3, 5, False),
        (7, 3, 5, False),
        *((vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]),
    ]
    result_df = embedding_components(make_embeddings_df(spark, rows, "double"))
    assert collect_sorted(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_nulls_last(expected)


def test_query_handles_empty_table(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = near_duplicate_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert result_df.collect() == []


def test_counts_links_when_one_cluster_holds_a_third_of_rows(spark):
    dense_cluster = random_cluster(10, 900, np.linspace(0.93, 0.999, 900))
    chain = [random_unit_vectors(20, 1)]
    for step in range(20):
        chain.append(rotate_vectors(chain[-1], 21 + step, 0.99))
    vectors = np.concatenate(
        [
            random_unit_vectors(0, 2000),
            dense_cluster,
            np.repeat(dense_cluster[-3:], 100, axis=0),
            random_cluster(12, 40, 0.99),
            *chain,
        ]
    )
    n_links, component_ids, recall = run_embedding_dedup(
        spark, vectors, CosineSearch(sharding=ShardingSettings(rows=64), retries=0)
    )
    expected_n_links, expected_component_ids = brute_force_dedup(vectors)
    assert (
        n_links <= expected_n_links
    ).all() and n_links.sum() >= 0.999 * expected_n_links.sum()
    assert (component_ids == expected_component_ids).all() and recall > 0.99


def test_multilevel_sharding_bounds_shard_size_and_assigns_every_vector(spread_spark):
    vectors = np.concatenate(
        [random_unit_vectors(0, 1500), random_cluster(1, 800, 0.99)]
    )
    vectors_df = make_df(
        spread_spark,
        enumerate(pack_unit_vectors(vectors).to_pylist()),
        "node long, direction binary",
    )
    sharding = ShardingSettings(rows=32, fan_out=16)
    assignments = (
        assign_shards(vectors_df, math.acos(0.9), sharding)
        .select("node", "seat.*")
        .toArrow()
        .to_pandas()
    )
    assert (
        assignments.groupby(["shard", "part"]).size().max() <= 1.25 * sharding.capacity
    )
    shards_per_node = assignments.groupby("node").size()
    assert (
        shards_per_node[:1500].between(2, 8).all() and shards_per_node[:1500].max() > 2
    )
    assert (shards_per_node[1500:] == 1).all() and assignments.core.sum() == 800


def test_recall_audit_detects_missed_links_and_widens_search(spark, caplog):
    vectors = np.concatenate(
        [
            random_unit_vectors(0, 2500),
            rotate_vectors(random_unit_vectors(0, 500), 1, 0.901),
        ]
    )
    expected_n_links, _ = brute_force_dedup(vectors)
    low_overlap_sharding = ShardingSettings(rows=128, overlap=1)
    with caplog.at_level(logging.WARNING, "runcast"):
        n_links, _, recall = run_embedding_dedup(
            spark, vectors, CosineSearch(sharding=low_overlap_sharding, retries=0)
        )
    assert (
        recall == pytest.approx(n_links.sum() / expected_n_links.sum(), abs=0.05)
        and recall < 0.8
    )
    assert "audited links" in caplog.text
    n_links, _, recall = run_embedding_dedup(
        spark, vectors, CosineSearch(sharding=low_overlap_sharding)
    )
    assert (
        (n_links <= expected_n_links).all()
        and n_links.sum() >= 0.93 * expected_n_links.sum()
        and recall >= 0.95
    )
