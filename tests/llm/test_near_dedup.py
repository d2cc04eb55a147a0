"""Tests for circulant MinHash and LSH bucket linking against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from runcast.llm.near_dedup import (
    CirculantMinHash,
    drop_near_duplicates,
    near_duplicate_components,
)
from runcast.llm.prefix_filter import possible_links
from runcast.llm.union_find import union
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
    meets_jaccard_threshold,
)

LONG_TEXT_WORDS = random_text(1, 400).split()
ROWS = [
    # Near-duplicates of one text, a transitive chain with dissimilar ends, and pairs at and just below the threshold.
    *((n, replace_words(random_text(2, 120), n, n % 7)) for n in range(70)),
    *((199 - n, " ".join(LONG_TEXT_WORDS[12 * n : 12 * n + 100])) for n in range(12)),
    *[
        (300, random_text(3, 7)),
        (301, random_text(3, 8)),
        (302, random_text(4, 30)),
        (303, random_text(4, 39)),
    ],
    *[
        (400, "Two words"),
        (401, "two\x0b\tWORDS "),
        (402, "two words more"),
        (403, "É"),
        (404, "é"),
        (None, "É"),
    ],
    *edge_case_rows(),
]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_signature_agreement_estimates_jaccard_similarity():
    hash_sets = np.random.default_rng(1).integers(0, 2**64, (200, 400), np.uint64)
    minhash = CirculantMinHash()
    agreement = np.array(
        [
            minhash.signature(hashes[:350]) == minhash.signature(hashes[50:])
            for hashes in hash_sets
        ]
    )
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.reshape(200, -1, minhash.band_rows).all(2).mean() == pytest.approx(
        0.75**5, abs=0.015
    )


def test_components_match_brute_force(spark):
    shingle_sets = [shingles(text) for _, text in ROWS]
    components = brute_force_components(
        range(len(ROWS)),
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 75),
    )
    expected = []
    for i, (doc_id, _) in enumerate(ROWS):
        min_doc_id = min(
            {ROWS[member][0] for member in components[i]} - {None}, default=None
        )
        expected.append(
            (doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id)
        )
    assert {(301, 4, 300, False), (303, 35, 303, True), (199, 96, 188, False)} <= set(
        expected
    )
    assert collect_sorted(
        near_duplicate_components(make_documents_df(spark, ROWS))
    ) == sort_nulls_last(expected)


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    result_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [(2, random_text(5, 99)), (1, random_text(5, 100)), *edge_case_rows()],
        )
    )
    expected_df = make_documents_df(
        spark, [(1, random_text(5, 100)), *set(edge_case_rows())]
    )
    assert result_df.columns == expected_df.columns
    assert sort_nulls_last(map(tuple, result_df.collect())) == sort_nulls_last(
        map(tuple, expected_df.collect())
    )


def test_prefix_filter_has_no_false_negatives_and_few_false_positives(spread_spark):
    rng = random.Random(1)
    hash_pool = [rng.getrandbits(63) - 2**62 for _ in range(90)]
    hash_sets = [
        {*rng.sample(hash_pool[:40], 40 - n % 9), *rng.sample(hash_pool[40:], n % 7)}
        for n in range(120)
    ]
    rows = [(n, max(n, 30), list(hashes)) for n, hashes in enumerate(hash_sets)]
    candidate_pairs = collect_sorted(
        possible_links(
            make_df(spread_spark, rows, "node long, root long, set array<long>"), 75
        ),
        "a",
        "b",
    )
    true_pairs = {
        (a, b)
        for a, b in combinations(range(120), 2)
        if b > 30 and meets_jaccard_threshold(hash_sets[a], hash_sets[b], 75)
    }
    assert true_pairs <= set(candidate_pairs) and len(candidate_pairs) < 1.3 * len(
        true_pairs
    )


def test_union_roots_shuffled_chain_at_smallest_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    links_df = make_df(
        spark, [*zip(chain, chain[1:]), (50, 51), (60, 60)], "a long, b long"
    )
    forest_df = union(make_df(spark, [(99, 51)], "node long, root long"), links_df)
    assert dict(collect_sorted(forest_df)) == {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
        99: 50,
    }
