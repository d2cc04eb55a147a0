"""Detect near-duplicate documents with circulant MinHash (Li and Li, "C-MinHash", 2022).

The whole signature is derived from two permutations of the 32-bit integers. The first randomises a set's elements.
The second is applied with a different circular shift for each coordinate, which takes the minimum resulting value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode, first, isnull, struct

from runcast.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    lengths_to_offsets,
    text_ranges,
    split_text_batches,
)
from runcast.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    session_options,
    staged,
    left_join_on_doc_key,
    with_texts,
)
from runcast.llm.linking import Similarity, shared_buckets, similarity_forest
from runcast.llm.shingles import hash_words, shingle_sets
from runcast.llm.union_find import find_roots
from runcast.operators.lookup import lookup_join
from runcast.operators.sieve import BloomFilter
from runcast.sources.scratch import stage

# Each permutation is a multiply-xorshift-multiply. The factors are odd, so the multiplications are invertible.
_INITIAL_PERMUTATION_FACTORS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_CIRCULANT_PERMUTATION_FACTORS = (np.uint32(0x7FEB352D), np.uint32(0x846CA68B))
# Number of elements permuted across all shifts at once, sized to fit in the CPU cache.
_ELEMENT_BATCH_SIZE = 256
# Limit the Arrow batch size because the shingle sets returned from Python are larger than the input texts.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class CirculantMinHash:
    """Matches documents whose sets of ``shingle_words``-word shingles are at least ``percent`` percent similar.

    With the default ``bands`` and ``band_rows``, the probability that a pair shares no LSH bucket is about
    2e-6 at the threshold and 5e-9 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    small_bucket: int = 8

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: coordinate ``k`` is ``min(circulant(initial(x) - k))`` over all ``x``."""
        shifts = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint32)
        permuted = _permute(shingles.astype(np.uint32), _INITIAL_PERMUTATION_FACTORS)[
            :, None
        ]
        batch_starts = range(0, len(permuted), _ELEMENT_BATCH_SIZE)
        return np.min(
            [
                _permute(
                    permuted[start : start + _ELEMENT_BATCH_SIZE] - shifts,
                    _CIRCULANT_PERMUTATION_FACTORS,
                ).min(0)
                for start in batch_starts
            ],
            0,
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH buckets by hashing each band together with its index."""
        banded = signatures.reshape(-1, self.bands, self.band_rows).astype(np.uint64)
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.band_rows):
            hashes = mix64(hashes + banded[:, :, row])
        return hashes.view(np.int64)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted shingle fingerprints of each text."""
        chunks = (
            shingle_sets(hash_words(texts[rows]), self.shingle_words)
            for rows in text_ranges(texts)
        )
        return [shingles for chunk in chunks for shingles in chunk]


def near_duplicate_components(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle is treated as a
    single shingle. Matches are verified on the full sets of 64-bit fingerprints. ``component_id`` is the
    smallest id in the connected component, and the document with that id is kept.

    A text that is null or has no words has no shingles or matches. Duplicate rows get the same result. A null id
    is kept only if its component has no other id.
    """
    components = _components(docs, minhash)
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Keep exactly one full row per component, choosing the smallest id. Rows with no words are always kept."""
    key_counts = (
        _components(docs, minhash)
        .filter("n_rows > 1")
        .groupBy(*DOC_KEY, "stays")
        .count()
    )
    duplicate_keys = stage(key_counts.filter("NOT stays OR count > 1"), "surplus")
    rows = with_doc_key(docs).select(*DOC_KEY, "row")
    retained_docs = (
        left_join_on_doc_key(rows, duplicate_keys).filter("stays IS NULL").select("row")
    )
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = (
            BloomFilter(repeated_canonical_keys, DOC_KEY)
            .passed(rows)
            .dropDuplicates(list(DOC_KEY))
        )
        retained_docs = retained_docs.union(
            deduplicated.join(repeated_canonical_keys, list(DOC_KEY), "semi").select(
                "row"
            )
        )
    return retained_docs.select("row.*")


@staged
def _components(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Return each row's key, id, shingle count, ``component_id`` and component size ``n_rows``.

    ``stays`` is true if the row's key is that of the component's canonical document.
    """
    schema = "doc long, tag long, doc_id long, n_shingles long, node binary, buckets array<long>"
    texts = with_doc_key(docs).select(*DOC_KEY, "doc_id", "text")
    sketches = stage(
        texts.mapInArrow(partial(_sketch_documents, minhash=minhash), schema),
        "sketches",
    )
    # Collapse documents with identical shingle sets into a single node.
    canonical_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY)
    ).alias("first")
    nodes = sketches.filter("n_shingles > 0").groupBy("node")
    nodes = stage(
        nodes.agg(
            canonical_doc, count("*").alias("copies"), first("buckets").alias("buckets")
        ),
        "nodes",
    )

    members = staged(shared_buckets)(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    candidates = nodes.select("node", "copies", "first.doc", "first.tag").join(
        members.select("node").distinct(), "node"
    )
    member_texts = (
        with_texts(stage(candidates, "wanted"), texts)
        .dropDuplicates(list(DOC_KEY))
        .drop(*DOC_KEY)
    )
    shingle_set = partial(_shingle_set, minhash=minhash)
    similarity = Similarity(shingle_set, minhash.percent, minhash.small_bucket)
    with session_options(docs.sparkSession, _SMALL_BATCH_CONF):
        forest = similarity_forest(members, stage(member_texts, "texts"), similarity)

    with_roots = stage(
        find_roots(sketches.drop("buckets"), forest, "node", "root", spread_by="doc"),
        "rooted",
    )
    components = (
        with_roots.filter("n_shingles > 0")
        .groupBy("root")
        .agg(canonical_doc, count("*").alias("n_rows"))
    )
    return lookup_join(
        with_roots,
        stage(components.filter("n_rows > 1"), "groups"),
        ["root"],
        spread_by="doc",
    ).selectExpr(
        *DOC_KEY,
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n_rows, 1) AS n_rows",
        "first IS NULL OR (first.doc = doc AND first.tag = tag) AS stays",
    )


def _permute(values: np.ndarray, factors: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place."""
    values *= factors[0]
    values ^= values >> 16
    values *= factors[1]
    return values


def _sketch_documents(
    batches: Iterable[pa.RecordBatch], minhash: CirculantMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = minhash.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        buckets = minhash.buckets(
            np.array(
                [minhash.signature(shingles) for shingles in sets if len(shingles)]
            )
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
                "n_shingles": sizes,
                "node": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "buckets": list_array(
                    lengths_to_offsets((sizes > 0) * minhash.bands), buckets.ravel()
                ),
            }
        )


def _shingle_set(text: Column, minhash: CirculantMinHash) -> Column:
    def fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        sets = [
            shingles.view(np.int64) for shingles in minhash.sets(encoded.dictionary)
        ]
        return pa.array(sets, pa.list_(pa.int64())).take(encoded.indices)

    return arrow_udf(fingerprints, "array<long>")(text)
