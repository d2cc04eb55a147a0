"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item contained in a long document has a very low Jaccard similarity to it. Following Zhu et al., "LSH
Ensemble", 2016, items and documents are therefore partitioned by size: documents by shingle count, and items by the
number of shared shingles required for a match. This determines the signature length for each pair of partitions.
Signatures are one-permutation MinHashes (Li, Owen and Zhang, 2012), whose cost does not grow with their length.
Document-item pairs that match on a signature coordinate are verified by exact comparison.

A document that contains an item has most of its shingles. Shingles shared between items, such as those from a
template, can therefore be omitted from an item's signature, provided at least one matching shingle must remain.

The corpus is sketched once, regardless of benchmark size. Only coordinates that pass a bounded-size Bloom filter are
joined to the item hashes, and only candidate texts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from runcast.llm.arrays import split_text_batches
from runcast.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    staged,
    text_or_empty,
    left_join_on_doc_key,
    with_texts,
)
from runcast.llm.shingles import PUNCTUATION_TRANSLATION, hash_words, shingle_sets
from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage

# Sizes within a partition differ by less than a factor of 2**_PARTITION_BITS.
_PARTITION_BITS = 1
_MAX_SCREEN_WORDS = 1 << 22
_ITEMS_PER_ROW = 1024
_DISTINCTIVE_VALUES_SQL = """slice(sort_array(collect_list(struct(n_items, value))).value, 1,
    int(greatest(count_if(n_items = 1), size - needed + 1)))"""


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document must have at least ``threshold`` of an item's ``shingle_words``-word shingles.

    A shorter item is treated as a single shingle, and items with fewer than ``min_words`` words are ignored. Text is
    split on ASCII whitespace and punctuation, and A-Z is lower-cased. ``miss_rate`` is an approximate upper bound on
    the false negative rate for items exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-6
    min_words: int = 1

    def signature_bits(self, item_partition: int, doc_sizes: np.ndarray) -> np.ndarray:
        """Return log2 of the signature length for an item partition and each of the given document sizes.

        A pair is missed if every shared shingle is displaced from its coordinate by a smaller document hash. For each
        shingle, that probability is less than half the number of shingles per coordinate.
        """
        min_overlap = 1 << item_partition * _PARTITION_BITS
        doc_partitions = (np.frexp(np.maximum(doc_sizes, 1))[1] - 1) // _PARTITION_BITS
        extra_bits = math.ceil(-math.log2(self.miss_rate) / min_overlap - 1)
        return np.clip((doc_partitions + 1) * _PARTITION_BITS + extra_bits, 1, 64)


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Report whether each document contains any benchmark ``items`` (``item_id``, ``text``), and how many.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the highest ``containment`` and its ``item_id`` (the
    smallest on a tie). The last two are null for clean documents.

    Items and documents without words never match. Items with identical text are counted once, under their
    smallest id. Duplicate documents each get the same result.
    """
    report = with_doc_key(docs).join(
        contaminated_documents(docs, items, rule).hint("merge"), list(DOC_KEY), "left"
    )
    return report.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "containment",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` flags, preserving all columns."""
    joined = left_join_on_doc_key(
        with_doc_key(docs), contaminated_documents(docs, items, rule)
    )
    return joined.filter("n_items IS NULL").select("row.*")


@staged
def contaminated_documents(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return `DOC_KEY`, ``n_items``, ``containment`` and ``item_id`` for documents that contain an item."""
    texts = with_doc_key(docs).select(*DOC_KEY, "text")
    sets = item_sets(items, rule)
    pairs = candidate_pairs(texts, sets, rule)
    counts = stage(pairs.groupBy(*DOC_KEY).count(), "candidate-counts")
    salted = lookup_join(pairs, counts, DOC_KEY, spread_by="item")
    salted = salted.withColumn(
        "slice", expr(f"pmod(xxhash64(item), count div {_ITEMS_PER_ROW} + 1)")
    )
    grouped = lookup_join(
        salted, sets, ["item"], spread_by="tag", count_keys_in=pairs
    ).groupBy(*DOC_KEY, "slice")
    requests = stage(
        grouped.agg(collect_list(struct("item_id", "width", "set")).alias("items")),
        "requests",
    )

    candidates = with_texts(requests, texts).dropDuplicates([*DOC_KEY, "slice"])
    scores = candidates.mapInArrow(
        _compute_containment, "doc long, tag long, item_id long, containment double"
    )
    best_id = F.min(struct(-col("containment"), "item_id"))["item_id"]
    return (
        scores.filter(col("containment") >= rule.threshold)
        .groupBy(*DOC_KEY)
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            best_id.alias("item_id"),
        )
    )


@staged
def item_sets(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Shingle each distinct text with enough words. Return ``item_id``, ``width``, ``set`` and a unique ``item`` key."""
    distinct = items.groupBy(text_or_empty().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    sets = distinct.mapInArrow(
        partial(_shingle_items, rule=rule), "item_id long, width int, set array<long>"
    )
    return sets.withColumn("item", monotonically_increasing_id())


@staged
def candidate_pairs(
    texts: DataFrame, sets: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return `DOC_KEY` and ``item`` for document-item pairs that match on a signature coordinate."""
    item_hashes = _item_values(sets, rule)
    partitions = dict(
        item_hashes.groupBy("width").agg(collect_set("partition")).collect()
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_hashes)
    )
    sketch = partial(
        _sketch_documents, partitions=partitions, screen=bloom_filter, rule=rule
    )
    coordinates = stage(
        texts.mapInArrow(sketch, "doc long, tag long, partition int, value long"),
        "coordinates",
    )
    bloom_filter.destroy()
    matches = lookup_join(
        coordinates,
        item_hashes.drop("width"),
        ["partition", "value"],
        how="inner",
        spread_by="tag",
    )
    return matches.select(*DOC_KEY, "item").distinct()


@staged
def _item_values(sets: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Select the hashes used to index each item, along with its ``width`` and ``partition``."""
    min_overlap_sql = (
        f"greatest(ceil(size(set) * {rule.threshold}D - 1e-9), 1) AS needed"
    )
    hashes = sets.selectExpr(
        "item", "width", "size(set) AS size", min_overlap_sql, "explode(set) AS value"
    )
    counts = stage(
        hashes.groupBy("value").agg(count("*").alias("n_items")).filter("n_items > 1"),
        "shared",
    )
    by_item = (
        lookup_join(hashes, counts, ["value"], spread_by="item")
        .fillna(1)
        .groupBy("item", "width", "size", "needed")
    )
    partition_sql = f"int((length(bin(needed - size + size(kept))) - 1) div {_PARTITION_BITS}) AS partition"
    selected = by_item.agg(expr(_DISTINCTIVE_VALUES_SQL).alias("kept"))
    return selected.selectExpr("item", "width", partition_sql, "explode(kept) AS value")


def _build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets three bits in one word per hash. False positives rise as it saturates."""
    size = min(1 << (4 * hashes.count()).bit_length(), _MAX_SCREEN_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(value, {shift}) & 63))" for shift in (0, 6, 12)
    )
    masks = (
        hashes.groupBy(expr(f"shiftright(value, 18) & {size - 1}"))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return words


def _probe_bloom_filter(screen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = screen[(hashes >> 18) & (len(screen) - 1)]
    return np.flatnonzero(
        words >> (hashes & 63)
        & words >> (hashes >> 6 & 63)
        & words >> (hashes >> 12 & 63)
        & 1
    )


def _shingle_items(
    batches: Iterable[pa.RecordBatch], rule: ContainmentRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = hash_words(batch["text"], PUNCTUATION_TRANSLATION)
        n_words = np.diff(words.offsets)
        widths = np.minimum(n_words, rule.shingle_words) * (n_words >= rule.min_words)
        for width in set(widths.tolist()) - {0}:
            sets = pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets(words, width)],
                pa.list_(pa.int64()),
            )
            shingled = pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "width": widths.astype(np.int32),
                    "set": sets,
                }
            )
            yield shingled.filter(widths == width)


def _sketch_documents(
    batches: Iterable[pa.RecordBatch],
    partitions: Mapping[int, Sequence[int]],
    screen: Broadcast,
    rule: ContainmentRule,
) -> Iterator[pa.RecordBatch]:
    """For each item partition, yield the document signature values that pass the Bloom filter ``screen``.

    A hash's leading bits determine its coordinate, and the signature holds the minimum hash per coordinate.
    """
    for batch in split_text_batches(batches):
        words = hash_words(batch["text"], PUNCTUATION_TRANSLATION)
        for width, item_partitions in partitions.items():
            sets = shingle_sets(words, width)
            sizes, hashes = np.array(
                [len(shingles) for shingles in sets]
            ), np.concatenate(sets)
            hits = _probe_bloom_filter(screen.value, hashes.view(np.int64))
            row, prev_row = (
                np.searchsorted(sizes.cumsum(), indices, "right")
                for indices in (hits, hits - 1)
            )
            for partition in item_partitions:
                shift = (64 - rule.signature_bits(partition, sizes[row])).astype(
                    np.uint64
                )
                is_min = (
                    (hits == 0)
                    | (row != prev_row)
                    | (hashes[hits] >> shift != hashes[hits - 1] >> shift)
                )
                columns = {
                    "partition": np.full(len(hits), partition, np.int32),
                    "value": hashes[hits].view(np.int64),
                }
                yield pa.record_batch(
                    {name: batch[name].take(row) for name in DOC_KEY} | columns
                ).filter(is_min)


def _compute_containment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        get_doc_sets = cache(
            partial(shingle_sets, hash_words(batch["text"], PUNCTUATION_TRANSLATION))
        )
        rows = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())
        item_ids, widths, sets = batch["items"].flatten().flatten()
        scores = []
        for row, width, shingles in zip(rows.tolist(), widths.to_pylist(), sets):
            doc_set = get_doc_sets(width)[row]
            item_set = shingles.values.to_numpy().view(np.uint64)
            scores.append(
                np.mean(
                    np.searchsorted(doc_set, item_set, "right")
                    - np.searchsorted(doc_set, item_set)
                )
            )
        columns = {"item_id": item_ids, "containment": scores}
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY} | columns
        )
