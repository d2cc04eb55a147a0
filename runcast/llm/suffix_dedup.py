"""Exact substring deduplication using a suffix array built one bucket at a time.

The full array is never materialised. Suffixes are bucketed by *minimizer*, the smallest n-gram hash in their prefix,
so duplicate suffixes (those with equal prefixes) share a bucket. Consecutive suffixes usually do too, and are
shuffled as one text *segment* instead of one row each. Text is fetched only for buckets that may contain duplicates,
which are sorted in bounded blocks by `runcast.llm.suffix_sort`. Oversized buckets are split recursively using longer
n-grams; in the last pass the n-gram covers the whole substring, so the copies in a bucket deduplicate to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull, struct, xxhash64

from runcast.llm import arrays
from runcast.llm.corpus import DOC_KEY, with_doc_key, staged, with_texts
from runcast.llm.spans import remove_ranges, collect_ranges_by_document
from runcast.llm.suffix_sort import PERIOD, SuffixSorter
from runcast.operators.lookup import lookup_join
from runcast.operators.sieve import BloomFilter
from runcast.sources.scratch import stage

_MAX_SEGMENT_SUFFIXES = 1024
_SUFFIX_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class _BucketingPass:
    """Settings for a bucketing pass, including the text key columns and n-gram lengths for this and later passes."""

    keys: Sequence[str]
    grams: Sequence[int]
    length: int
    bucket_segments: int
    block_bytes: int


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    bucket_segments: int = 1024,
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences
    are removed, including the first. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    remaining bytes as ``kept``, which is binary because a span may end inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Repeated rows count as duplicates regardless of their ids.
    ``bucket_segments`` and ``block_bytes`` limit how much a task sorts at once and do not affect the result.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    ngram_sizes = (length // 3, length - length // 12, length)
    return remove_ranges(
        docs,
        _repeated_ranges(
            docs,
            _BucketingPass(DOC_KEY, ngram_sizes, length, bucket_segments, block_bytes),
        ),
    )


@staged
def _repeated_ranges(docs: DataFrame, plan: _BucketingPass) -> DataFrame:
    duplicates = _find_duplicate_suffixes(
        with_doc_key(docs).selectExpr(*DOC_KEY, "1L AS copies", "binary(text) AS text"),
        plan,
    )
    return collect_ranges_by_document(
        duplicates.withColumn("stop", col("start") + col("count") + (plan.length - 1))
    )


def _find_duplicate_suffixes(texts: DataFrame, plan: _BucketingPass) -> DataFrame:
    """Return the text key, ``start`` offset and ``count`` of each run of consecutive duplicate suffixes.

    The ``copies`` column of ``texts`` gives the number of occurrences each row represents.
    """
    places = _places_in_shared_buckets(texts, plan)
    segments = _distinct_segments(places, texts, plan)

    by_bucket = (
        segments.filter("NOT crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    duplicates = by_bucket.mapInArrow(
        partial(_sort_buckets, plan=plan), "digest binary, start long, count long"
    )
    oversized = segments.filter("crowded").selectExpr(
        "digest AS parent", "copies", "text"
    )
    if not oversized.isEmpty():
        next_pass_duplicates = _find_duplicate_suffixes(
            oversized, replace(plan, keys=["parent"], grams=plan.grams[1:])
        )
        duplicates = duplicates.unionByName(
            next_pass_duplicates.withColumnRenamed("parent", "digest")
        )

    locations = places.select(
        *plan.keys, "digest", "offset", xxhash64(*plan.keys, "offset").alias("place")
    )
    matches = lookup_join(
        locations, stage(duplicates, "ties"), ["digest"], how="inner", spread_by="place"
    )
    return matches.select(
        *plan.keys, (col("offset") + col("start")).alias("start"), "count"
    )


@staged
def _places_in_shared_buckets(texts: DataFrame, plan: _BucketingPass) -> DataFrame:
    """Return the locations of segments whose bucket may contain duplicate suffixes."""
    segment_ddl = "bucket long, digest binary, offset long, size long, periodic boolean"
    segments = texts.mapInArrow(
        partial(_segment_batches, plan=plan),
        f"{texts.drop('text').schema.toDDL()}, {segment_ddl}",
    )
    segments = stage(segments, "segments")
    bucket_weights = segments.groupBy("bucket").agg(
        expr("sum(copies + int(periodic))").alias("weight")
    )
    shared_buckets = stage(
        bucket_weights.filter("weight > 1").select("bucket"), "shared"
    )
    candidates = (
        BloomFilter(shared_buckets, ["bucket"])
        .passed(segments)
        .withColumn("place", xxhash64(*plan.keys, "offset"))
    )
    locations = lookup_join(
        candidates, shared_buckets, ["bucket"], how="semi", spread_by="place"
    )
    return locations.drop("place", "periodic")


@staged
def _distinct_segments(
    places: DataFrame, texts: DataFrame, plan: _BucketingPass
) -> DataFrame:
    """Return each distinct segment with its ``text``, total ``copies`` and oversized-bucket flag ``crowded``."""
    distinct = places.groupBy("bucket", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*plan.keys, "offset", "size")).alias("first"),
    )
    distinct = stage(
        distinct.select("bucket", "digest", "copies", "first.*"), "distinct"
    )
    oversized = (
        distinct.groupBy("bucket")
        .count()
        .filter(f"count > {plan.bucket_segments} AND {len(plan.grams) > 1}")
    )
    flagged = lookup_join(
        distinct, stage(oversized, "crowds"), ["bucket"], spread_by="digest"
    )
    request = struct(
        "bucket",
        "digest",
        isnotnull("count").alias("crowded"),
        "copies",
        "offset",
        "size",
    )
    requests = stage(
        flagged.groupBy(*plan.keys).agg(collect_list(request).alias("requests")),
        "requests",
    )
    requests_with_text = with_texts(requests, texts, plan.keys).dropDuplicates(
        list(plan.keys)
    )
    # Bind the text to a lambda variable to avoid copying a long text once per segment.
    extract_expr = """inline(transform(array(text), whole -> transform(requests, r -> struct(
        r.bucket AS bucket, r.digest AS digest, r.crowded AS crowded, r.copies AS copies,
        substring(whole, int(r.offset) + 1, int(r.size)) AS text)))[0])"""
    return requests_with_text.selectExpr(extract_expr)


def _segment_batches(
    batches: Iterable[pa.RecordBatch], plan: _BucketingPass
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        segments, digests = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            for chunk_start in range(
                0, len(text) - plan.length + 1, _SUFFIX_HASH_BATCH_SIZE
            ):
                chunk = text[
                    chunk_start : chunk_start
                    + _SUFFIX_HASH_BATCH_SIZE
                    + plan.length
                    - 1
                ]
                buckets, starts, stops, periodic = _split_into_segments(
                    chunk, plan.grams[0], plan.length
                )
                digests += [
                    xxhash.xxh3_128_digest(chunk[a:b])
                    for a, b in zip(starts.tolist(), stops.tolist())
                ]
                segments.append(
                    (
                        np.full(len(starts), row),
                        buckets,
                        chunk_start + starts,
                        stops - starts,
                        periodic,
                    )
                )
        if segments:
            rows, buckets, offsets, sizes, periodic = map(
                np.concatenate, zip(*segments)
            )
            source_cols = {
                name: batch[name].take(rows) for name in (*plan.keys, "copies")
            }
            yield pa.record_batch(
                {
                    **source_cols,
                    "bucket": buckets,
                    "digest": digests,
                    "offset": offsets,
                    "size": sizes,
                    "periodic": periodic,
                }
            )


def _split_into_segments(
    text: bytes, ngram_size: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's bucket, start and stop offsets, and whether it may contain internal duplicates.

    Internal duplicates require the minimizer to occur twice, which is the case when the segment continues after
    one occurrence has left the sliding window.
    """
    hashes = arrays.mix64(
        arrays.sliding_uint64(np.frombuffer(text, np.uint8))[:-7].copy()
    )
    for step in _doubling_steps(8, ngram_size):
        hashes = (
            hashes[:-step] * (arrays.GOLDEN_RATIO_64 + np.uint64(2 * step))
            + hashes[step:]
        )
    minimizers = hashes
    for step in _doubling_steps(1, length - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(minimizers)), len(minimizers)
    )
    if (bounds[1:] - bounds[:-1]).max() > _MAX_SEGMENT_SUFFIXES:
        bounds = arrays.subdivide_bounds(bounds, _MAX_SEGMENT_SUFFIXES)
    starts, stops = bounds[:-1], bounds[1:]
    exits_window = hashes[: len(minimizers)] == minimizers
    exits_window[stops - 1] = False
    return (
        minimizers[starts].view(np.int64),
        starts,
        stops + (length - 1),
        np.logical_or.reduceat(exits_window, starts),
    )


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a window from ``width`` to ``target`` by merging it with a shifted copy each step."""
    while width < target:
        yield (step := min(width, target - width))
        width += step


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], plan: _BucketingPass
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, plan.block_bytes):
        data, offsets = arrays.flatten_text_bytes(block["text"])
        n_suffixes = np.diff(offsets) - plan.length + 1
        segment_idx = np.repeat(np.arange(len(block)), n_suffixes)
        starts = arrays.concat_aranges(n_suffixes)
        buckets = np.cumsum(arrays.run_start_mask(block["bucket"].to_numpy()))
        ranks = SuffixSorter(data, plan.length).ranks(
            offsets[segment_idx] + starts, buckets[segment_idx]
        )
        is_duplicate = (
            np.bincount(ranks, block["copies"].to_numpy()[segment_idx])[ranks] > 1
        )

        runs = np.flatnonzero(arrays.run_start_mask(is_duplicate) | (starts == 0))
        duplicate_runs = runs[is_duplicate[runs]]
        counts = np.diff(runs, append=len(is_duplicate))[is_duplicate[runs]]
        digests = block["digest"].take(segment_idx[duplicate_runs])
        yield pa.record_batch(
            {"digest": digests, "start": starts[duplicate_runs], "count": counts}
        )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket is split across blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(rows["bucket"].to_numpy())), len(rows)
        )
        sizes = np.diff(arrays.flatten_text_bytes(rows["text"])[1][bounds])
        blocks = [
            rows[bounds[part.start] : bounds[part.stop]]
            for part in arrays.bounded_ranges(sizes, block_bytes)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending
