"""Passage-level deduplication using content-defined chunking.

Texts are split where a rolling gear hash matches a mask (Xia et al., "FastCDC", 2016). Each boundary depends
only on the bytes just before it, so an insertion affects only the surrounding chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, rank, when, xxhash64

from runcast.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_text_bytes,
    mix64,
    run_start_mask,
    sorted_unique,
    subdivide_bounds,
    split_text_batches,
)
from runcast.llm.corpus import DOC_KEY, with_doc_key, staged
from runcast.llm.spans import remove_ranges, collect_ranges_by_document

# The hash width is also the rolling window size: a byte no longer affects the hash after this many shifts.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
_DIGEST_COLUMNS = ("high", "low")
_CHUNK_POSITION_KEY = (*DOC_KEY, "start")
# Tasks flag duplicates locally across this many text slices, so a common chunk is shuffled by digest once per group.
_SLICES_PER_LOCAL_DEDUP = 16


@dataclass(frozen=True)
class GearChunker:
    """A content-defined chunker. The defaults produce chunks of about 44 bytes, so a 50-word passage spans several.

    On average, one position in ``2 ** mask_bits`` matches the mask. A match becomes a boundary unless another match
    is less than ``min_gap`` bytes before it; unlike a minimum chunk size, this does not depend on earlier boundaries.
    Spans without a boundary are split every ``max_size`` bytes. Boundaries never fall inside a UTF-8 character.
    """

    mask_bits: int = 4
    min_gap: int = 16
    max_size: int = 256

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries in the concatenated text bytes ``data``, including the text ``offsets``."""
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        is_char_start[offsets] = True
        matches_mask = gear_hashes(data) >> (_HASH_BITS - self.mask_bits) == 0
        hits = np.flatnonzero(matches_mask & is_char_start[1:]) + 1
        hits = hits[
            hits - offsets[np.searchsorted(offsets, hits, "right") - 1]
            >= max(_HASH_BITS, self.min_gap)
        ]
        spaced_hits = hits[np.diff(hits, prepend=0) >= self.min_gap]
        boundaries = subdivide_bounds(
            sorted_unique(np.concatenate([offsets, spaced_hits])), self.max_size
        )
        for _ in range(3):
            boundaries -= ~is_char_start[boundaries]
        return sorted_unique(boundaries)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = 2 * hash + gear[byte]`` at each byte by repeatedly doubling the window."""
    hashes = _GEAR_TABLE[data]
    window = 1
    while window < _HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def remove_duplicate_chunks(
    docs: DataFrame, chunker: GearChunker = GearChunker(), min_span: int = 64
) -> DataFrame:
    """Deduplicate chunks across the corpus, keeping the first occurrence by ``doc_id`` and position.

    Chunks are compared by 128-bit digest. Duplicates are removed only where they cover at least ``min_span``
    contiguous bytes, which preserves common phrases. The result has ``doc_id``, ``n_bytes``, ``n_removed``, the
    removed byte ``spans`` and the remaining ``text``.

    Null or empty text has no chunks. Rows with the same id and text are treated as one document and each gets
    the same result. Different texts that share an id are ordered by their hashes.
    """
    deduplicated = remove_ranges(docs, _later_copies(docs, chunker), min_span)
    return deduplicated.withColumn("text", col("kept").cast("string")).drop("kept")


@staged
def _later_copies(docs: DataFrame, chunker: GearChunker) -> DataFrame:
    schema = "high long, low long, doc long, tag long, start long, stop long, settled boolean"
    chunks = (
        with_doc_key(docs)
        .select(*DOC_KEY, "text")
        .mapInArrow(partial(_chunk_partition, chunker=chunker), schema)
    )
    # Locally flagged duplicates need no global comparison, so salt their key by position to avoid skew.
    salted = chunks.withColumn(
        "high",
        when(col("settled"), xxhash64(*_CHUNK_POSITION_KEY)).otherwise(col("high")),
    )
    ranked = salted.withColumn(
        "rank",
        rank().over(Window.partitionBy(*_DIGEST_COLUMNS).orderBy(*_CHUNK_POSITION_KEY)),
    )
    return collect_ranges_by_document(ranked.filter("settled OR rank > 1"))


def _chunk_partition(
    batches: Iterable[pa.RecordBatch], chunker: GearChunker
) -> Iterator[pa.RecordBatch]:
    slices = (_chunk_batch(batch, chunker) for batch in split_text_batches(batches))
    while group := list(islice(slices, _SLICES_PER_LOCAL_DEDUP)):
        chunks = {
            name: np.concatenate([part[name] for part in group]) for name in group[0]
        }
        yield from _settle(chunks).to_batches(1 << 16)


def _chunk_batch(batch: pa.RecordBatch, chunker: GearChunker) -> dict[str, np.ndarray]:
    data, offsets = flatten_text_bytes(batch["text"])
    boundaries = chunker.cuts(data, offsets)
    content = data.tobytes()
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(content[start:stop])
            for start, stop in pairwise(boundaries.tolist())
        ]
    )
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return {
        **dict(zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
        **{name: batch[name].to_numpy()[row_indices] for name in DOC_KEY},
        "start": boundaries[:-1] - offsets[row_indices],
        "stop": boundaries[1:] - offsets[row_indices],
    }


def _settle(chunks: dict[str, np.ndarray]) -> pa.Table:
    """Deduplicate chunks by position, and flag those whose digest occurs earlier in the input as ``settled``."""
    order = np.lexsort([chunks[name] for name in reversed(_CHUNK_POSITION_KEY)])
    order = order[
        np.any(
            [run_start_mask(chunks[name][order]) for name in _CHUNK_POSITION_KEY],
            axis=0,
        )
    ]
    chunks = {name: values[order] for name, values in chunks.items()}
    _, first_indices, group_ids = np.unique(
        chunks["high"], return_index=True, return_inverse=True
    )
    first_occurrence = first_indices[group_ids]
    is_duplicate = (first_occurrence < np.arange(len(group_ids))) & (
        chunks["low"][first_occurrence] == chunks["low"]
    )
    return pa.table({**chunks, "settled": is_duplicate})
