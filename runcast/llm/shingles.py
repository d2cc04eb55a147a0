"""Compute 64-bit hashes of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runcast.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_aranges,
    sliding_uint64,
    flatten_text_bytes,
    mix64,
    sorted_unique,
)

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class HashedWords(NamedTuple):
    """The words in a batch of texts, in order: their hashes, their byte lengths and the per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> HashedWords:
    """Split non-null texts into words and hash each word without truncation."""
    data, offsets = flatten_text_bytes(texts)
    delimited = np.insert(data, offsets, _SPACE)
    normalised = np.frombuffer(
        delimited.tobytes().translate(translation_table), np.uint8
    )
    bounds = np.flatnonzero(np.diff(normalised != _SPACE)) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]

    blocks = sliding_uint64(normalised)
    hashes = mix64(
        blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_aranges(n_extra_blocks) + 8
    extra_blocks = (
        blocks[starts[word_indices] + block_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(extra_blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return HashedWords(
        hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def shingle_sets(words: HashedWords, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
    n_windows = max(len(padded) - width + 1, 0)
    shingles = padded[:n_windows]
    for shift in range(1, width):
        shingles = shingles * GOLDEN_RATIO_64 + padded[shift : shift + n_windows]
    shingles = mix64(shingles)
    bounds = (words.offsets + width * np.arange(len(words.offsets))).tolist()
    return [
        sorted_unique(
            shingles[start : start + _count_shingles(stop - start - width, width)]
        )
        for start, stop in pairwise(bounds)
    ]


def _count_shingles(n_words: int, width: int) -> int:
    return max(n_words - width + 1, min(n_words, 1))
