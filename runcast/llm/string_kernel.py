"""Gap-weighted subsequence kernel for word similarity.

See Lodhi et al., "Text classification using string kernels", 2002. Two words are similar if they share subsequences,
which may contain gaps. This makes the kernel robust to inserted, repeated or deleted characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from runcast.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_aranges,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)

# The word index, subsequence hash and gap count are packed into 64 bits.
_WORD_BITS, _HASH_BITS, _GAP_BITS = 14, 46, 4
_WORD_BATCH_SIZE = 192


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts shared subsequences of ``length`` symbols with up to ``max_gaps`` gaps, weighted by ``decay`` per gap.

    Word boundary markers count as symbols. The count is normalised so that self-similarity is 1, then raised to
    the power ``degree`` to suppress weak matches.
    """

    length: int = 5
    max_gaps: int = 2
    decay: float = 1.0
    degree: int = 2

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalised feature vectors as arrays of word indices, subsequence hashes and weights."""
        if len(words) > 1 << _WORD_BITS or self.max_gaps >= 1 << _GAP_BITS:
            raise ValueError("too many words or gaps")
        sizes = np.array([len(word) + 2 for word in words], np.int64)
        symbols = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
        )
        symbols = mix64(symbols.astype(np.uint64))
        n_remaining = np.repeat(sizes, sizes) - concat_aranges(sizes)
        word_bits = np.repeat(np.arange(len(words), dtype=np.uint64), sizes) << (
            _HASH_BITS + _GAP_BITS
        )

        packed_chunks = []
        for gaps in range(self.max_gaps + 1):
            span = self.length + gaps
            starts = np.flatnonzero(n_remaining >= span)
            window = [symbols[starts + offset] for offset in range(span)]
            metadata_bits = word_bits[starts] | gaps
            for inner_offsets in combinations(range(1, span - 1), self.length - 2):
                hashes = window[0]
                for offset in (*inner_offsets, span - 1):
                    hashes = hashes * GOLDEN_RATIO_64 + window[offset]
                packed_chunks.append(
                    metadata_bits | hashes >> (64 - _HASH_BITS) << _GAP_BITS
                )

        packed = np.sort(np.concatenate(packed_chunks))
        run_starts = np.flatnonzero(run_start_mask(packed >> _GAP_BITS))
        gap_weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            packed.view(np.int64) & ((1 << _GAP_BITS) - 1)
        ]
        weights = np.add.reduceat(gap_weights, run_starts)
        keys = (packed[run_starts] >> _GAP_BITS).view(np.int64)
        word_idx = keys >> _HASH_BITS
        return (
            word_idx,
            keys & ((1 << _HASH_BITS) - 1),
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class LandmarkIndex:
    """Inverted index for evaluating the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]) -> None:
        self._kernel, self.size = kernel, len(landmarks)
        landmark_idx, hashes, weights = kernel.features(landmarks)
        order = np.argsort(hashes)
        self._landmark = landmark_idx[order]
        self._weights = weights[order]
        unique_hashes, self._first, self._count = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._subsequences = pd.Index(unique_hashes)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, self.size)), *self._blocks(words)], dtype=np.float32
        )

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` without materialising the full matrix."""
        return np.concatenate([[], *(block @ weights for block in self._blocks(words))])

    def _blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_idx, hashes, weights = self._kernel.features(batch)
            slots = self._subsequences.get_indexer(hashes)
            matched = np.flatnonzero(slots >= 0)
            posting_starts = self._first[slots[matched]]
            counts = self._count[slots[matched]]
            match_idx = np.repeat(np.arange(len(matched)), counts)
            offsets = lengths_to_offsets(counts)
            postings = (posting_starts - offsets[:-1])[match_idx] + np.arange(
                offsets[-1]
            )
            cells = (word_idx[matched] * self.size)[match_idx] + self._landmark[
                postings
            ]
            products = np.bincount(
                cells,
                weights[matched][match_idx] * self._weights[postings],
                len(batch) * self.size,
            )
            products **= self._kernel.degree
            yield products.reshape(len(batch), self.size)
