"""Suffix sorting for a block of text using a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only a sample of the suffixes is fully
ranked. For any two positions, some common offset below `PERIOD` maps both to sampled positions. Suffixes with the same
first `PERIOD` bytes can therefore be ordered by one sample rank lookup, regardless of their common prefix length.
"""

from __future__ import annotations

import numpy as np

from runcast.llm.arrays import sliding_uint64, run_start_mask

PERIOD = 16
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SAMPLED_AFTER = _SAMPLED[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_STEPS_TO_SAMPLE = np.argmax(_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :], axis=2)


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. ``depth`` must be at least ``2 * PERIOD``."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self._words = sliding_uint64(np.pad(data, (0, 2 * PERIOD))).copy().byteswap()
        sample_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
        self._sample_ranks = self._rank_sample(len(data), sample_depth)
        self._tail = [
            min(offset, depth - 8) for offset in range(sample_depth, depth, 8)
        ]

    def ranks(self, starts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each suffix's rank: the number of given suffixes that sort before it, by bucket and then by bytes.

        Ties get the same rank. Each suffix must have at least ``depth`` bytes, and ``buckets`` must be small
        non-negative integers.
        """
        prefix_ranks = _refine_ranks(buckets, self._rank_period(starts))
        group_sizes = np.bincount(prefix_ranks)
        ranks = (np.cumsum(group_sizes) - group_sizes)[prefix_ranks]
        # Run a three-way quicksort on all equal-prefix groups at once. The permutation randomises the pivots.
        unsorted = np.random.default_rng(0).permutation(
            np.flatnonzero(group_sizes[prefix_ranks] > 1)
        )
        pivots = np.empty_like(starts)
        while len(unsorted):
            groups = ranks[unsorted]
            positions = starts[unsorted]
            pivots[groups] = positions
            order = self._break_ties(positions, pivots[groups])
            ranks[unsorted] += (order >= 0) * np.bincount(
                groups[order < 0], minlength=len(ranks)
            )[groups]
            ranks[unsorted] += (order > 0) * np.bincount(
                groups[order == 0], minlength=len(ranks)
            )[groups]
            unsorted = unsorted[order != 0]
        return ranks

    def _break_ties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with the same first `PERIOD` bytes, returning -1, 0 or 1 for each pair."""
        steps = _STEPS_TO_SAMPLE[left % PERIOD, right % PERIOD]
        order = np.sign(
            self._sample_ranks[left + steps] - self._sample_ranks[right + steps]
        )
        for offset in self._tail:
            left_words = self._words[left + offset]
            right_words = self._words[right + offset]
            order = np.where(
                order,
                order,
                (left_words > right_words).astype(np.int8) - (left_words < right_words),
            )
        return order

    def _rank_sample(self, size: int, depth: int) -> np.ndarray:
        """Rank sampled suffixes on their first ``depth`` bytes by prefix doubling. Returns ranks by position."""
        positions = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        ranks = self._rank_period(positions)
        prefix_length = PERIOD
        while prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            shifted_ranks = ranks[step // PERIOD * len(DIFFERENCE_COVER) :]
            ranks = _refine_ranks(
                ranks, np.pad(shifted_ranks, (0, len(ranks) - len(shifted_ranks)))
            )
            prefix_length += step
        ranks_by_position = np.zeros(size + PERIOD, np.int32)
        ranks_by_position[positions] = ranks
        return ranks_by_position

    def _rank_period(self, positions: np.ndarray) -> np.ndarray:
        return _refine_ranks(
            _dense_ranks(self._words[positions]),
            _dense_ranks(self._words[positions + 8]),
        )


def _refine_ranks(ranks: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
    return _dense_ranks(ranks << 32 | tie_breakers)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks
