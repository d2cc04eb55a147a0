"""Candidate splits for tree training, and their gains."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

import numpy as np

from runcast.trees.binning import Binning
from runcast.trees.blocks import ALL_PASS, HistogramRequest, best_splits, split_gains
from runcast.trees.ensemble import Node, Tree


class CandidateSplits:
    """Split conditions for the given ``features``, indexed from 1. Index 0 means no split; its test passes all rows.

    A node's *stats* are the residual count, sum and sum of squares for the rows passing each test. The stats for
    test 0 are therefore the node's *totals*.
    """

    def __init__(
        self, binning: Binning, features: Collection[str], min_leaf_rows: int
    ) -> None:
        candidates = {
            condition: test
            for condition, test in binning.tests.items()
            if condition.feature in features
        }
        self._binning = binning
        self._min_leaf_rows = max(min_leaf_rows, 1)
        self._conditions = [None, *candidates]
        self.tests = np.array([ALL_PASS, *candidates.values()])

    def has_room(self, totals: np.ndarray) -> bool:
        """Return whether a node has enough rows to split into two leaves."""
        return totals[0] >= 2 * self._min_leaf_rows

    def gains(self, stats: np.ndarray) -> np.ndarray:
        """Compute `split_gains` from a node's statistics."""
        return split_gains(stats, self._min_leaf_rows)

    def chooser(
        self, requests: Sequence[HistogramRequest], symmetric: bool
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Bind `best_splits` to these histogram requests. The callable is small enough to serialize with each pass."""
        n_leaves = [len(leaves) for _, leaves, _ in requests]
        return partial(
            best_splits,
            n_leaves=n_leaves,
            min_leaf_rows=self._min_leaf_rows,
            symmetric=symmetric,
        )

    def router(
        self, parents: Sequence[int | None], splits: Sequence[int]
    ) -> np.ndarray:
        """Build a router from each node's parent and split."""
        return self._binning.router(
            parents, [self._conditions[split] for split in splits]
        )

    def tree(
        self,
        parents: Sequence[int | None],
        splits: Sequence[int],
        totals: Sequence[np.ndarray],
    ) -> Tree:
        """Build a tree from each node's parent, split and totals."""
        return tuple(
            Node(
                parent,
                self._conditions[split],
                int(count),
                total / count,
                max(sum_sq - total * total / count, 0.0),
            )
            for parent, split, (count, total, sum_sq) in zip(
                parents, splits, np.array(totals).tolist()
            )
        )
