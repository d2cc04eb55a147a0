"""Pipelined growth of depth-limited boosted trees, which share passes with each tree one level behind the previous.

A tree of depth d needs d passes, but a new tree starts on every pass, so k trees need k + d - 1 rather than k * d.
The trade-off is that a tree's upper splits are chosen before the preceding few trees have their deepest levels. With
a small learning rate this barely affects the residuals. All earlier trees are complete by a tree's final pass, so the
statistics and values of all its nodes are exact.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np

from runcast.trees.blocks import HistogramRequest, quantize
from runcast.trees.ensemble import Tree
from runcast.trees.splits import CandidateSplits
from runcast.trees.training import Residuals


def grow_trees_pipelined(
    residuals: Residuals,
    splits: CandidateSplits,
    max_depth: int,
    weights: Sequence[float],
    symmetric: bool = False,
) -> Iterator[Tree]:
    """Yield one tree per weight. The caller must update ``residuals`` with each tree before requesting the next.

    In a ``symmetric`` tree, nodes at the same level share a split.
    """
    active_trees: deque[_PartialTree] = deque()
    for step in range(len(weights) + max_depth - 1):
        active_trees.extend(
            _PartialTree(splits, weight) for weight in weights[step : step + 1]
        )
        requests = [
            partial_tree.probe(residuals.training.step) for partial_tree in active_trees
        ]
        split_results = iter(
            residuals.tally(requests, splits.tests, splits.chooser(requests, symmetric))
        )
        for partial_tree in active_trees:
            partial_tree.deepen(split_results)
        if step + 1 >= max_depth:
            yield active_trees.popleft().tree()


class _PartialTree:
    def __init__(self, splits: CandidateSplits, weight: float) -> None:
        self._splits, self._weight = splits, weight
        self._parents: list[int | None] = [None]
        self._chosen, self._totals = [0], [np.zeros(3)]

    def probe(self, step: float) -> HistogramRequest:
        counts, residual_sums, _ = np.transpose(self._totals)
        values = quantize(self._weight * residual_sums / np.maximum(counts, 1), step)
        return self._splits.router(self._parents, self._chosen), self._leaves(), values

    def deepen(self, split_results: Iterator[np.ndarray]) -> None:
        """Split each leaf with positive gain, consuming one row of `runcast.trees.blocks.best_splits` per leaf."""
        for leaf, result in zip(self._leaves(), split_results):
            best_split = int(result[0])
            totals = result[1:4]
            right_totals = result[4:]
            self._totals[leaf] = totals
            if best_split:
                self._chosen[leaf] = best_split
                self._chosen += [0, 0]
                self._parents += [leaf, leaf]
                self._totals += [totals - right_totals, right_totals]

    def tree(self) -> Tree:
        """Build the final tree. Only leaf totals reflect the last pass, so internal totals are recomputed from them."""
        for right_child in range(len(self._parents) - 1, 0, -2):
            self._totals[self._parents[right_child]] = (
                self._totals[right_child - 1] + self._totals[right_child]
            )
        return self._splits.tree(self._parents, self._chosen, self._totals)

    def _leaves(self) -> list[int]:
        return [node_id for node_id, split in enumerate(self._chosen) if not split]
