"""Leaf-wise (best-first) tree growth, which always takes the highest-gain split, in few passes over the data.

A naive implementation needs one pass per split. Three optimizations avoid most passes without changing the tree:

- Batching: each pass computes statistics for all nodes that may still be needed, not just the next one.
- Speculation: it also covers descendants predicted from earlier trees. If a speculative split is right, the next
  level is already computed. If it is wrong, the speculative nodes' statistics still sum to their parent's.
- Histogram subtraction: the larger sibling's statistics are the parent's minus the smaller sibling's.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from runcast.trees.ensemble import Tree
from runcast.trees.splits import CandidateSplits
from runcast.trees.training import Residuals

MAX_SUM_BYTES = 8 << 20


@dataclass(eq=False)
class _Region:
    """A candidate tree node, covering the rows selected by a path of splits.

    ``outline`` is the path signature: what the splits test, ignoring thresholds and order. ``totals`` holds the
    residual count, sum and sum of squares, and ``sums`` holds the same for the rows passing each test. ``split`` is
    speculative until ``gain`` is set, after which both describe the best split.
    """

    outline: tuple = ()
    totals: np.ndarray | None = None
    sums: np.ndarray | None = None
    gain: float | None = None
    split: int = 0
    parts: tuple[_Region, ...] = ()


class TreeGrower:
    """Grows trees sequentially, fitting each to the current residuals. A limit of None means unlimited."""

    def __init__(
        self,
        residuals: Residuals,
        splits: CandidateSplits,
        max_depth: int | None,
        max_leaves: int | None,
    ) -> None:
        self._residuals, self._splits = residuals, splits
        self._max_depth, self._max_leaves = (
            math.inf if limit is None else limit for limit in (max_depth, max_leaves)
        )
        self._regions_per_pass = max(2, MAX_SUM_BYTES // (3 * 8 * len(splits.tests)))
        self._earlier_splits: dict[tuple, int] = {}

    def grow(self) -> Tree:
        """Grow and return the next tree."""
        root = _Region()
        while True:
            nodes, parents, pending = self._best_first(root)
            if not pending:
                break
            self._measure(root, pending[: self._regions_per_pass])
        internal_ids = set(parents)
        splits = [
            node.split if node_id in internal_ids else 0
            for node_id, node in enumerate(nodes)
        ]
        self._earlier_splits |= {
            node.outline: split for node, split in zip(nodes, splits) if split
        }
        return self._splits.tree(parents, splits, [node.totals for node in nodes])

    def _best_first(
        self, root: _Region
    ) -> tuple[list[_Region], list[int | None], list[_Region]]:
        """Return the tree's nodes, their parents, and the nodes pending evaluation (assumed to have no gain)."""
        nodes = [root]
        parents = [None]
        pending = []
        heap = []
        new_ids = [0]
        while len(nodes) < 2 * self._max_leaves - 1:
            for node_id in new_ids:
                if nodes[node_id].gain:
                    heapq.heappush(heap, (-nodes[node_id].gain, node_id))
                elif nodes[node_id].gain is None and self._may_split(nodes[node_id]):
                    pending.append(nodes[node_id])
            if not heap:
                break
            _, node_id = heapq.heappop(heap)
            new_ids = [len(nodes), len(nodes) + 1]
            nodes += nodes[node_id].parts
            parents += [node_id, node_id]
        return nodes, parents, [root] if root.totals is None else pending

    def _may_split(self, node: _Region) -> bool:
        has_enough_rows = node.totals is None or self._splits.has_room(node.totals)
        return has_enough_rows and len(node.outline) < self._max_depth

    def _measure(self, root: _Region, pending: list[_Region]) -> None:
        """Find the best splits for the ``pending`` nodes and their correctly predicted descendants in one pass."""
        frontier = self._guess_below(pending)
        nodes, parents, derived = [root], [None], {}
        for node_id, node in enumerate(nodes):
            nodes += node.parts
            parents += [node_id] * len(node.parts)
            if node.gain and all(child in pending for child in node.parts):
                smaller, larger = sorted(node.parts, key=lambda child: child.totals[0])
                if not larger.parts:
                    derived[larger] = node, smaller

        router = self._splits.router(parents, [node.split for node in nodes])
        leaves = [
            node_id
            for node_id, node in enumerate(nodes)
            if node in frontier and node not in derived
        ]
        request = router, leaves, np.zeros(len(nodes))
        for node_id, stats in zip(
            leaves, self._residuals.tally([request], self._splits.tests)
        ):
            nodes[node_id].sums = stats
        for node in reversed(nodes):
            if node.parts and node.gain is None:
                node.sums = node.parts[0].sums + node.parts[1].sums
        for node, (parent, sibling) in derived.items():
            node.sums, parent.sums = parent.sums - sibling.sums, None
        for node in pending:
            self._settle(node)

    def _guess_below(self, pending: list[_Region]) -> set[_Region]:
        """Speculatively reuse earlier trees' splits for matching path signatures, and return the resulting leaves."""
        nodes = list(pending)
        for node in nodes:
            if len(nodes) + len(pending) >= 2 * self._regions_per_pass:
                break
            if len(node.outline) + 1 < self._max_depth:
                self._divide(node, self._earlier_splits.get(node.outline, 0))
                nodes += node.parts
        return {node for node in nodes if not node.parts}

    def _settle(self, node: _Region) -> None:
        """Select a node's best split from its statistics. If it matches the speculative split, recurse into children."""
        node.totals = node.sums[:, 0].copy()
        gains = self._splits.gains(node.sums) * self._may_split(node)
        best_split = int(gains.argmax())
        node.gain = float(gains[best_split])
        if best_split != node.split:
            self._divide(node, best_split)
        for child, totals in zip(
            node.parts,
            (node.totals - node.sums[:, best_split], node.sums[:, best_split]),
        ):
            child.totals = totals.copy()
            if child.sums is not None:
                self._settle(child)

    def _divide(self, node: _Region, split: int) -> None:
        column, mask, _ = self._splits.tests[split].tolist()
        signatures = (
            tuple(sorted([*node.outline, (column, mask, passes)]))
            for passes in (False, True)
        )
        node.split, node.parts = split, tuple(map(_Region, signatures)) if split else ()
