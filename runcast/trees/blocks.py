"""Per-partition operations on binned rows: route them through trees and aggregate their residuals.

Residuals and their squares are quantized so that every sum is exact. Sums are therefore bit-identical regardless of
partitioning, and a node's sums can be derived by subtracting its sibling's from its parent's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

# (bins, residuals, leaves): ``bins`` is a byte matrix of shape (columns, rows), and ``leaves`` caches each row's leaf
# ID for some of the trees, keyed by tree ID.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]
# (tree ID, routing table or None if the blocks cache its leaf IDs, per-node values to subtract from the residuals)
ResidualUpdate = tuple[int, np.ndarray | None, np.ndarray]
# (routing table of a growing tree, leaf IDs to aggregate, per-node values to subtract from later requests' residuals)
HistogramRequest = tuple[np.ndarray, list[int], np.ndarray]

# A split test is (column, mask, threshold): a row passes if its masked bin is at least the threshold.
ALL_PASS, NONE_PASS = (0, 0, 0), (0, 0, 1)
_MAX_UINT8_NODES = 256


def quantize(values: np.ndarray, step: float) -> np.ndarray:
    """Round each value to the nearest multiple of ``step``."""
    return np.rint(values / step) * step


def route_to_leaves(routing_table: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf ID for each row.

    The routing table has one entry per node: its split test, first child and depth. Rows that pass the test go to
    ``first_child + 1``. A leaf uses ``NONE_PASS`` and is its own first child.
    """
    return (
        _route_by_split(routing_table, bins)
        if len(routing_table) <= _MAX_UINT8_NODES
        else _route_by_level(routing_table, bins)
    )


def _route_by_split(routing_table: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Evaluate each split on an entire column. For small trees this is cheaper than a per-row node lookup."""
    row_nodes = np.zeros(bins.shape[1], np.uint8)
    for node_id, (column, mask, threshold, first_child, _) in enumerate(
        routing_table.tolist()
    ):
        if first_child != node_id:
            passes = (bins[column] & mask) >= threshold
            row_nodes += (row_nodes == node_id).view(np.uint8) * (
                passes.view(np.uint8) + (first_child - node_id)
            )
    return row_nodes.astype(np.intp)


def _route_by_level(routing_table: np.ndarray, bins: np.ndarray) -> np.ndarray:
    column, mask, threshold, first_child, depth = routing_table.T
    n_rows, flat_bins = bins.shape[1], bins.ravel()
    offsets = column * n_rows
    mask = mask.astype(np.uint8)
    threshold = threshold.astype(np.uint8)
    rows = np.arange(n_rows)
    row_nodes = np.zeros(n_rows, np.intp)
    for _ in range(depth.max()):
        row_nodes = first_child[row_nodes] + (
            (flat_bins[offsets[row_nodes] + rows] & mask[row_nodes])
            >= threshold[row_nodes]
        )
    return row_nodes


def corrected(
    block: Block, corrections: Sequence[ResidualUpdate], keep_leaves: bool = False
) -> Block:
    """Return a new block with residuals updated for added or reweighted trees."""
    bins = block[0]
    residuals = block[1].copy()
    leaf_cache = dict(block[2])
    for tree_id, routing_table, deltas in corrections:
        row_leaves = (
            leaf_cache[tree_id]
            if routing_table is None
            else route_to_leaves(routing_table, bins)
        )
        residuals -= deltas[row_leaves]
        if keep_leaves:
            leaf_cache[tree_id] = row_leaves.astype(np.min_scalar_type(len(deltas)))
    return bins, residuals, leaf_cache


def tally(
    corrections: Sequence[ResidualUpdate],
    probes: Sequence[HistogramRequest],
    tests: np.ndarray,
    square_step: float,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute the count, sum and sum of squares of passing rows' residuals for each requested leaf and split test.

    Yields a single array of shape (leaves, statistics, tests).
    """
    test_columns, mask, threshold = tests.T
    n_bins_by_column = {
        column: int(np.bitwise_or.reduce(mask[test_columns == column])) + 1
        for column in set(test_columns.tolist())
    }
    leaf_offsets = np.cumsum([0, *(len(leaves) for _, leaves, _ in probes)])
    histograms = {
        column: np.zeros((leaf_offsets[-1], 3, n_bins))
        for column, n_bins in n_bins_by_column.items()
    }
    for block in blocks:
        bins, residuals, _ = corrected(block, corrections)
        for (routing_table, leaves, deltas), (start, stop) in zip(
            probes, pairwise(leaf_offsets)
        ):
            slot_by_node = np.full(len(routing_table), -1)
            row_leaves = route_to_leaves(routing_table, bins)
            slot_by_node[leaves] = range(len(leaves))
            rows = np.flatnonzero(slot_by_node[row_leaves] >= 0)
            slots, selected_residuals = slot_by_node[row_leaves[rows]], residuals[rows]
            stat_weights = (
                None,
                selected_residuals,
                quantize(selected_residuals * selected_residuals, square_step),
            )
            selected_bins = (
                bins if len(rows) == len(residuals) else bins.take(rows, axis=1)
            )
            slot_offsets = {
                n_bins: slots * n_bins for n_bins in set(n_bins_by_column.values())
            }
            for column, n_bins in n_bins_by_column.items():
                flat_indices = slot_offsets[n_bins] + (
                    selected_bins[column] & (n_bins - 1)
                )
                for totals, weights in zip(
                    histograms[column][start:stop].swapaxes(0, 1), stat_weights
                ):
                    totals += np.bincount(flat_indices, weights, totals.size).reshape(
                        totals.shape
                    )
            residuals -= deltas[row_leaves]

    sums = np.empty((3 * leaf_offsets[-1], len(tests)))
    for column, n_bins in n_bins_by_column.items():
        uses_column = test_columns == column
        passes = (np.arange(n_bins)[:, None] & mask[uses_column]) >= threshold[
            uses_column
        ]
        sums[:, uses_column] = histograms[column].reshape(-1, n_bins) @ passes.astype(
            float
        )
    yield sums.reshape(-1, 3, len(tests))


def split_gains(sums: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return each split test's reduction in a node's squared error, or 0 if either child would have too few rows.

    Assumes that all rows pass the first test.
    """
    n_right, sum_right, _ = sums
    n_left = n_right[0] - n_right
    sum_left = sum_right[0] - sum_right
    mean_diff = sum_right / np.maximum(n_right, 1) - sum_left / np.maximum(n_left, 1)
    is_valid = np.minimum(n_right, n_left) >= min_leaf_rows
    return is_valid * n_right * n_left / n_right[0] * mean_diff**2


def best_splits(
    sums: np.ndarray, n_leaves: Sequence[int], min_leaf_rows: int, symmetric: bool
) -> np.ndarray:
    """Select the best split for each leaf.

    Returns one row per leaf: the index of its best test (0 if there is no gain), then the count, sum and sum of squares
    of its residuals, then the same statistics for the rows that pass the test.

    ``sums`` is the `tally` output summed over all rows, and ``n_leaves`` gives the number of leaves per tree. All leaves
    of a ``symmetric`` tree share the test with the highest total gain.
    """
    splits = []
    for tree_sums in np.split(sums, np.cumsum(n_leaves)[:-1]):
        gains_by_leaf = [
            split_gains(leaf_sums, min_leaf_rows) for leaf_sums in tree_sums
        ]
        level_gains = sum(gains_by_leaf)
        for leaf_sums, gains in zip(tree_sums, gains_by_leaf):
            best_test = (level_gains if symmetric else gains).argmax()
            splits.append(
                [
                    best_test if gains[best_test] > 0 else 0,
                    *leaf_sums[:, 0],
                    *leaf_sums[:, best_test],
                ]
            )
    return np.array(splits)
