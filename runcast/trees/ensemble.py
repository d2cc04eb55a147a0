"""Fitted tree ensembles: node serialization, scoring and feature contributions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from runcast.trees.binning import Binning, Condition
from runcast.trees.blocks import route_to_leaves

NODE_COLUMNS = (
    "tree int, node int, parent int, feature string, digit int, threshold double,"
    " n_rows long, mean_residual double, squared_error double, weight double"
)


class Node(NamedTuple):
    """A tree node with its training statistics: row count, mean residual and sum of squared deviations from the mean.

    ``condition`` is None for leaves.
    """

    parent: int | None
    condition: Condition | None
    n_rows: int
    mean_residual: float
    squared_error: float


# The root is node 0. The k-th split creates nodes 2k - 1 (condition is false) and 2k (condition is true).
Tree = tuple[Node, ...]


def build_tree_router(tree: Tree, binning: Binning) -> np.ndarray:
    """Build the router used to traverse a tree with the given binning."""
    return binning.router(
        [node.parent for node in tree], [node.condition for node in tree]
    )


def node_values(tree: Tree) -> np.ndarray:
    """Return the mean residual of each node."""
    return np.array([node.mean_residual for node in tree])


@dataclass(frozen=True)
class Ensemble:
    """An additive tree model that predicts ``base`` plus the weighted sum of a row's leaf values (mean residuals).

    ``base`` is the mean training label, or None if the training set was empty.
    """

    base: float | None
    trees: tuple[Tree, ...] = ()
    weights: tuple[float, ...] = ()

    def removed_errors(self) -> dict[str, float]:
        """Return the gain importance (total reduction in squared error) of each feature used in a split.

        A split with gain ``e`` in a tree with weight ``w`` reduces the error by ``(2w - w^2) e``.
        """
        importances: dict[str, float] = {}
        for tree, weight in zip(self.trees, self.weights):
            for child in tree[1:]:
                parent = tree[child.parent]
                gain = child.n_rows * (child.mean_residual - parent.mean_residual) ** 2
                feature = parent.condition.feature
                importances[feature] = (
                    importances.get(feature, 0.0) + weight * (2 - weight) * gain
                )
        return importances

    def training_errors(self) -> list[float]:
        """Return the training RMSE after each tree, assuming no tree dropout."""
        errors = []
        for tree, weight in zip(self.trees, self.weights):
            leaves = (node for node in tree if node.condition is None)
            sse = sum(
                leaf.squared_error
                + leaf.n_rows * ((1 - weight) * leaf.mean_residual) ** 2
                for leaf in leaves
            )
            errors.append((sse / tree[0].n_rows) ** 0.5)
        return errors

    def records(self) -> Iterator[dict[str, Any]]:
        """Yield one record per node, matching the `NODE_COLUMNS` schema. Tree IDs start at 1."""
        for tree_id, (tree, weight) in enumerate(zip(self.trees, self.weights), 1):
            for node_id, node in enumerate(tree):
                node_fields = node._asdict()
                condition = dict(
                    zip(Condition._fields, node_fields.pop("condition") or (None,) * 3)
                )
                yield {
                    "tree": tree_id,
                    "node": node_id,
                    **node_fields,
                    **condition,
                    "weight": weight,
                }

    @classmethod
    def from_records(
        cls, base: float | None, records: Iterable[Mapping[str, Any]]
    ) -> Ensemble:
        """Rebuild an ensemble from its `records`, which may be in any order."""

        def parse_node(record: Mapping[str, Any]) -> Node:
            condition = (
                None
                if record["feature"] is None
                else Condition(*itemgetter(*Condition._fields)(record))
            )
            return Node(
                record["parent"], condition, *itemgetter(*Node._fields[2:])(record)
            )

        sorted_records = sorted(records, key=itemgetter("tree", "node"))
        trees = [
            list(group) for _, group in groupby(sorted_records, itemgetter("tree"))
        ]
        return cls(
            base,
            tuple(tuple(map(parse_node, t)) for t in trees),
            tuple(t[0]["weight"] for t in trees),
        )


class Scorer:
    """Scores feature vectors with an ensemble. Each method returns a 2D array with one row per input row."""

    def __init__(self, ensemble: Ensemble, features: Sequence[str]) -> None:
        conditions = {node.condition for tree in ensemble.trees for node in tree} - {
            None
        }
        self._base = ensemble.base
        self._binning = Binning(features, conditions)
        self._routers = [
            build_tree_router(tree, self._binning) for tree in ensemble.trees
        ]
        self._values = [
            weight * node_values(tree)
            for tree, weight in zip(ensemble.trees, ensemble.weights)
        ]
        # For each non-root node: its parent ID and the index of the parent's split feature.
        self._origins = [
            np.array(
                [
                    (node.parent, features.index(tree[node.parent].condition.feature))
                    for node in tree[1:]
                ]
            )
            for tree in ensemble.trees
        ]

    def value(self, inputs: pa.Array) -> np.ndarray:
        """Return the ensemble's prediction as a single column."""
        return sum(self._additions(inputs), np.full(len(inputs), self._base))[:, None]

    def value_by_round(self, inputs: pa.Array) -> np.ndarray:
        """Return the staged predictions, with one column per boosting round."""
        return np.cumsum(
            [np.full(len(inputs), self._base), *self._additions(inputs)], axis=0
        )[1:].T

    def contributions(self, inputs: pa.Array) -> np.ndarray:
        """Return feature contributions along each row's decision paths. They sum to the prediction minus the base.

        Each split contributes the tree's weight times the change in mean residual from parent to child.
        """
        bins = self._binning.bins(inputs)
        totals = np.zeros((len(inputs), len(self._binning.features)))
        for router, values, parent_splits in zip(
            self._routers, self._values, self._origins
        ):
            node_contributions = np.zeros((len(values), totals.shape[1]))
            for node_id, (parent, feature_idx) in enumerate(parent_splits.tolist(), 1):
                node_contributions[node_id] = node_contributions[parent]
                node_contributions[node_id, feature_idx] += (
                    values[node_id] - values[parent]
                )
            totals += node_contributions[route_to_leaves(router, bins)]
        return totals

    def _additions(self, inputs: pa.Array) -> Iterator[np.ndarray]:
        bins = self._binning.bins(inputs)
        return (
            values[route_to_leaves(router, bins)]
            for router, values in zip(self._routers, self._values)
        )


def make_group_scorer(
    scorers: Mapping[int, Scorer], method: Callable[[Scorer, pa.Array], np.ndarray]
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that returns a list of scores per row from its group's scorer, or null if there is none."""

    def score(groups: pa.Array, inputs: pa.Array) -> pa.Array:
        indices = {
            group: np.flatnonzero(groups.to_numpy() == group) for group in scorers
        }
        results = [
            (rows, method(scorers[group], inputs.take(rows)))
            for group, rows in indices.items()
            if len(rows)
        ]
        lengths = np.zeros(len(groups), np.int32)
        for rows, scores in results:
            lengths[rows] = scores.shape[1]
        offsets = np.append(0, lengths.cumsum())
        values = np.zeros(lengths.sum())
        for rows, scores in results:
            values[offsets[rows, None] + np.arange(scores.shape[1])] = scores
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(lengths == 0))

    return score
