"""Tree split conditions, and the compact binned representation of rows used to evaluate them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runcast.trees.blocks import NONE_PASS

MAX_BINS = 256
# Pack several bits of an encoded feature into one column so they share a histogram.
_BITS_PER_COLUMN = 6


class Condition(NamedTuple):
    """A split condition: bit ``digit`` of the feature's code is set (0 is the LSB), or its value is >= ``threshold``."""

    feature: str
    digit: int | None = None
    threshold: float | None = None


class Binning:
    """Converts feature vectors to uint8 bin columns, and maps each condition to a test on one column.

    ``tests`` is ordered by feature, then by descending bit position and ascending threshold. Ties between equally
    good splits are broken in this order.
    """

    def __init__(
        self, features: Sequence[str], conditions: Iterable[Condition]
    ) -> None:
        self.features = tuple(features)
        self.tests: dict[Condition, tuple[int, int, int]] = {}
        self._columns: list[tuple[int, int | np.ndarray]] = []
        conditions = set(conditions)
        for feature_idx, feature in enumerate(self.features):
            feature_conditions = [
                condition for condition in conditions if condition.feature == feature
            ]
            self._add_digits(
                feature_idx,
                sorted(
                    (c for c in feature_conditions if c.threshold is None), reverse=True
                ),
            )
            self._add_thresholds(
                feature_idx,
                sorted(c for c in feature_conditions if c.threshold is not None),
            )

    def bins(self, inputs: pa.Array) -> np.ndarray:
        """Bin feature vectors into a uint8 array of shape (n_columns, n_rows)."""
        values = inputs.flatten().to_numpy().reshape(len(inputs), len(self.features))
        bins = np.zeros((max(len(self._columns), 1), len(values)), np.uint8)
        for column_bins, (feature_idx, bin_spec) in zip(bins, self._columns):
            if isinstance(bin_spec, int):
                column_bins[:] = (
                    values[:, feature_idx].astype(np.int64) & bin_spec
                ) // (bin_spec & -bin_spec)
            else:
                column_bins[:] = np.searchsorted(
                    bin_spec, values[:, feature_idx], "right"
                )
        return bins

    def router(
        self, parents: Sequence[int | None], conditions: Sequence[Condition | None]
    ) -> np.ndarray:
        """Build a `runcast.trees.blocks.route_to_leaves` router. Siblings must be adjacent and follow their parent."""
        entries = []
        for node_id, (parent, condition) in enumerate(zip(parents, conditions)):
            test = NONE_PASS if condition is None else self.tests[condition]
            entries.append(
                [*test, node_id, 0 if parent is None else entries[parent][-1] + 1]
            )
            if node_id % 2:
                entries[parent][-2] = node_id
        return np.array(entries)

    def _add_digits(self, feature_idx: int, conditions: Sequence[Condition]) -> None:
        for _, group in groupby(
            conditions, lambda condition: condition.digit // _BITS_PER_COLUMN
        ):
            bits = {condition: 1 << condition.digit for condition in group}
            self.tests |= {
                c: (len(self._columns), bit // min(bits.values()), 1)
                for c, bit in bits.items()
            }
            self._columns.append((feature_idx, sum(bits.values())))

    def _add_thresholds(
        self, feature_idx: int, conditions: Sequence[Condition]
    ) -> None:
        if len(conditions) >= MAX_BINS:
            raise ValueError(f"a feature can have at most {MAX_BINS} bins")
        if conditions:
            mask = (1 << len(conditions).bit_length()) - 1
            self.tests |= {
                c: (len(self._columns), mask, min_bin)
                for min_bin, c in enumerate(conditions, 1)
            }
            self._columns.append(
                (
                    feature_idx,
                    np.array([condition.threshold for condition in conditions]),
                )
            )
