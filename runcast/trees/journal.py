"""Checkpointing of trees during training, so another process can resume the fit."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from runcast.sources.filesystem import list_names, write_json_atomic, read_json
from runcast.trees.binning import Condition
from runcast.trees.ensemble import Node, Tree

_FILE_NAME_PATTERN = re.compile(r"(\d+)-(\d+)\.json")


class Journal:
    """A checkpoint directory with one file per batch of trees, named by the tree counts before and after the batch.

    Files are written atomically and never modified. Training is deterministic, so fits sharing a directory agree.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self.folder = spark, folder

    def read(self) -> list[Tree]:
        """Load all checkpointed trees up to the first gap."""
        trees: list[Tree] = []
        for match in filter(
            None,
            map(_FILE_NAME_PATTERN.fullmatch, list_names(self._spark, self.folder)),
        ):
            if (offset := int(match[1])) <= len(trees) < int(match[2]):
                trees[offset:] = map(
                    _parse_tree, read_json(self._spark, f"{self.folder}/{match[0]}")
                )
        return trees

    def append(self, trees: Sequence[Tree], offset: int) -> None:
        """Checkpoint a batch of trees that starts at index ``offset`` in the ensemble."""
        write_json_atomic(
            self._spark,
            f"{self.folder}/{offset:06}-{offset + len(trees):06}.json",
            trees,
        )


def _parse_tree(nodes: list) -> Tree:
    return tuple(
        Node(parent, condition and Condition(*condition), *stats)
        for parent, condition, *stats in nodes
    )
