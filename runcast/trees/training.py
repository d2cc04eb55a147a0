"""Distributed training data and the aggregations computed over it.

The rows are binned once, to about a byte per feature, and cached in blocks. Training makes hundreds of short passes
over them. They are stored as an RDD because an RDD pass takes less than half the time of planning and running a query.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from runcast.sources.scratch import ensure_checkpoint_folder
from runcast.trees.binning import Binning
from runcast.trees.blocks import (
    Block,
    ResidualUpdate,
    HistogramRequest,
    corrected,
    quantize,
    tally,
)
from runcast.trees.ensemble import Tree, node_values, build_tree_router

# Splitting a pass across tasks adds a stage to merge their partial sums, which is not worth it below this row count.
MIN_ROWS_PER_TASK = 1 << 15
MAX_ROWS_PER_TASK = 1 << 22
# Each reduce task receives at most as many values as this many map tasks produce.
_MERGE_FAN_IN = 16
# Sums stay exact while the RMS of the residuals is below this multiple of the label standard deviation.
_HEADROOM = 4

# Reduces the aggregated sums of a pass to the few values the caller needs.
SummaryFn = Callable[[np.ndarray], np.ndarray]


@dataclass
class _PrePickledFunction:
    """A function pickled once and shipped with every pass. Re-pickling it would cost a tenth of a short pass."""

    function: Callable[..., Any]

    def __call__(self, *args: Any) -> Any:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self.function)


_COMPUTE_HISTOGRAMS = _PrePickledFunction(tally)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` of ``inputs``, ``label`` and a uniformly distributed ``lot``, with label statistics.

    ``digest`` is a fingerprint of the rows. ``tasks`` overrides the number of tasks per pass, which affects only
    training speed.
    """

    rows: DataFrame
    binning: Binning
    size: int
    mean: float | None
    deviation: float | None
    digest: str
    tasks: int = 0

    @property
    def step(self) -> float:
        """The quantization step for residuals: the smallest that keeps their largest possible sum exact."""
        return math.ulp(self.size * _HEADROOM * (self.deviation or 1))

    @property
    def square_step(self) -> float:
        """The quantization step for squared residuals."""
        return math.ulp(self.size * (_HEADROOM * (self.deviation or 1)) ** 2)

    @contextmanager
    def binned(self) -> Iterator[RDD[Block]]:
        """Yield cached blocks of binned rows with mean-centered labels as residuals. Multiple fits may share them."""
        spark = self.rows.sparkSession
        task_bounds = (
            math.ceil(self.size / rows_per_task)
            for rows_per_task in (MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
        )
        n_tasks = self.tasks or max(
            1, sorted([*task_bounds, spark.sparkContext.defaultParallelism])[1]
        )
        serialize = partial(
            _serialize_blocks, binning=self.binning, mean=self.mean, step=self.step
        )
        serialized_df = self.rows.repartition(n_tasks, "lot").mapInArrow(
            serialize, "bins binary, residuals binary"
        )
        ensure_checkpoint_folder(spark)
        blocks = _cache_and_checkpoint(serialized_df.rdd.map(_deserialize_block))
        try:
            blocks.count()
            yield blocks
        finally:
            blocks.unpersist()


class Residuals:
    """The residuals of a single fit: the labels minus the predictions of its trees.

    The blocks hold the residuals as of the last `checkpoint`. Each pass applies updates for the trees added or
    reweighted since. With ``keep_leaves`` the blocks store each row's leaf assignments, needed to reweight old trees.
    """

    def __init__(
        self, training_set: TrainingSet, blocks: RDD[Block], keep_leaves: bool
    ) -> None:
        self.training = training_set
        self._blocks = blocks
        self._keep_leaves = keep_leaves
        self._cached: list[RDD[Block]] = []
        self._values: list[np.ndarray] = []
        self._subtracted: list[np.ndarray] = []
        self._routers: dict[int, np.ndarray] = {}
        self._corrections: list[ResidualUpdate] = []

    def add(self, tree: Tree) -> None:
        """Add a tree with an initial weight of zero."""
        self._routers[len(self._values)] = build_tree_router(
            tree, self.training.binning
        )
        self._values.append(node_values(tree))
        self._subtracted.append(np.zeros(len(tree)))

    def weigh(self, weights: Sequence[float]) -> None:
        """Set the tree weights for subsequent passes."""
        self._corrections = []
        for tree_index, (weight, values, subtracted) in enumerate(
            zip(weights, self._values, self._subtracted)
        ):
            delta = quantize(weight * values, self.training.step) - subtracted
            if tree_index in self._routers or delta.any():
                self._corrections.append(
                    (tree_index, self._routers.get(tree_index), delta)
                )

    def tally(
        self,
        requests: Sequence[HistogramRequest],
        split_tests: np.ndarray,
        summary_fn: SummaryFn | None = None,
    ) -> np.ndarray:
        """Aggregate `runcast.trees.blocks.tally` over all rows in one Spark job, applying ``summary_fn`` if given."""
        compute_histograms = partial(
            _COMPUTE_HISTOGRAMS,
            self._corrections,
            requests,
            split_tests,
            self.training.square_step,
        )
        result = _sum_task_arrays(
            self._blocks.mapPartitions(compute_histograms),
            (-1, 3, len(split_tests)),
            summary_fn,
        )
        self._release(keep=1)
        return result

    def checkpoint(self) -> None:
        """Lazily checkpoint the residuals: the next pass writes them to shared storage and later passes reuse them."""
        apply_updates = partial(
            corrected, corrections=self._corrections, keep_leaves=self._keep_leaves
        )
        self._blocks = _cache_and_checkpoint(self._blocks.map(apply_updates))
        self._cached.append(self._blocks)
        for tree_index, _, delta in self._corrections:
            self._subtracted[tree_index] += delta
        self._routers, self._corrections = {}, []

    def close(self) -> None:
        """Unpersist the blocks cached by this fit to free executor memory."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def warm_up_workers(spark: SparkSession) -> None:
    """Start Python workers ahead of training. This takes seconds, so most cores are left free for other jobs."""
    n_tasks = math.ceil(spark.sparkContext.defaultParallelism / 4)
    spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        _identity, "id long"
    ).rdd.map(np.asarray).count()


def _sum_task_arrays(
    partial_sums: RDD[np.ndarray], shape: tuple[int, ...], summary_fn: SummaryFn | None
) -> np.ndarray:
    """Return the element-wise sum of one array of the given ``shape`` per task, applying ``summary_fn`` if given.

    The arrays are split into chunks that are summed on the executors, so the driver collects one array regardless of
    the task count. ``summary_fn`` also runs on an executor, in which case only its result is collected.
    """
    n_tasks = partial_sums.getNumPartitions()
    if n_tasks == 1:
        return (
            partial_sums if summary_fn is None else partial_sums.map(summary_fn)
        ).collect()[0]
    n_chunks = math.ceil(n_tasks / _MERGE_FAN_IN)
    chunks = partial_sums.flatMap(
        lambda sums: enumerate(np.array_split(sums.ravel(), n_chunks))
    )
    chunk_sums = chunks.partitionBy(n_chunks, int).mapPartitions(
        lambda partition: [sum(chunk for _, chunk in partition)]
    )
    if summary_fn is None:
        return np.concatenate(chunk_sums.collect()).reshape(shape)

    def summarize_partition(
        partition: Iterable[tuple[int, np.ndarray]],
    ) -> list[np.ndarray]:
        return [
            summary_fn(
                np.concatenate(
                    [chunk for _, chunk in sorted(partition, key=itemgetter(0))]
                ).reshape(shape)
            )
        ]

    indexed_sums = chunk_sums.mapPartitionsWithIndex(
        lambda index, partition: [(index, chunk) for chunk in partition]
    )
    single_partition_sums = (
        indexed_sums if n_chunks == 1 else indexed_sums.partitionBy(1, int)
    )
    return single_partition_sums.mapPartitions(summarize_partition).collect()[0]


def _cache_and_checkpoint(blocks: RDD[Block]) -> RDD[Block]:
    """Cache the blocks and checkpoint them on first computation, so they can be recovered after executor loss."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return blocks


def _identity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], binning: Binning, mean: float, step: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        residuals = quantize(batch["label"].to_numpy() - mean, step)
        yield pa.record_batch(
            {
                "bins": [binning.bins(batch["inputs"]).tobytes()],
                "residuals": [residuals.tobytes()],
            }
        )


def _deserialize_block(row: Row) -> Block:
    residuals = np.frombuffer(row.residuals)
    return np.frombuffer(row.bins, np.uint8).reshape(-1, len(residuals)), residuals, {}
