"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from runcast.sources.filesystem import hadoop_path

_PROCESS_FOLDER = f"runcast-{uuid4().hex}"
_active_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_checkpoint_folder_lock = Lock()


class ScratchFolder:
    """A temporary folder for intermediate tables, nested under the scratch folder active at creation."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = new_folder(spark, "scope")

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Make this the calling thread's active staging folder within the context."""
        token = _active_folder.set(self._path)
        try:
            yield
        finally:
            _active_folder.reset(token)

    def close(self) -> None:
        """Delete the folder, invalidating any DataFrames that read its tables."""
        filesystem, jvm_path = hadoop_path(self._spark, self._path)
        filesystem.delete(jvm_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged within the context by this thread and any steps it ran concurrently."""
    with closing(ScratchFolder(spark)) as scratch, scratch.in_use():
        yield


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the result.

    Downstream steps benefit from column pruning, and Spark plans joins using the table's actual size.
    """
    spark = rows.sparkSession
    path = new_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, name: str, agg_exprs: Sequence[Column]
) -> tuple[DataFrame, list[Any]]:
    """`stage` the rows and return the result with the values of ``agg_exprs``, observed during the write."""
    observation = Observation()
    aliased_exprs = (expr.alias(str(i)) for i, expr in enumerate(agg_exprs))
    staged_df = stage(rows.observe(observation, count("*"), *aliased_exprs), name)
    metrics = observation.get
    return staged_df, [metrics[str(i)] for i in range(len(agg_exprs))]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Unlike `stage`, this preserves partitioning and row order."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared folder unless one is already set."""
    with _checkpoint_folder_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_shared_folder(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the active scratch folder, falling back to this process's folder in shared storage."""
    parent = _active_folder.get() or f"{_shared_folder(spark)}/{_PROCESS_FOLDER}"
    return f"{parent}/{name}-{uuid4().hex[:12]}"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_temp_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="runcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
