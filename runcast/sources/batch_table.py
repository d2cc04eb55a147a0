"""Parquet tables with idempotent writes, identified by batch name.

Each batch is written to its own folder and becomes visible only once its commit marker exists, so partial
writes are never read. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, desc, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from runcast.operators.lookup import join_on
from runcast.operators.ranking import first_per_group
from runcast.operators.sieve import BloomFilter
from runcast.sources.filesystem import list_names, write_text
from runcast.sources.scratch import stage

_POSITION, _BUCKET = "_position", "_bucket"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _Batch(NamedTuple):
    position: str
    kind: str
    attempt: str
    name: str

    @property
    def folder(self) -> str:
        return ".".join(self)


class BatchTable:
    """An append-only table written in named batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def applied(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [batch.name for batch in self._batches()]

    def write(self, batch_name: str, rows: DataFrame) -> None:
        """Append ``rows`` as ``batch_name``. No-op if that batch is already committed."""
        if batch_name not in self.applied():
            self._commit(batch_name, _CHANGES, rows)

    def read(self) -> DataFrame:
        """Read the current table contents. Later writes are not visible in the returned DataFrame."""
        return self._scan(self._batches()).drop(_POSITION)

    def _batches(self) -> list[_Batch]:
        return [
            _Batch(*marker.split(".", 3))
            for marker in list_names(self.spark, f"{self.path}/applied")
        ]

    def _commit(self, batch_name: str, kind: str, rows: DataFrame) -> None:
        position = len(self._batches())
        batch = _Batch(f"{position:09d}", kind, uuid4().hex[:8], batch_name)
        versioned_rows = rows.select(*self.schema.names, lit(position).alias(_POSITION))
        self._writer(versioned_rows).parquet(f"{self.path}/{batch.folder}")
        write_text(self.spark, f"{self.path}/applied/{batch.folder}")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        return self._scan_folders([batch.folder for batch in batches])

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_POSITION, IntegerType())])
        )
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders), recursiveFileLookup=True
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch is an upsert.

    A batch stores only its own rows. Every ``snapshot_every`` batches a full snapshot is written instead,
    which bounds the merge cost for readers; folders older than the latest snapshot are no longer read.

    With multiple ``buckets``, each batch is partitioned into that many folders by a hash of ``bucket_by`` (the keys
    by default), so key lookups read only the matching buckets. The bucket count may change between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
        buckets: int = 1,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.buckets = buckets
        self.bucket_by = list(bucket_by or keys)

    def write(self, batch_name: str, rows: DataFrame) -> None:
        """Upsert ``rows`` (one per key) as ``batch_name``. No-op if that batch is already committed."""
        applied = self.applied()
        if batch_name in applied:
            return
        current_batches = self._current_batches()
        if len(current_batches) < self.snapshot_every:
            self._commit(batch_name, _CHANGES, rows)
        else:
            updates = rows.select(
                *self.schema.names, lit(len(applied)).alias(_POSITION)
            )
            self._commit(
                batch_name,
                _SNAPSHOT,
                self._latest(self._scan(current_batches).unionByName(updates)),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        current_batches = self._current_batches()
        rows = self._scan(current_batches)
        return (self._latest(rows) if len(current_batches) > 1 else rows).drop(
            _POSITION
        )

    def read_matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the latest rows matching the materialized ``lookup_df`` on ``keys``, a subset of the table's keys."""
        latest = self._latest(self._versions_near(lookup_df, keys)).drop(_POSITION)
        return join_on(latest, lookup_df.select(*keys), keys, "semi", match_nulls=True)

    def versions(self) -> DataFrame:
        """Return all row versions from the latest snapshot onward, including superseded ones.

        Unlike `read`, this does not require a shuffle.
        """
        return self._scan(self._current_batches())

    def summarise_beside_stored(self, rows: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate ``rows`` by key with ``agg_expr`` as ``new``, and join the existing row as struct ``stored``.

        The join is null-safe, and ``stored`` is null for new keys. Only the buckets that ``rows`` map to are
        read, and they are pruned with a Bloom filter on the keys before the shuffle.
        """
        batch_summary = stage(
            rows.groupBy(*self.keys).agg(agg_expr.alias("new")), "batch"
        )
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        stored = self._latest(self._versions_near(batch_summary, self.keys)).select(
            *self.keys, values.alias("stored")
        )
        return join_on(batch_summary, stored, self.keys, match_nulls=True)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by the latest snapshot. They can be deleted once active readers finish."""
        existing_folders = set(list_names(self.spark, self.path))
        superseded = sorted(set(self._batches()) - set(self._current_batches()))
        return [
            f"{self.path}/{batch.folder}"
            for batch in superseded
            if batch.folder in existing_folders
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.buckets == 1:
            return rows.write
        return (
            rows.withColumn(_BUCKET, self._bucket())
            .hint("rebalance", _BUCKET)
            .write.partitionBy(_BUCKET)
        )

    def _bucket(self) -> Column:
        return concat(
            pmod(xxhash64(*self.bucket_by), lit(self.buckets)), lit(f"of{self.buckets}")
        )

    def _versions_near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `versions` matching the materialized ``lookup_df`` on ``keys``, plus Bloom filter false positives."""
        folders = [batch.folder for batch in self._current_batches()]
        if folders and self.buckets > 1 and set(self.bucket_by) <= set(keys):
            bucket_names = {
                f"{_BUCKET}={bucket}"
                for (bucket,) in lookup_df.select(self._bucket()).distinct().collect()
            }
            folders = [
                partition
                for folder in folders
                for partition in self._parts(folder, bucket_names)
            ]
        return BloomFilter(lookup_df, keys).passed(self._scan_folders(folders))

    def _parts(self, folder: str, bucket_names: set[str]) -> list[str]:
        """Return a batch's folders for ``bucket_names``, or the whole batch if it used a different bucket count."""
        names = list_names(self.spark, f"{self.path}/{folder}")
        if any(name.endswith(f"of{self.buckets}") for name in names):
            return [f"{folder}/{name}" for name in names if name in bucket_names]
        return [folder]

    def _current_batches(self) -> list[_Batch]:
        batches = self._batches()
        start = max(
            (index for index, batch in enumerate(batches) if batch.kind == _SNAPSHOT),
            default=0,
        )
        return batches[start:]

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.keys, [desc(_POSITION)])
