"""Batch and streaming readers for input tables in Parquet files or the session catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runcast.sources.filesystem import stream_source
from runcast.sources.schemas import SCHEMAS, check_schema

BATCH_BYTES_PER_CORE = 128 << 20

# Either a folder containing each table as ``<name>.parquet``, or a mapping of table names to paths or catalog names.
Inputs = str | Mapping[str, str]


@dataclass(frozen=True)
class Tables:
    """Reader for `Inputs`. Locations containing a slash are Parquet paths; all others are catalog table names."""

    spark: SparkSession
    inputs: Inputs

    def location(self, name: str) -> str:
        """Return a table's path or catalog name."""
        return (
            f"{self.inputs}/{name}.parquet"
            if isinstance(self.inputs, str)
            else self.inputs[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Files are opened lazily; catalog tables are validated immediately."""
        if self._in_catalog(name):
            return self._declared(name, self.spark.table(self.location(name)))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def read_checked(self, name: str) -> DataFrame:
        """Like `read`, but also validate Parquet files against the declared schema."""
        if not self._in_catalog(name):
            check_schema(name, self.spark.read.parquet(self.location(name)).schema)
        return self.read(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        A backlog is processed in micro-batches of about one task per core.
        """
        batch_bytes = self.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if self._in_catalog(name):
            return self._declared(name, reader.table(self.location(name)))
        return reader.schema(SCHEMAS[name]).parquet(
            stream_source(self.spark, self.location(name))
        )

    def _in_catalog(self, name: str) -> bool:
        return "/" not in self.location(name)

    @staticmethod
    def _declared(name: str, table: DataFrame) -> DataFrame:
        check_schema(name, table.schema)
        return table.select(*SCHEMAS[name].names)
