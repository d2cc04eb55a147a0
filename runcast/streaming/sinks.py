"""Structured Streaming sinks that write to tables.

Each call processes the files that arrived since the previous call with the same directory, and returns the
table. Offsets, state and output are all stored in that directory, so a restarted job resumes with exactly-once
semantics. No stream sets a watermark: runs can arrive weeks late, and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from runcast.sources.batch_table import BatchTable, KeyedTable
from runcast.sources.filesystem import list_names, write_text
from runcast.sources.scratch import cached, scratch_scope


def append_rows(stream: DataFrame, base_dir: str) -> DataFrame:
    """Append the stream's rows to a Parquet table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", f"{base_dir}/table"),
        base_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{base_dir}/table")


def append_batches(
    stream: DataFrame,
    base_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    schema_ddl: str,
) -> DataFrame:
    """Apply a batch-only ``transform`` to each micro-batch and append the columns in ``schema_ddl`` to a table."""
    table = BatchTable(
        stream.sparkSession, f"{base_dir}/table", StructType.fromDDL(schema_ddl)
    )

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            _write_batch_idempotent(table, batch_id, transform(batch_df))

    process_batches(stream, base_dir, append_batch)
    return table.read()


def upsert_rows(aggregates: DataFrame, keys: Sequence[str], base_dir: str) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table. Each micro-batch writes only the groups it changed."""
    table = KeyedTable(
        aggregates.sparkSession, f"{base_dir}/table", aggregates.schema, keys
    )
    process_batches(
        aggregates,
        base_dir,
        lambda batch_df, batch_id: _write_batch_idempotent(table, batch_id, batch_df),
    )
    return table.read()


def process_batches(
    stream: DataFrame, base_dir: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID. Batches may be replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, str(batch_id))

    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        base_dir,
    )


def get_or_create_snapshot(
    spark: SparkSession, base_dir: str, name: str, save: Callable[[str], None]
) -> str:
    """Return the snapshot path for a stream dependency, calling ``save`` only if no snapshot exists yet.

    This ensures a restarted stream uses the same aliases, dictionary or model it started with.
    """
    marker_dir = f"{base_dir}/{name}/saved"
    if not list_names(spark, marker_dir):
        attempt_id = uuid4().hex[:8]
        save(f"{base_dir}/{name}/{attempt_id}")
        write_text(spark, f"{marker_dir}/{attempt_id}")
    return f"{base_dir}/{name}/{list_names(spark, marker_dir)[0]}"


def _write_batch_idempotent(
    table: BatchTable, batch_id: str, batch_df: DataFrame
) -> None:
    if batch_id in table.applied():
        # Streaming state only advances when the rows are evaluated, so a replayed batch must still be executed.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.write(batch_id, batch_df)


def _run_available_now(writer: DataStreamWriter, base_dir: str) -> None:
    writer.option("checkpointLocation", f"{base_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
