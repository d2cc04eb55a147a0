"""Detect changed days in the run log by fingerprinting each day with its row count and checksum."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count
from pyspark.sql.types import StructType

from runcast.functions.times import log_date
from runcast.sources.batch_table import BatchTable
from runcast.sources.scratch import scratch_scope, stage

_FILE_KEY = ("file_path", "file_size", "file_modification_time")
_FILE_STATS_SCHEMA = """
    file_path string, file_size long, file_modification_time timestamp, log_date date, n_rows long, checksum long
"""


def compute_day_fingerprints(runs: DataFrame) -> list[tuple[date, str]]:
    """Return ``(day, fingerprint)`` pairs in date order. This scans the hash of every row."""
    return _collect_fingerprints(_aggregate_checksums(runs))


def cached_day_fingerprints(runs: DataFrame, folder: str) -> list[tuple[date, str]]:
    """Like `compute_day_fingerprints` for a full, unfiltered table, but cache per-file statistics in ``folder``.

    Only files that are new, or whose size or modification time has changed, are scanned. A table that is not
    file-backed is scanned in full.
    """
    try:
        with_metadata = runs.select("*", *(f"_metadata.{name}" for name in _FILE_KEY))
    except AnalysisException:
        return compute_day_fingerprints(runs)
    cache = BatchTable(
        runs.sparkSession, folder, StructType.fromDDL(_FILE_STATS_SCHEMA)
    )
    with scratch_scope(runs.sparkSession):
        current_files = stage(with_metadata.select(*_FILE_KEY).distinct(), "files")
        # Collecting the paths is safe: Spark already holds the table's file listing on the driver.
        if uncached_paths := [
            file.file_path
            for file in current_files.join(
                cache.read(), list(_FILE_KEY), "anti"
            ).collect()
        ]:
            cache.write(
                str(len(cache.applied())),
                _aggregate_checksums(
                    with_metadata.filter(col("file_path").isin(uncached_paths)),
                    *_FILE_KEY,
                ),
            )
        return _collect_fingerprints(
            cache.read().join(current_files, list(_FILE_KEY), "semi").distinct()
        )


def _aggregate_checksums(runs: DataFrame, *keys: str) -> DataFrame:
    checksum = F.sum(F.hash("row_sha2")).alias("checksum")
    return runs.groupBy(*keys, log_date()).agg(count("*").alias("n_rows"), checksum)


def _collect_fingerprints(subtotals: DataFrame) -> list[tuple[date, str]]:
    fingerprint = concat_ws("x", F.sum("n_rows"), F.sum("checksum"))
    return sorted(map(tuple, subtotals.groupBy("log_date").agg(fingerprint).collect()))
