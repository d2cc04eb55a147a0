"""Size estimates for deciding whether a DataFrame can be broadcast."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

# Spark's broadcast threshold assumes compressed files. Allow the in-memory size to exceed it by this factor.
MAX_EXPANSION = 8
# Skip the Spark job that measures in-memory size when a table is below the threshold by this factor.
NEGLIGIBLE = 32
_BINARY_PREFIXES = "bkmgtpe"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the on-disk size and the estimated in-memory size are small enough to broadcast."""
    size_bytes = _estimated_bytes(df)
    threshold = _broadcast_threshold(df)
    if size_bytes > threshold:
        return False
    return (
        size_bytes * NEGLIGIBLE <= threshold
        or estimate_memory_bytes(df) <= threshold * MAX_EXPANSION
    )


def fits_broadcast_on_disk(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size as 8 bytes per value plus the value's byte length as a string."""
    lengths = (
        coalesce(octet_length(df[name].cast("string")), lit(0)) for name in df.columns
    )
    return df.agg(F.sum(sum(lengths, lit(8 * len(df.columns))))).first()[0] or 0


def _estimated_bytes(df: DataFrame) -> float:
    plan = df.sparkSession.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df).first()[0]
    return _parse_size(re.search(r"sizeInBytes=([^,)]+)", plan)[1])


def _broadcast_threshold(df: DataFrame) -> float:
    return _parse_size(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _parse_size(text: str) -> float:
    """Parse a size string such as ``-1``, ``256k`` or ``1.5 MiB`` into a number of bytes."""
    number, prefix = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([a-z]?)", text.strip().lower()
    ).groups()
    return float(number) * 1024 ** _BINARY_PREFIXES.index(prefix)
