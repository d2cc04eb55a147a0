"""As-of joins: match each row to the latest version of its key that took effect at or before its timestamp.

Rows and versions are unioned and sorted, and the latest version is forward-filled, so the work is linear
regardless of the number of versions per key. Null keys and null timestamps never match, and all left rows are kept.
``versions_df`` must be unique on the join key and ``since``; all its non-key columns are added to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct

from runcast.operators.running import running_last, with_running_aggregates

_VERSION = "_version"
_IS_ROW = "_is_row"
_ORDER = ("_time", _IS_ROW)


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    at: str,
    since: str,
    row_id: str,
) -> DataFrame:
    """As-of join data with any number of rows per key. ``row_id`` breaks timestamp ties so tied rows can be split."""
    events_df = _union_with_versions(df, versions_df, join_key, at, since)
    filled_df = with_running_aggregates(
        events_df,
        [join_key],
        [*_ORDER, row_id],
        {_VERSION: running_last(col(_VERSION))},
    )
    return filled_df.filter(_IS_ROW).select(*df.columns, f"{_VERSION}.*")


def daily_asof_join(
    daily_df: DataFrame, versions_df: DataFrame, join_key: str, at: str, since: str
) -> DataFrame:
    """As-of join data with one row per key and date. The date range bounds partition size, so one window suffices."""
    window = (
        Window.partitionBy(join_key)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events_df = _union_with_versions(daily_df, versions_df, join_key, at, since)
    filled_df = events_df.withColumn(
        _VERSION, last(_VERSION, ignorenulls=True).over(window)
    )
    return filled_df.filter(_IS_ROW).select(*daily_df.columns, f"{_VERSION}.*")


def _union_with_versions(
    df: DataFrame, versions_df: DataFrame, join_key: str, at: str, since: str
) -> DataFrame:
    version_events_df = versions_df.dropna(subset=[join_key, since]).select(
        join_key,
        col(since).alias("_time"),
        lit(False).alias(_IS_ROW),
        struct(*(name for name in versions_df.columns if name != join_key)).alias(
            _VERSION
        ),
    )
    return df.withColumns({"_time": col(at), _IS_ROW: lit(True)}).unionByName(
        version_events_df, allowMissingColumns=True
    )
