"""Top-k rows per group.

Spark limits each partition to ``k`` rows per group before the shuffle, so even a very large group sends only
a few rows per partition to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows per group sorted by ``order``, with a 1-based row number in column ``rank``."""
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group sorted by ``order``."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")
