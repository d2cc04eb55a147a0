"""Approximate most frequent values of a column, computed without shuffling the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, spark_partition_id

MERGE_SALT_BUCKETS = 256


def sketch_merge_salt() -> Column:
    """Return a salt for the first merge stage, so that no single task has to merge every partial sketch."""
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("_slice")


def approx_most_frequent(
    df: DataFrame, value: Column, k: int, counters: int
) -> DataFrame:
    """Estimate the ``k`` most frequent values with a frequent-items sketch.

    The result is a single row, or no rows if ``df`` is empty: ``total`` is the input row count, and ``top`` holds
    up to ``k`` ``(item, count)`` structs. Counts are never underestimated, and are overestimated by less than
    ``4 / counters`` of the total.
    """
    sketch = call_function("approx_top_k_accumulate", value, lit(counters))
    partials = df.groupBy(sketch_merge_salt()).agg(
        sketch.alias("sketch"), count("*").alias("total")
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(counters))
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    return (
        partials.groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
        .select("top", "total")
    )
