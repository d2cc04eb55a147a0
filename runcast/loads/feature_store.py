"""Persist the feature table for reuse across training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, unix_date

from runcast.functions.times import calendar_day

# A day is large if it holds at least 1 / MAX_LARGE_DAYS of the rows. Each task writes one file per large day.
MAX_LARGE_DAYS = 16


def publish_features(
    feature_table: DataFrame, folder: str, count_days_in: DataFrame | None = None
) -> DataFrame:
    """Overwrite the feature table in ``folder``, partitioned by GMT start date, and read it back.

    Large days are written without a shuffle. The other days are rebalanced to avoid many small files. If the feature
    table is expensive to compute, pass the jobs as ``count_days_in`` to take the daily row counts from them instead.
    """
    path = f"{folder}/feature_table.parquet"
    dated = feature_table.withColumn("start_date", calendar_day("start_time_gmt"))
    large_days = _find_large_days(
        feature_table if count_days_in is None else count_days_in
    )
    is_large = unix_date("start_date").isin(large_days).eqNullSafe(True)
    rebalanced = dated.filter(~is_large).hint("rebalance", "start_date")
    writer = (
        dated.filter(is_large).unionByName(rebalanced).write.partitionBy("start_date")
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    return feature_table.sparkSession.read.schema(dated.schema).parquet(path)


def summarise_published(feature_table: DataFrame) -> DataFrame:
    """Return the counts of jobs, distinct users and jobs with logged tools, and the mean runtime, per start date."""
    return feature_table.groupBy("start_date").agg(
        count("*").alias("n_jobs"),
        count_distinct("user_name").alias("n_users"),
        count("tool").alias("n_with_tools"),
        avg("target_runtime").alias("mean_runtime"),
    )


def _find_large_days(jobs: DataFrame) -> list[int]:
    """Return the large days as days since the Unix epoch."""
    counts_by_day = dict(
        jobs.groupBy(unix_date(calendar_day("start_time_gmt"))).count().collect()
    )
    min_rows = sum(counts_by_day.values()) / MAX_LARGE_DAYS
    return [
        day
        for day, n_rows in counts_by_day.items()
        if day is not None and n_rows >= min_rows
    ]
