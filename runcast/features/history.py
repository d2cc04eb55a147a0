"""Features based on each user's recent runtimes.

The daily series have one row per project, user and date, so the number of dates bounds each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, avg, coalesce, col, count, get, when

from runcast.features.runs import deduplicate_runs, is_successful
from runcast.operators.running import (
    running_last_two,
    running_sum,
    with_running_aggregates,
)

SERIES_KEY = ("project_name", "user_name")
USER_DAY_KEY = (*SERIES_KEY, "start_time")


def compute_daily_means(jobs: DataFrame) -> DataFrame:
    """Count jobs and average the runtimes of their longest runs per project, user and start date."""
    return jobs.groupBy(*USER_DAY_KEY).agg(
        count("*").alias("n_jobs"), avg("job_run_time").alias("daily_mean")
    )


def with_moving_average(
    daily_means: DataFrame, days: int, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the moving average of the daily means over the last ``days`` active days, including the current row."""
    return daily_means.withColumn(
        "moving_average",
        avg("daily_mean").over(_date_ordered_window(series).rowsBetween(1 - days, 0)),
    )


def with_prior_average(daily_means: DataFrame, days: int) -> DataFrame:
    """Add ``prior_average`` over the preceding ``days`` active days, and ``n_days``, their count of non-null means."""
    prior_window = _date_ordered_window(SERIES_KEY).rowsBetween(-days, -1)
    return daily_means.withColumns(
        {
            "n_days": count("daily_mean").over(prior_window),
            "prior_average": avg("daily_mean").over(prior_window),
        }
    )


def estimate_from_previous_runs(runs: DataFrame) -> DataFrame:
    """Estimate each successful run's runtime from the user's last two runs completed in that queue before submission.

    Submit and finish events form one ordered sequence per user and queue. Submissions sort first on equal
    timestamps, so a run's own runtime never leaks into its estimate.
    """
    partition_keys = ["user_name", "queue_name"]
    finished = runs.filter(
        is_successful() & (col("finish_time_gmt") >= col("submit_time_gmt"))
    )
    events = deduplicate_runs(
        finished.dropna(subset=[*partition_keys, "job_run_time"])
    ).selectExpr(
        "row_sha2",
        *partition_keys,
        "job_run_time",
        "stack(2, submit_time_gmt, false, finish_time_gmt, true) AS (at, is_finish)",
    )
    is_finish = col("is_finish")
    aggregates = {
        "n_earlier": running_sum(is_finish.cast("long")),
        "recent": running_last_two(when(is_finish, col("job_run_time"))),
    }
    submissions = with_running_aggregates(
        events, partition_keys, ["at", "is_finish", "row_sha2"], aggregates
    ).filter(~is_finish)
    last = get("recent", 0)
    second_last = get("recent", 1)
    return submissions.select(
        "row_sha2",
        *partition_keys,
        "job_run_time",
        "n_earlier",
        last.alias("last_runtime"),
        (last / 2 + coalesce(second_last, last) / 2).alias("estimated_runtime"),
    )


def _date_ordered_window(series: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series).orderBy(asc_nulls_last("start_time"))
