"""Aggregate runs into jobs, keyed by description and user. A null user is treated as a separate key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, struct, xxhash64

from runcast.features.runs import deduplicate_runs
from runcast.functions.aggregates import integer_stddev
from runcast.operators.frequent import approx_most_frequent
from runcast.operators.ranking import first_per_group

JOB_KEY = ("job_description", "user_name")
RUN_IDENTITY_COLUMNS = ("row_sha2", "project_name", "job_run_time")

# A job is a hot key if it has more than 1 / MAX_HOT_JOBS of all log rows, and enough rows to cause a straggler task.
MAX_HOT_JOBS = 1000
MIN_HOT_RUNS = 1000


def run_ranking_struct(detail_columns: Sequence[str] = ()) -> Column:
    """Build a sortable struct whose minimum is a job's longest run.

    Ties are broken by the smallest hash, then the smallest project. Null runtimes and projects sort last.
    """
    return struct(
        isnull("job_run_time").alias("untimed"),
        (-col("job_run_time")).alias("shortness"),
        "row_sha2",
        isnull("project_name").alias("unassigned"),
        "project_name",
        "job_run_time",
        *detail_columns,
    )


def aggregate_runs_by_job(
    resolved_runs: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Return each job's longest run with ``detail_columns``, its run count, and its runtime mean and stddev.

    This is a single aggregation, so a job with millions of runs is partially aggregated before the shuffle.
    """
    required_columns = (*JOB_KEY, *RUN_IDENTITY_COLUMNS)
    jobs = (
        resolved_runs.withColumn(
            "run",
            run_ranking_struct(
                [name for name in detail_columns if name not in required_columns]
            ),
        )
        .groupBy(*JOB_KEY)
        .agg(
            F.min("run").alias("longest"),
            F.count("*").alias("n_runs"),
            avg("job_run_time").alias("target_runtime"),
            integer_stddev("job_run_time").alias("STDEV_runtime"),
        )
    )
    output_columns = [
        name
        for name in resolved_runs.columns
        if name in (*required_columns, *detail_columns)
    ]
    projection = [
        name if name in JOB_KEY else f"longest.{name}" for name in output_columns
    ]
    return jobs.select(*projection, "n_runs", "target_runtime", "STDEV_runtime")


def is_hot_job(runs: DataFrame) -> Column:
    """Check whether a row's job has too many ``runs`` for one task, using approximate counts from a one-pass sketch."""
    job_hash = xxhash64(*JOB_KEY)
    sketches = approx_most_frequent(
        runs, job_hash, MAX_HOT_JOBS, counters=5 * MAX_HOT_JOBS
    ).collect()
    top_counts, total_rows = sketches[0] if sketches else ([], 0)
    hot_hashes = [
        value
        for value, count in top_counts
        if count > max(total_rows / MAX_HOT_JOBS, MIN_HOT_RUNS)
    ]
    return job_hash.isin(hot_hashes) if hot_hashes else lit(False)


def deduplicate_and_partition_runs(resolved_runs: DataFrame) -> DataFrame:
    """Deduplicate runs per project and partition them by job, so `aggregate_runs_by_job` needs no further shuffle.

    Duplicates share a job key, so they land in one partition with all the job's other runs. Do not use for hot jobs.
    """
    return first_per_group(
        resolved_runs.repartition(*JOB_KEY),
        [*JOB_KEY, "row_sha2", "project_name"],
        ["row_sha2"],
    )


def with_run_details(
    jobs: DataFrame, eligible_runs: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Add any missing ``detail_columns`` from the log row of each job's longest run.

    A column joined this late is shuffled once, instead of during deduplication, alias resolution and aggregation.
    The trade-off is a second scan of the log and an extra shuffle of the narrow jobs table.
    """
    missing_columns = [name for name in detail_columns if name not in jobs.columns]
    if not missing_columns:
        return jobs
    joined = jobs.join(
        deduplicate_runs(eligible_runs.select("row_sha2", *missing_columns)).hint(
            "merge"
        ),
        "row_sha2",
    )
    run_columns = [name for name in eligible_runs.columns if name in joined.columns]
    return joined.select(*run_columns, *jobs.drop(*run_columns).columns)
