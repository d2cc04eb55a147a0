"""Approximate statistics over the full run log, computed with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from runcast.features.jobs import JOB_KEY
from runcast.features.runs import deduplicate_runs, is_successful
from runcast.functions.times import log_date
from runcast.operators.frequent import sketch_merge_salt
from runcast.sources.scratch import stage

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# This KLL sketch size keeps the normalized rank error below 0.07% with 99% confidence.
KLL_SIZE = 4096
RUNTIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_runtime_quantiles(runs: DataFrame) -> DataFrame:
    """Compute the count and approximate runtime quantiles of successful runs per cluster and queue.

    Partial sketches are merged in a salted two-stage aggregation, so a busy queue does not overload one task.
    """
    successful_runs = deduplicate_runs(
        runs.filter(is_successful() & col("job_run_time").isNotNull())
    )
    partial_sketches = successful_runs.groupBy(
        "cluster_name", "queue_name", sketch_merge_salt()
    ).agg(
        count("*").alias("n_runs"),
        kll_sketch_agg_bigint("job_run_time", KLL_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", KLL_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(RUNTIME_QUANTILES.values()))
    )
    return partial_sketches.groupBy("cluster_name", "queue_name").agg(
        F.sum("n_runs").alias("n_runs"),
        *(quantiles[i].alias(name) for i, name in enumerate(RUNTIME_QUANTILES)),
    )


def sketch_distinct_counts(runs: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users, project names, commands and jobs per log date.

    The row with a null date is the grand total. It merges the daily sketches, so the log is scanned only once.
    """
    metric_columns = {
        "n_users": "user_name",
        "n_project_names": "project_name",
        "n_commands": "job_cmd",
    }
    # Hash the values first because the sketch ignores empty strings.
    hashes = {
        name: when(isnotnull(column), xxhash64(column))
        for name, column in metric_columns.items()
    }
    hashes["n_jobs"] = xxhash64(*JOB_KEY, *(isnull(column) for column in JOB_KEY))
    # Each task builds its own sketches. Merge them in two stages so a high-volume day does not overload one task.
    partial_sketches = runs.groupBy(log_date(), sketch_merge_salt()).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in hashes.items()
        ),
    )
    merge_exprs = [
        F.sum("n_rows").alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in hashes),
    ]
    daily = stage(
        partial_sketches.groupBy("log_date").agg(*merge_exprs), "daily-sketches"
    )
    grand_total = daily.agg(*merge_exprs)
    sketches = daily.unionByName(grand_total, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in hashes}
    ).fillna(0)
