"""Stateful streaming aggregations over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from runcast.features.jobs import JOB_KEY
from runcast.features.runs import (
    is_batch_work,
    has_structured_description,
    is_successful,
    slot_count,
)
from runcast.features.tools import parse_packages
from runcast.functions.aggregates import sorted_set
from runcast.functions.times import half_hour_slot
from runcast.settings import RunRules
from runcast.streaming.copies import deduplicate_run_stream

SLOT_KEY = ("submit_slot", "cluster_name", "queue_name")


def job_runtimes(runs: DataFrame) -> DataFrame:
    """Compute each job's total and successful run counts, and the mean, stddev and max runtime of successful runs."""
    outcomes = runs.filter(has_structured_description()).select(
        "row_sha2", *JOB_KEY, is_successful().alias("done"), "job_run_time"
    )
    successful_runtime = when(col("done"), col("job_run_time"))
    return (
        deduplicate_run_stream(outcomes)
        .groupBy(*JOB_KEY)
        .agg(
            count("*").alias("n_runs"),
            count_if("done").alias("n_done"),
            avg(successful_runtime).alias("mean_runtime"),
            stddev_samp(successful_runtime).alias("STDEV_runtime"),
            F.max(successful_runtime).alias("max_runtime"),
        )
    )


def submission_counts(runs: DataFrame) -> DataFrame:
    """Aggregate submitted runs and requested slots and memory per half-hour window, cluster and queue."""
    requests = runs.filter("submit_time_gmt IS NOT NULL").select(
        "row_sha2",
        half_hour_slot("submit_time_gmt").alias("submit_slot"),
        "cluster_name",
        "queue_name",
        slot_count().alias("slots"),
        "mem_req",
    )
    return (
        deduplicate_run_stream(requests.fillna({"mem_req": 0.0}))
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("n_runs"),
            F.sum("slots").alias("n_slots"),
            F.sum("mem_req").alias("mem_requested"),
        )
    )


def job_tools(runs: DataFrame, usage: DataFrame, rules: RunRules) -> DataFrame:
    """Aggregate each job's run count, tools and vendors. Its runs or usage rows may not have arrived yet.

    Both logs are unioned into a single aggregation. A stream-stream join would keep every row of both in
    state, and pair each of a job's runs with each of its usage rows.
    """
    unique_runs = deduplicate_run_stream(
        runs.filter(is_batch_work(rules)).select("row_sha2", *JOB_KEY).dropna()
    )
    events = unique_runs.unionByName(
        parse_packages(usage.filter(has_structured_description())).dropna(),
        allowMissingColumns=True,
    )
    return events.groupBy(*JOB_KEY).agg(
        count("row_sha2").alias("n_runs"),
        sorted_set("tool").alias("tool"),
        sorted_set("vendor").alias("vendor"),
    )
