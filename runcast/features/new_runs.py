"""Features for runs logged after the training period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from runcast.features.aliases import has_project_id_length
from runcast.features.history import SERIES_KEY
from runcast.features.jobs import JOB_KEY
from runcast.features.runs import deduplicate_runs, is_batch_work, parse_runs
from runcast.functions.times import filed_between
from runcast.operators.lookup import lookup_join
from runcast.settings import RunRules
from runcast.sources.scratch import stage


def select_new_runs(
    runs: DataFrame, project_lookup: DataFrame, rules: RunRules
) -> DataFrame:
    """Return deduplicated new batch runs of any exit status, each assigned its smallest project id or null."""
    after_training = filed_between(rules.log_days[1] + timedelta(days=1), date.max)
    new_runs = parse_runs(
        runs.filter(after_training & is_batch_work(rules, waived=["status"]))
    )
    min_project_ids = project_lookup.groupBy("project_name").agg(
        F.min("project_id").alias("project_id")
    )
    joined = lookup_join(
        deduplicate_runs(new_runs),
        min_project_ids,
        ["project_name"],
        count_keys_in=new_runs,
    )
    project = coalesce(
        "project_id",
        when(has_project_id_length("project_prefix"), col("project_prefix")),
    )
    return joined.withColumn("project_name", project).drop(
        "log_date", "project_prefix", "project_id"
    )


def with_known_history(
    new_runs: DataFrame, jobs: DataFrame, averages: DataFrame
) -> DataFrame:
    """Add the ``STDEV_runtime`` of each run's job and the latest ``moving_average`` for its project and user."""
    latest = max_by("moving_average", "start_time").alias("moving_average")
    latest_averages = stage(averages.groupBy(*SERIES_KEY).agg(latest), "last-averages")
    job_stddevs = jobs.select(*JOB_KEY, "STDEV_runtime").filter(
        "STDEV_runtime IS NOT NULL"
    )
    runs_with_stddev = lookup_join(new_runs, job_stddevs, JOB_KEY, match_nulls=True)
    return lookup_join(
        runs_with_stddev, latest_averages, SERIES_KEY, count_keys_in=new_runs
    )
