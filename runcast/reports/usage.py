"""Cluster usage and runtime reports by project stage, team, tool and office hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from runcast.features.history import USER_DAY_KEY
from runcast.features.projects import PROJECT_DAY_KEY, STAGE_COLUMN, milestones_by_day
from runcast.features.runs import deduplicate_runs, slot_seconds
from runcast.functions.text import NOT_MENTIONED, as_category, sorted_distinct
from runcast.functions.times import seconds_between
from runcast.operators.hierarchy import subtree_totals
from runcast.operators.lookup import join_on, lookup_join
from runcast.operators.quantiles import exact_quantiles
from runcast.sources.scratch import stage


def usage_by_stage(resolved_runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate runs, distinct users and slot-seconds per project and plan stage."""
    totals = resolved_runs.groupBy(*USER_DAY_KEY).agg(
        count("*").alias("n_runs"), F.sum(slot_seconds()).alias("slot_seconds")
    )
    daily_usage = stage(totals, "daily-usage")
    stage_name = as_category(sorted_distinct(STAGE_COLUMN)).alias("stage")
    stages = stage(
        milestones_by_day(daily_usage, timeline).select(*PROJECT_DAY_KEY, stage_name),
        "stages",
    )
    return (
        lookup_join(daily_usage, stages, PROJECT_DAY_KEY, spread_by="user_name")
        .fillna({"stage": NOT_MENTIONED})
        .groupBy("project_name", "stage")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            count_distinct("user_name").alias("n_users"),
            F.sum("slot_seconds").alias("slot_seconds"),
        )
    )


def usage_by_team(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's own run count and their team's size, run count and slot-seconds.

    A team consists of the user and all of their direct and indirect reports.
    """
    user_usage = (
        deduplicate_runs(runs)
        .groupBy("user_name")
        .agg(count("*").alias("runs"), F.sum(slot_seconds()).alias("load"))
    )
    staff = (
        users.select("user_name", "directmanagerid")
        .join(user_usage, "user_name", "left")
        .fillna(0)
    )
    nodes = stage(
        staff.selectExpr(
            "user_name AS node",
            "directmanagerid AS parent",
            "1L AS members",
            "runs",
            "load",
        ),
        "staff",
    )
    teams = subtree_totals(nodes, ["members", "runs", "load"])
    return teams.join(
        nodes.selectExpr("node", "runs AS n_own_runs"), "node"
    ).selectExpr(
        "node AS user_name",
        "members AS n_members",
        "n_own_runs",
        "runs AS n_team_runs",
        "load AS team_slot_seconds",
    )


def runtimes_by_tool(train_df: DataFrame) -> DataFrame:
    """Compute job and user counts and mean, median and p90 runtime per inferred tool set and segment."""
    keys = ["tool_extracted", "segment"]
    jobs = stage(train_df.select(*keys, "user_name", "target_runtime"), "tool-runtimes")
    summary = jobs.groupBy(*keys).agg(
        count("*").alias("n_jobs"),
        count_distinct("user_name").alias("n_users"),
        avg("target_runtime").alias("mean_runtime"),
    )
    quantiles = exact_quantiles(
        jobs, keys, "target_runtime", {"median_runtime": 0.5, "p90_runtime": 0.9}
    )
    return join_on(summary, quantiles, keys, match_nulls=True)


def runtimes_by_office_hours(local_jobs: DataFrame) -> DataFrame:
    """Aggregate runtimes and wait times per office-hours category and queue, for jobs with a known local time."""
    keys = ["office_hours", "queue_name"]
    wait = seconds_between("submit_time_gmt", "start_time_gmt").alias("wait")
    jobs = stage(
        local_jobs.filter("local_time IS NOT NULL").select(
            *keys, "target_runtime", wait
        ),
        "local-jobs",
    )
    summary = jobs.groupBy(*keys).agg(
        count("*").alias("n_jobs"),
        avg("target_runtime").alias("mean_runtime"),
        avg(when(col("wait") >= 0, col("wait"))).alias("mean_wait"),
    )
    medians = exact_quantiles(jobs, keys, "target_runtime", {"median_runtime": 0.5})
    return join_on(summary, medians, keys, match_nulls=True).select(
        *keys, "n_jobs", "mean_runtime", "median_runtime", "mean_wait"
    )
