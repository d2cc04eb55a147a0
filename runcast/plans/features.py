"""Queries that enrich jobs with project, user, tool and history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.features import (
    aliases,
    history,
    local_time,
    projects,
    split,
    table,
    tools,
    users,
)
from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.plans.study import SPLIT_DETAILS, Study
from runcast.reporting import log_summary
from runcast.settings import DEFAULTS, Settings
from runcast.sources.scratch import stage
from runcast.sources.tables import Inputs, Tables


def mapped_milestones(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map published plan items to stages by milestone or gate code, keeping unmapped items."""
    return Study(spark, data).mapped_milestones


def dedupe_milestones(spark: SparkSession, data: Inputs) -> DataFrame:
    """Deduplicate plan items to one per project, stage and actual date."""
    return projects.deduplicate_stages(Study(spark, data).mapped_milestones)


def milestone_timeline(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each project's stages and design revisions by forecast date."""
    return Study(spark, data).timeline


def published_projects(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the real, published projects with their attributes and planned duration in weeks."""
    return Study(spark, data, settings).published_projects


def project_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job with its label, project attributes and project milestone as of the job's start."""
    study = Study(spark, data, settings)
    jobs = stage(study.jobs, "jobs")
    return table.with_project_features(jobs, study.project_days(jobs)).select(
        *table.PROJECT_FEATURES
    )


def latest_snapshot(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the latest full snapshot of the staff directory."""
    return users.select_latest_snapshot(Tables(spark, data).read("user_snapshots"))


def user_skill_sets(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the skills and job classes of all users with an allocation, including those not in the directory."""
    return users.build_skill_sets(Tables(spark, data).read("user_allocations"))


def current_user_profiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the latest staff directory snapshot with each user's skills and job classes."""
    return Study(spark, data).profiles


def active_user_profiles(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current profiles of users who ran a job on the configured log dates."""
    study = Study(spark, data, settings)
    return users.filter_to_job_owners(
        study.profiles, aliases.assign_projects(study.eligible_runs, study.routes)
    )


def runtime_moving_average(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily mean runtime per project and user, and its moving average over recent active days."""
    daily_means = history.compute_daily_means(
        Study(spark, data, settings, details=["start_time"]).jobs
    )
    return history.with_moving_average(daily_means, settings.history_days)


def user_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job with its owner's current profile, skills and recent average runtime in the project."""
    study = Study(
        spark,
        data,
        settings,
        details=["start_time", "submit_time_gmt", "job_mem_usage"],
    )
    jobs = stage(study.jobs, "jobs")
    return table.with_day_features(
        jobs, stage(study.user_days(jobs), "user-days")
    ).select(*table.USER_FEATURES)


def prior_moving_average(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job with its owner's average runtime over prior days only, to avoid target leakage."""
    study = Study(spark, data, settings, details=["start_time"])
    jobs = stage(
        study.jobs.select("row_sha2", *history.USER_DAY_KEY, "job_run_time"), "jobs"
    )
    joined = lookup_join(
        jobs, ensure_size_stats(study.averages(jobs), "averages"), history.USER_DAY_KEY
    )
    return joined.select(
        "row_sha2", *history.USER_DAY_KEY, "n_days", "prior_average"
    ).fillna({"n_days": 0})


def previous_run_estimates(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate each finished run's runtime from the user's last two runs in the same queue as of submission."""
    return history.estimate_from_previous_runs(Study(spark, data).runs)


def profiles_at_submission(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each job to its owner's latest directory record as of submission."""
    study = Study(spark, data, settings, details=["submit_time_gmt"])
    jobs = study.jobs.select("row_sha2", "user_name", "submit_time_gmt")
    return users.with_profile_at_submission(jobs, study.tables.read("user_snapshots"))


def parse_tool_usage(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse package usage records for the configured months into job, vendor and tool."""
    return tools.select_tool_usage(
        Tables(spark, data).read("tool_usage"), settings.usage_months
    )


def job_tool_sets(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's distinct tools and vendors from package usage in the configured months."""
    return Study(spark, data, settings).tool_sets


def tool_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job with its logged tools and vendors."""
    return Study(spark, data, settings, details=["job_cmd"]).jobs_with_tools.select(
        *table.TOOL_FEATURES
    )


def feature_table(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's project, user and tool features, with runtime outliers removed and defaults filled."""
    return Study(spark, data, settings).feature_table


def feature_table_by_description(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table with description as the only join key, so rows fan out when users share one."""
    study = Study(spark, data, settings)
    return study.clean(table.merge_by_description(study.featured_jobs))


def temporal_split(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split jobs into train (finished before the latest start date) and test (started on that date)."""
    study = Study(spark, data, settings, SPLIT_DETAILS)
    columns = ("job_description", "user_name", *SPLIT_DETAILS, "target_runtime")
    jobs = stage(study.clean(study.jobs).select("row_sha2", *columns), "jobs")
    split_date = split.latest_start_date(jobs)
    log_summary("split", split.count_splits(jobs, split_date))
    return split.split_by_date(jobs, split_date).select(
        "split", "row_sha2", "split_date", "segment", *columns
    )


def split_sizes(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count train, test and unused jobs, per queue segment and overall."""
    study = Study(spark, data, settings, SPLIT_DETAILS)
    jobs = stage(study.clean(study.jobs).select(*SPLIT_DETAILS), "jobs")
    return split.count_splits(jobs, split.latest_start_date(jobs))


def recent_submissions(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return jobs submitted in the days before ``settings.now`` by users with a known city, by half-hour slot."""
    study = Study(spark, data, settings, details=["submit_time_gmt"])
    jobs_with_site = local_time.with_site(
        study.jobs, study.tables.read("user_snapshots")
    )
    recent_jobs = local_time.select_recent(
        jobs_with_site, settings.now, settings.recent_days
    )
    columns = (
        "row_sha2",
        "project_name",
        "user_name",
        "job_description",
        *local_time.SITE_COLUMNS,
        "submit_slot",
    )
    # Including the hash in the sort key lets Spark split a skewed slot across partitions.
    return recent_jobs.select(*columns).orderBy("submit_slot", "row_sha2")


def local_submit_times(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each job's submit time to its owner's time zone and classify it by office hours."""
    study = Study(spark, data, settings, details=["submit_time_gmt"])
    jobs_with_site = local_time.with_site(
        study.jobs, study.tables.read("user_snapshots")
    )
    return local_time.with_local_time(
        jobs_with_site, study.tables.read("city_zones")
    ).select(
        "row_sha2",
        "user_name",
        *local_time.SITE_COLUMNS,
        "submit_time_gmt",
        "timezone",
        "local_time",
        "office_hours",
    )
