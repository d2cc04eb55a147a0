"""Reporting queries for input data, features and cluster usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.features import local_time
from runcast.features.split import select_train_rows
from runcast.features.table import drop_outliers
from runcast.features.users import select_latest_snapshot
from runcast.models.inputs import FEATURES
from runcast.plans.study import KEYWORD_DETAILS, Study
from runcast.reports import aliases, features, inputs, queues, sketches, usage
from runcast.settings import DEFAULTS, Settings
from runcast.sources.schemas import MODEL_SOURCES
from runcast.sources.tables import Inputs, Tables


def input_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count null, blank and distinct values per column of the nine raw tables, failing on any schema violation."""
    tables = Tables(spark, data)
    return inputs.profile_columns(
        {name: tables.read_checked(name) for name in MODEL_SOURCES}
    )


def run_filter_funnel(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down all log rows by the first filter, if any, that excludes them from the model input."""
    study = Study(spark, data, settings)
    return inputs.filter_funnel(study.runs, study.routes, settings.runs)


def unresolved_project_names(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the project names that do not resolve to a project, with suggested project ids."""
    study = Study(spark, data, settings)
    return aliases.find_unresolved(study.eligible_runs, study.routes, study.alias_map)


def alias_conflicts(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the aliases that can cause double-counted or unresolved runs, with their run counts."""
    study = Study(spark, data, settings)
    return aliases.find_conflicts(study.alias_map, study.eligible_runs)


def project_alias_families(spark: SparkSession, data: Inputs) -> DataFrame:
    """Group projects that are connected by shared aliases, directly or transitively."""
    return aliases.group_families(Study(spark, data).alias_map)


def feature_coverage(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the jobs covered by each feature group, and the outliers, per day and cluster."""
    return features.measure_coverage(
        Study(spark, data, settings).featured_jobs, settings.max_runtime_seconds
    )


def category_drift(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure train/test drift and count the values unseen in training for each categorical feature."""
    return features.measure_drift(
        Study(spark, data, settings).holdout.model_rows, FEATURES.categorical
    )


def feature_signal(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fraction of variance in log runtime explained by each feature individually."""
    return features.measure_signal(Study(spark, data, settings).holdout.train, FEATURES)


def stage_compute_usage(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate compute usage by project and plan stage."""
    study = Study(spark, data, settings)
    return usage.usage_by_stage(study.resolved_runs, study.timeline)


def manager_usage_rollup(spark: SparkSession, data: Inputs) -> DataFrame:
    """Roll up cluster usage through the management hierarchy, including each person's direct and indirect reports."""
    tables = Tables(spark, data)
    return usage.usage_by_team(
        tables.read("job_runs"), select_latest_snapshot(tables.read("user_snapshots"))
    )


def tool_runtime_profile(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise training job runtimes by inferred tool set and queue segment, with exact quantiles."""
    holdout = Study(spark, data, settings, KEYWORD_DETAILS).holdout
    return usage.runtimes_by_tool(holdout.tag(select_train_rows(holdout.jobs)))


def office_hours_runtimes(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise runtimes and queue wait times by local submission time."""
    study = Study(
        spark,
        data,
        settings,
        details=["queue_name", "submit_time_gmt", "start_time_gmt"],
    )
    jobs = drop_outliers(study.jobs, settings.max_runtime_seconds)
    jobs_with_site = local_time.with_site(jobs, study.tables.read("user_snapshots"))
    return usage.runtimes_by_office_hours(
        local_time.with_local_time(jobs_with_site, study.tables.read("city_zones"))
    )


def cluster_occupancy(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the hourly mean and peak number of busy slots and waiting runs per cluster and queue."""
    return queues.measure_occupancy(Tables(spark, data).read("job_runs"))


def approx_runtime_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return approximate median and tail runtimes per cluster and queue, for setting queue and outlier limits."""
    return sketches.sketch_runtime_quantiles(Tables(spark, data).read("job_runs"))


def approx_category_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return approximate distinct counts of users, project names, commands and jobs, per log day and overall."""
    return sketches.sketch_distinct_counts(Tables(spark, data).read("job_runs"))
