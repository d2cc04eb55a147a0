"""Streaming queries that process all available log data and then return the stored result.

``store`` is the folder for a stream's checkpoint and tables. Rerunning with the same ``store`` processes only
new files. If it is omitted, each call starts with a fresh checkpoint in the scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runcast.features.aliases import resolve_projects, assign_projects
from runcast.features.jobs import JOB_KEY, RUN_IDENTITY_COLUMNS
from runcast.features.runs import select_eligible
from runcast.keywords.mining import job_text
from runcast.keywords.tagger import KeywordTagger
from runcast.plans.study import KEYWORD_DETAILS, Study
from runcast.settings import DEFAULTS, Settings
from runcast.sources.scratch import new_folder
from runcast.sources.tables import Inputs, Tables
from runcast.streaming import aggregates, sinks
from runcast.streaming.copies import deduplicate_run_stream
from runcast.streaming.estimates import ESTIMATE_SCHEMA, RunEstimator, fit_estimator
from runcast.streaming.moving_average import MovingAverageTable


def stream_resolved_runs(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Deduplicate incoming eligible runs, resolve their projects and append them to a table."""
    study = Study(spark, data, settings)
    folder = store or new_folder(spark, "stream")
    eligible_runs = select_eligible(study.tables.stream("job_runs"), settings.runs)
    resolved_runs = assign_projects(
        deduplicate_run_stream(eligible_runs),
        _load_route_snapshot(study, folder),
        count_keys_in=study.eligible_runs,
    )
    return sinks.append_rows(resolved_runs, folder)


def stream_job_runtimes(
    spark: SparkSession, data: Inputs, store: str | None = None
) -> DataFrame:
    """Upsert each job's run count, success count and runtime statistics as runs arrive."""
    runtimes = aggregates.job_runtimes(Tables(spark, data).stream("job_runs"))
    return sinks.upsert_rows(runtimes, JOB_KEY, store or new_folder(spark, "stream"))


def stream_submission_counts(
    spark: SparkSession, data: Inputs, store: str | None = None
) -> DataFrame:
    """Aggregate submission counts and requested slots and memory by 30-minute window, cluster and queue."""
    counts = aggregates.submission_counts(Tables(spark, data).stream("job_runs"))
    return sinks.upsert_rows(
        counts, aggregates.SLOT_KEY, store or new_folder(spark, "stream")
    )


def stream_job_tools(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Upsert each job's logged tools from the run and tool usage streams, and return jobs with both runs and tools."""
    tables = Tables(spark, data)
    jobs = aggregates.job_tools(
        tables.stream("job_runs"), tables.stream("tool_usage"), settings.runs
    )
    stored_jobs = sinks.upsert_rows(jobs, JOB_KEY, store or new_folder(spark, "stream"))
    return stored_jobs.filter("n_runs > 0 AND size(tool) > 0")


def stream_moving_average(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Incrementally update the moving-average runtime feature, correcting earlier days for late-arriving runs."""
    study = Study(spark, data, settings)
    folder = store or new_folder(spark, "stream")
    eligible_runs = select_eligible(study.tables.stream("job_runs"), settings.runs)
    runs = eligible_runs.select(
        *RUN_IDENTITY_COLUMNS, *JOB_KEY, "project_prefix", "start_time"
    )
    project_lookup = _load_route_snapshot(study, folder)
    averages = MovingAverageTable(
        spark, folder, settings.history_days, settings.table_buckets
    )
    sinks.process_batches(
        runs,
        folder,
        lambda batch, batch_name: averages.update(
            resolve_projects(batch, project_lookup), batch_name
        ),
    )
    return averages.read()


def stream_tool_tags(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Tag each incoming run with the tools inferred from its command, using a saved keyword dictionary."""
    study = Study(spark, data, settings, KEYWORD_DETAILS)
    folder = store or new_folder(spark, "stream")
    dictionary_path = sinks.get_or_create_snapshot(
        spark, folder, "keywords", lambda path: study.holdout.tagger.save(path)
    )
    tagger = KeywordTagger.load(spark, dictionary_path)
    runs = study.tables.stream("job_runs").select(
        "row_sha2", *JOB_KEY, job_text(settings.keywords).alias("text")
    )
    return sinks.append_batches(
        deduplicate_run_stream(runs),
        folder,
        lambda batch: tagger.tag(batch, col("text")),
        "row_sha2 string, job_description string, user_name string, tool_extracted string",
    )


def stream_runtime_estimates(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Predict each incoming run's runtime with a saved model, using only features available at submission time."""
    tables = Tables(spark, data)
    folder = store or new_folder(spark, "stream")
    runs = tables.read("job_runs")
    model_path = sinks.get_or_create_snapshot(
        spark, folder, "model", lambda path: fit_estimator(runs, settings, path)
    )
    estimator = RunEstimator(spark, model_path)
    estimates = estimator.estimate(tables.stream("job_runs"))
    return sinks.append_batches(
        estimates, folder, estimator.mark_training, ESTIMATE_SCHEMA
    )


def _load_route_snapshot(study: Study, folder: str) -> DataFrame:
    snapshot_path = sinks.get_or_create_snapshot(
        study.spark, folder, "routes", lambda path: study.routes.write.parquet(path)
    )
    return study.spark.read.schema("project_name string, project_id string").parquet(
        snapshot_path
    )
