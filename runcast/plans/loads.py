"""Queries that update persisted tables and read back the results.

``store`` is the directory containing those tables. If omitted, each call starts from an empty scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.loads.feature_store import publish_features, summarise_published
from runcast.loads.job_table import JobTable
from runcast.loads.run_log import RunLog
from runcast.plans.study import Study
from runcast.settings import DEFAULTS, Settings
from runcast.sources.scratch import new_folder
from runcast.sources.tables import Inputs, Tables


def run_log_load(
    spark: SparkSession, data: Inputs, store: str | None = None
) -> DataFrame:
    """Load deduplicated valid runs by log date, quarantine runs with invalid times, and return daily row counts."""
    return RunLog(spark, store or new_folder(spark, "run-log")).load(
        Tables(spark, data).read_checked("job_runs")
    )


def feature_table_publish(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Write the feature table partitioned by start date and summarise each stored partition."""
    study = Study(spark, data, settings)
    output_dir = store or new_folder(spark, "features")
    return summarise_published(
        publish_features(
            study.feature_table, output_dir, count_days_in=study.tooled_jobs
        )
    )


def job_table_upsert(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Upsert runs from unprocessed log dates into the job runtime label table and return the updated table."""
    job_table = JobTable(
        spark,
        store or new_folder(spark, "job-table"),
        settings.runs,
        settings.table_buckets,
    )
    job_table.catch_up(Tables(spark, data).read("job_runs"))
    return job_table.read()
