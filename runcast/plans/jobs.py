"""Queries that transform the raw run log into jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.plans.study import Study
from runcast.settings import DEFAULTS, Settings
from runcast.sources.tables import Inputs


def eligible_runs(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return finished batch runs on the configured log dates, with their project strings parsed."""
    return Study(spark, data, settings).eligible_runs


def alias_map(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map each manually maintained alias and registered name, lowercased, to its project id."""
    return Study(spark, data).alias_map


def active_aliases(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the aliases of projects that eligible runs referenced by id on the discovery dates."""
    return Study(spark, data, settings).active_aliases


def alias_routes(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each active alias to the projects that its runs are attributed to."""
    return Study(spark, data, settings).routes


def resolved_runs(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per eligible run and project, resolved by id or active alias."""
    return Study(spark, data, settings).resolved_runs


def canonical_jobs(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per job: its longest run, with the count, mean and standard deviation of its runtimes."""
    return Study(spark, data, settings).jobs
