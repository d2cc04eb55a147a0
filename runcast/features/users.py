"""User profile features from the staff directory and staffing allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from runcast.functions.aggregates import sorted_set_with_null
from runcast.operators.asof import asof_join
from runcast.sources.schemas import PROFILE_ATTRIBUTES

PROFILE_COLUMNS = (*PROFILE_ATTRIBUTES, "user_skills", "job_class")


def select_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest full snapshot of the staff directory. Users missing from it have left."""
    return snapshots.filter(
        col("ingestion_time") == snapshots.select(F.max("ingestion_time")).scalar()
    )


def build_skill_sets(allocations: DataFrame) -> DataFrame:
    """Collect the distinct skills and job classes for each user."""
    return allocations.groupBy("user_name").agg(
        sorted_set_with_null("skills").alias("user_skills"),
        sorted_set_with_null("job_classification").alias("job_class"),
    )


def build_current_profiles(snapshots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return users in the latest snapshot with their skills and job classes, both null if they have no allocations."""
    profiles = select_latest_snapshot(snapshots).join(
        build_skill_sets(allocations), "user_name", "left"
    )
    return profiles.select("user_name", *PROFILE_COLUMNS)


def filter_to_job_owners(profiles: DataFrame, jobs: DataFrame) -> DataFrame:
    """Keep the profiles of users with at least one job. Most staff never use the cluster."""
    return profiles.join(jobs.select("user_name").distinct(), "user_name", "left_semi")


def with_profile_at_submission(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the owner's most recently ingested directory record as of the job's submit time."""
    versions = snapshots.select("user_name", "ingestion_time", *PROFILE_ATTRIBUTES)
    return asof_join(
        jobs,
        versions,
        "user_name",
        at="submit_time_gmt",
        since="ingestion_time",
        row_id="row_sha2",
    )
