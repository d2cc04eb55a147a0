"""Join project, user and tool features into the job feature table and clean the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from runcast.features.history import USER_DAY_KEY
from runcast.features.projects import MILESTONE_COLUMNS, PROJECT_DAY_KEY
from runcast.features.users import PROFILE_COLUMNS
from runcast.functions.text import NOT_MENTIONED
from runcast.operators.frames import get_shuffle_partitions
from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.operators.sieve import BloomFilter
from runcast.sources.schemas import PROJECT_ATTRIBUTES
from runcast.sources.scratch import stage

PROJECT_FEATURES = (
    "row_sha2",
    "project_name",
    "sub_str",
    "user_name",
    "user_group",
    "cluster_name",
    "job_description",
    "start_time_gmt",
    "finish_time_gmt",
    "start_time",
    "queue_name",
    "mem_req",
    "num_slots",
    "job_cmd",
    "job_run_time",
    "target_runtime",
    "STDEV_runtime",
    *MILESTONE_COLUMNS,
    *PROJECT_ATTRIBUTES,
    "project_length",
)
_JOB_IDENTITY_COLUMNS = ("row_sha2", "project_name", "user_name", "job_description")
_USER_ONLY_COLUMNS = (
    "submit_time_gmt",
    "job_mem_usage",
    *PROFILE_COLUMNS,
    "moving_average",
)
_TOOL_ONLY_COLUMNS = ("tool", "vendor")
USER_FEATURES = (*_JOB_IDENTITY_COLUMNS, *_USER_ONLY_COLUMNS)
TOOL_FEATURES = (*_JOB_IDENTITY_COLUMNS, "job_cmd", *_TOOL_ONLY_COLUMNS)
ALL_FEATURES = (*PROJECT_FEATURES, *_USER_ONLY_COLUMNS, *_TOOL_ONLY_COLUMNS)

# Defaults for missing values in the model input columns.
NUMBER_DEFAULTS = {"STDEV_runtime": 0.0, "mem_req": 0.0, "num_slots": 1}
DEFAULTED_CATEGORIES = (
    "user_name",
    "user_group",
    "queue_name",
    "ifrs_type",
    "technology",
    "pf_level_6",
    "project_life_cycle",
    "project_mag_code",
)
DEFAULTED_LISTS = ("user_skills", "milestone_code_mapping")

COMBINATIONS_PER_TASK = 1_000_000


def with_project_features(
    rows: DataFrame, project_days: DataFrame, spread_by: str = "row_sha2"
) -> DataFrame:
    """Add the milestone and project attributes for each row's project and start date."""
    return lookup_join(
        rows, project_days, PROJECT_DAY_KEY, spread_by=spread_by, match_nulls=True
    )


def build_user_day_features(averages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the user profile and averages per project, user and start date. Averages are null if any key is null."""
    keys_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in USER_DAY_KEY))
    masked_averages = [
        when(keys_not_null, col(name)).alias(name)
        for name in ("moving_average", "prior_average")
    ]
    user_days = averages.select(*USER_DAY_KEY, *masked_averages)
    return lookup_join(
        user_days,
        profiles.withColumn("has_profile", lit(True)),
        ["user_name"],
        spread_by="project_name",
    )


def with_day_features(
    jobs: DataFrame, user_days: DataFrame, count_keys_in: DataFrame | None = None
) -> DataFrame:
    """Add the features for each job's project, user and start date.

    Jobs with the same join key share these features, so they are assembled on the much smaller daily
    table and the jobs are joined only once.
    """
    return lookup_join(
        jobs, user_days, USER_DAY_KEY, match_nulls=True, count_keys_in=count_keys_in
    )


def drop_outliers(jobs: DataFrame, max_seconds: int) -> DataFrame:
    """Drop jobs whose mean runtime is null or exceeds ``max_seconds``."""
    return jobs.filter(col("target_runtime") <= max_seconds)


def fill_defaults(jobs: DataFrame) -> DataFrame:
    """Fill missing values with their defaults, skipping columns that are not in ``jobs``."""
    columns = set(jobs.columns)
    scalar_defaults = NUMBER_DEFAULTS | dict.fromkeys(
        DEFAULTED_CATEGORIES, NOT_MENTIONED
    )
    filled_arrays = {
        name: coalesce(name, array(lit(NOT_MENTIONED)))
        for name in DEFAULTED_LISTS
        if name in columns
    }
    return jobs.fillna(
        {name: value for name, value in scalar_defaults.items() if name in columns}
    ).withColumns(filled_arrays)


def merge_by_description(
    job_features: DataFrame, combinations_per_task: int = COMBINATIONS_PER_TASK
) -> DataFrame:
    """Join the three feature sets on description alone, which mixes features across users who share a description.

    A description shared by k users fans out to k^3 rows, so use this only to reproduce tables that were merged
    that way. Its jobs are salted into shards and the two narrow feature sets are replicated to every shard, so
    no single task has to write all rows of a hot description. Jobs with a unique description match only
    themselves and bypass the joins.
    """
    join_keys = ["job_description", "shard"]
    user_count = count("*")
    shard_count = least(
        user_count, ceil(F.pow(user_count, 3) / combinations_per_task)
    ).alias("shards")
    jobs_with_description = job_features.filter("job_description IS NOT NULL").select(
        *ALL_FEATURES
    )
    counts = jobs_with_description.groupBy("job_description").agg(
        user_count.alias("users"), shard_count
    )
    shared_keys = stage(counts.filter("users > 1").drop("users"), "shared-descriptions")
    bloom_filter = BloomFilter(shared_keys, ["job_description"])
    hot_keys = ensure_size_stats(shared_keys.filter("shards > 1"), "large-descriptions")
    jobs = lookup_join(
        stage(bloom_filter.passed(jobs_with_description), "sharing-jobs"),
        hot_keys,
        ["job_description"],
    ).fillna({"shards": 1})

    assigned_shard = pmod(xxhash64("row_sha2"), "shards").alias("shard")
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    # An explicit partition count stops Spark from coalescing partitions that are small before the joins fan out.
    merged = jobs.select(*PROJECT_FEATURES, assigned_shard).repartition(
        get_shuffle_partitions(jobs), *join_keys
    )
    for columns in (_USER_ONLY_COLUMNS, _TOOL_ONLY_COLUMNS):
        merged = merged.join(
            jobs.select("job_description", *columns, all_shards).hint("merge"),
            join_keys,
        )
    return merged.select(*ALL_FEATURES).unionByName(
        bloom_filter.held_back(jobs_with_description)
    )
