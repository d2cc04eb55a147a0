"""Filter the run log to completed batch runs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from runcast.functions.text import split_part
from runcast.functions.times import calendar_day, filed_between, log_date
from runcast.operators.ranking import first_per_group
from runcast.settings import RunRules

# Columns retained for each run in addition to its hash and project.
RUN_DETAIL_COLUMNS = (
    "sub_str",
    "user_name",
    "user_group",
    "cluster_name",
    "queue_name",
    "job_description",
    "job_name",
    "job_cmd",
    "submit_time_gmt",
    "start_time",
    "start_time_gmt",
    "finish_time_gmt",
    "job_run_time",
    "mem_req",
    "job_mem_usage",
    "num_slots",
)


def has_structured_description() -> Column:
    """Check whether the description has ``~``-delimited fields and therefore identifies a job."""
    return col("job_description").contains("~")


def is_successful() -> Column:
    """Check whether the run completed successfully."""
    return col("job_exit_status") == "DONE"


def project_prefix(column: str = "project_name") -> Column:
    """Extract the part of a project string before the first dot."""
    return substring_index(column, ".", 1)


def slot_count() -> Column:
    """Return the number of cores allocated to a run, defaulting to 1 if null."""
    return coalesce("num_slots", lit(1))


def slot_seconds() -> Column:
    """Return a run's compute usage as runtime multiplied by slot count."""
    return coalesce("job_run_time", lit(0)) * slot_count()


def content_rules(rules: RunRules) -> dict[str, Column]:
    """Return the filter conditions a run must satisfy, keyed by name. A null in a checked column fails the rule."""
    return {
        "description": has_structured_description(),
        "cluster": col("cluster_name").isin(list(rules.clusters)),
        "queue": col("queue_name").isNotNull()
        & ~col("queue_name").isin(list(rules.excluded_queues)),
        "job_name": ~col("job_name").startswith(rules.desktop_prefix),
        "status": is_successful(),
    }


def is_batch_work(rules: RunRules, waived: Sequence[str] = ()) -> Column:
    """Check whether a run satisfies all content rules except those in ``waived``."""
    return reduce(
        operator.and_,
        (
            condition
            for name, condition in content_rules(rules).items()
            if name not in waived
        ),
    )


def select_eligible(
    runs: DataFrame, rules: RunRules, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return batch runs logged within ``date_range`` (default ``rules.log_days``), parsed by `parse_runs`."""
    return parse_runs(
        runs.filter(
            filed_between(*(date_range or rules.log_days)) & is_batch_work(rules)
        )
    )


def parse_runs(runs: DataFrame) -> DataFrame:
    """Split each log row's project string and cast its start time to a date."""
    parsed = runs.withColumns(
        {
            "project_prefix": project_prefix(),
            "sub_str": coalesce(split_part("project_name", ".", 2), lit("")),
            "start_time": calendar_day("start_time"),
        }
    )
    return parsed.select(
        "row_sha2", log_date(), "project_name", "project_prefix", *RUN_DETAIL_COLUMNS
    )


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by hash. Rows with the same hash are duplicates, so an arbitrary one is kept."""
    return first_per_group(runs, ["row_sha2"], ["row_sha2"])
