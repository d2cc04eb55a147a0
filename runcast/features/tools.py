"""Tool and vendor features from each job's logged software usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runcast.features.jobs import JOB_KEY
from runcast.features.runs import has_structured_description
from runcast.functions.aggregates import sorted_set
from runcast.functions.text import split_part
from runcast.functions.times import filed_between


def parse_packages(usage: DataFrame) -> DataFrame:
    """Extract the job key, vendor and tool from usage rows whose package matches ``vendor-tool[-version]``."""
    return usage.filter(col("package").contains("-")).select(
        *JOB_KEY,
        split_part("package", "-", 1).alias("vendor"),
        split_part("package", "-", 2).alias("tool"),
    )


def select_tool_usage(usage: DataFrame, month_range: tuple[date, date]) -> DataFrame:
    """Return parsed usage rows within ``month_range`` whose description identifies a job."""
    return parse_packages(
        usage.filter(
            filed_between(*month_range, parts=("year", "month"))
            & has_structured_description()
        )
    )


def build_tool_sets(tool_usage: DataFrame) -> DataFrame:
    """Collect the distinct tools and vendors for each job."""
    return tool_usage.groupBy(*JOB_KEY).agg(
        sorted_set("tool").alias("tool"), sorted_set("vendor").alias("vendor")
    )


def with_tools(jobs: DataFrame, tool_sets: DataFrame) -> DataFrame:
    """Add each job's tool and vendor arrays. Both are null if the job has no logged usage or a null user.

    Both sides have just been aggregated by job key, so a sort-merge join needs no further shuffle.
    """
    return jobs.join(tool_sets.hint("merge"), list(JOB_KEY), "left")
