"""Project features: attributes and the planned stage as of a given date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    nullif,
    sort_array,
    struct,
)

from runcast.functions.aggregates import sorted_set
from runcast.operators.asof import daily_asof_join
from runcast.operators.lookup import lookup_join
from runcast.operators.ranking import first_per_group
from runcast.sources.schemas import PROJECT_ATTRIBUTES

PUBLISHED = "Published"
PLACEHOLDER_ID = "000000"
PROJECT_DAY_KEY = ("project_name", "start_time")
STAGE_COLUMN = "milestone_code_mapping"
MILESTONE_COLUMNS = ("milestone_forecast_date", STAGE_COLUMN, "design_revision_code")


def select_published(projects: DataFrame, excluded_groups: Sequence[str]) -> DataFrame:
    """Return the published version of each valid project, with its planned duration in whole weeks."""
    group = col("pf_product_group_name")
    is_valid = (
        (col("project_id") != PLACEHOLDER_ID)
        & group.isNotNull()
        & ~group.isin(list(excluded_groups))
    )
    return projects.filter((col("version_code") == PUBLISHED) & is_valid).selectExpr(
        "project_id",
        *PROJECT_ATTRIBUTES,
        "datediff(finish_date, start_date) div 7 AS project_length",
    )


def map_stages(plan: DataFrame, milestone_map: DataFrame) -> DataFrame:
    """Return each published plan item once per mapping row that matches its milestone or gate code.

    Unmatched items appear once, with a null stage. The two codes are looked up separately because an OR
    condition would force a nested loop join.
    """
    items = plan.filter(col("version_code") == PUBLISHED).dropna(
        how="all", subset=["milestone_code", "phase_gate_milestone_code"]
    )
    items = items.withColumn(
        "gate", nullif("phase_gate_milestone_code", "milestone_code")
    )
    stages = milestone_map.groupBy("milestone_code").agg(
        collect_list(struct(STAGE_COLUMN))[STAGE_COLUMN]
    )
    items = lookup_join(
        items,
        stages.toDF("milestone_code", "of_milestone"),
        ["milestone_code"],
        spread_by="project_id",
    )
    items = lookup_join(
        items, stages.toDF("gate", "of_gate"), ["gate"], spread_by="project_id"
    )
    return items.select(
        "project_id",
        "design_revision_code",
        "milestone_code",
        "phase_gate_milestone_code",
        "actual_date",
        "forecast_date",
        explode_outer(
            coalesce(concat("of_milestone", "of_gate"), "of_milestone", "of_gate")
        ).alias(STAGE_COLUMN),
    )


def deduplicate_stages(mapped_items: DataFrame) -> DataFrame:
    """Keep the plan item with the earliest forecast date per project, actual date and non-null stage."""
    return first_per_group(
        mapped_items.filter(col(STAGE_COLUMN).isNotNull()).drop(
            "milestone_code", "phase_gate_milestone_code"
        ),
        ["project_id", "actual_date", STAGE_COLUMN],
        [asc_nulls_last("forecast_date"), asc_nulls_last("design_revision_code")],
    )


def build_timeline(stages: DataFrame) -> DataFrame:
    """Collect the stages and design revisions for each project and forecast date."""
    return stages.groupBy("project_id", "forecast_date").agg(
        sort_array(collect_list(STAGE_COLUMN)).alias(STAGE_COLUMN),
        sorted_set("design_revision_code").alias("design_revision_code"),
    )


def milestones_by_day(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """For each project and start date in ``df``, return the latest milestone forecast on or before that date."""
    milestones = timeline.withColumnsRenamed(
        {"project_id": "project_name", "forecast_date": "milestone_forecast_date"}
    )
    project_days = df.select(*PROJECT_DAY_KEY).distinct()
    return daily_asof_join(
        project_days,
        milestones,
        "project_name",
        at="start_time",
        since="milestone_forecast_date",
    )


def build_project_day_features(
    df: DataFrame, timeline: DataFrame, published_projects: DataFrame
) -> DataFrame:
    """Return the milestone and project attributes for each project and start date in ``df``."""
    attributes = published_projects.withColumnRenamed(
        "project_id", "project_name"
    ).withColumn("has_project", lit(True))
    return milestones_by_day(df, timeline).join(attributes, "project_name", "left")
