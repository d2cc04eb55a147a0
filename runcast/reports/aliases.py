"""Reports on project names and aliases that cause unresolved or double-counted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    size,
    trim,
)

from runcast.features.aliases import has_project_id_length
from runcast.features.runs import deduplicate_runs, project_prefix
from runcast.functions.aggregates import sorted_set
from runcast.functions.text import lower_case
from runcast.operators.components import connected_components
from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.sources.scratch import stage


def find_conflicts(alias_map: DataFrame, eligible_runs: DataFrame) -> DataFrame:
    """Return the aliases that are shared, look like a project id or contain a dot, with their run counts."""
    flags = {
        "is_shared": size("project_ids") > 1,
        "looks_like_id": has_project_id_length(project_prefix("alias")),
        "has_dot": col("alias").contains("."),
    }
    conflicts = (
        alias_map.filter("alias IS NOT NULL")
        .groupBy("alias")
        .agg(sorted_set("project_id").alias("project_ids"))
        .withColumns(flags)
        .filter(" OR ".join(flags))
    )
    run_counts = eligible_runs.groupBy(col("project_name").alias("alias")).agg(
        count_distinct("row_sha2").alias("n_runs")
    )
    return conflicts.join(run_counts, "alias", "left").fillna({"n_runs": 0})


def find_unresolved(
    eligible_runs: DataFrame, project_lookup: DataFrame, alias_map: DataFrame
) -> DataFrame:
    """Return unresolved project names, suggesting the ids whose aliases match after lowercasing and trimming."""
    unresolved = (
        deduplicate_runs(
            eligible_runs.filter(
                ~has_project_id_length("project_prefix").eqNullSafe(True)
            )
        )
        .groupBy("project_name")
        .agg(count("*").alias("n_runs"), count_distinct("user_name").alias("n_users"))
        .join(
            project_lookup.filter("project_id IS NOT NULL")
            .select("project_name")
            .distinct(),
            "project_name",
            "left_anti",
        )
    )
    candidate_aliases = array(
        *(
            trim(lower_case(column))
            for column in (col("project_name"), project_prefix())
        )
    )
    return (
        unresolved.withColumn("alias", explode(array_distinct(candidate_aliases)))
        .join(alias_map, "alias", "left")
        .groupBy("project_name", "n_runs", "n_users")
        .agg(sorted_set("project_id").alias("suggested_ids"))
    )


def group_families(alias_map: DataFrame) -> DataFrame:
    """Label each project with the minimum id and the size of its connected component in the shared-alias graph.

    Projects that share an alias are linked to the one with the lowest id rather than pairwise, which keeps the edge
    count linear in the size of the alias map.
    """
    project_aliases = stage(alias_map.filter("project_id IS NOT NULL"), "alias-map")
    min_project_ids = ensure_size_stats(
        project_aliases.groupBy("alias").agg(F.min("project_id").alias("first_owner")),
        "first-owners",
    )
    edges = lookup_join(
        project_aliases, min_project_ids, ["alias"], spread_by="project_id"
    )
    components = connected_components(
        edges.selectExpr("project_id AS a", "first_owner AS b")
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("n_projects")
    )
    members = lookup_join(
        components,
        ensure_size_stats(families, "families"),
        ["component"],
        spread_by="node",
    )
    return (
        project_aliases.select("project_id")
        .distinct()
        .join(members.withColumnRenamed("node", "project_id"), "project_id", "left")
        .selectExpr(
            "project_id",
            "coalesce(family_id, project_id) AS family_id",
            "coalesce(n_projects, 1) AS n_projects",
        )
    )
