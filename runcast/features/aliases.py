"""Resolve user-entered project strings to project ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from runcast.features.runs import deduplicate_runs, project_prefix
from runcast.functions.text import lower_case
from runcast.operators.frames import union_all
from runcast.operators.lookup import lookup_join

PROJECT_ID_LENGTH = 6


def has_project_id_length(text: Column | str) -> Column:
    """Check whether a string has the length of a project id."""
    return length(text) == PROJECT_ID_LENGTH


def build_alias_map(aliases: DataFrame, registry: DataFrame) -> DataFrame:
    """Return distinct ``(project_id, alias)`` pairs from the manual list and the registry, with aliases lowercased."""
    registered = registry.filter(
        has_project_id_length("project_id") & col("registered_name").rlike(r"\S")
    )
    all_aliases = aliases.unionByName(
        registered.withColumnRenamed("registered_name", "alias")
    )
    return all_aliases.select(
        "project_id", lower_case("alias").alias("alias")
    ).distinct()


def find_active_aliases(alias_map: DataFrame, discovery_runs: DataFrame) -> DataFrame:
    """Return the aliases of projects referenced by id in the given eligible runs."""
    active_ids = discovery_runs.filter(
        has_project_id_length("project_prefix")
    ).selectExpr("project_prefix AS project_id")
    return alias_map.join(active_ids.distinct(), "project_id", "left_semi")


def build_project_lookup(alias_map: DataFrame, active_aliases: DataFrame) -> DataFrame:
    """Build a ``(project_name, project_id)`` lookup table with one row per active alias and project it resolves to.

    An alias resolves to every project its prefix maps to (null if there are none), and also to the prefix itself
    if it looks like an id. Precomputing this means the runs need only one join. Matches come from an inner join
    because Spark can split its skewed partitions, and a single alias may map to very many projects.
    """
    names = (
        active_aliases.filter("alias IS NOT NULL")
        .selectExpr("alias AS project_name")
        .distinct()
    )
    prefixes = names.withColumn("alias", project_prefix())
    matched = prefixes.join(alias_map, "alias").select("project_name", "project_id")
    unmatched = prefixes.join(
        alias_map.select("alias").distinct(), "alias", "left_anti"
    )
    return union_all(
        [
            matched,
            unmatched.selectExpr("project_name", "string(NULL) AS project_id"),
            prefixes.filter(has_project_id_length("alias")).selectExpr(
                "project_name", "alias AS project_id"
            ),
        ]
    ).distinct()


def resolve_projects(eligible_runs: DataFrame, project_lookup: DataFrame) -> DataFrame:
    """Deduplicate runs and return one row per run and resolved project."""
    return assign_projects(
        deduplicate_runs(eligible_runs), project_lookup, count_keys_in=eligible_runs
    )


def assign_projects(
    eligible_runs: DataFrame,
    project_lookup: DataFrame,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Return each row once per resolved project, dropping rows with neither a project id nor an active alias."""
    joined = lookup_join(
        eligible_runs,
        project_lookup.withColumn("routed", lit(True)),
        ["project_name"],
        count_keys_in=count_keys_in,
    )
    project = when(col("routed"), col("project_id")).otherwise(col("project_prefix"))
    resolved = joined.filter(col("routed") | has_project_id_length("project_prefix"))
    return resolved.withColumn("project_name", project).drop(
        "log_date", "project_prefix", "project_id", "routed"
    )
