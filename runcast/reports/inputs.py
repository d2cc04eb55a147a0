"""Column profiles of the raw tables, and row counts dropped by each filter before modeling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from runcast.features.aliases import has_project_id_length
from runcast.features.runs import content_rules, project_prefix
from runcast.functions.aggregates import sum_or_zero
from runcast.functions.times import filed_between, log_date
from runcast.operators.frames import create_literal_df, union_all
from runcast.settings import RunRules

BLANK_PATTERN = r"\A[ \t\n\r]*+\z"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, blank and distinct counts for every column of every table.

    Each table is scanned once. Duplicate rows are pre-aggregated first, then duplicate values, so a
    skewed column costs no more than any other.
    """
    table_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{table_columns.index((table, column))}, string(`{column}`)"
            for column in df.columns
        )
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return distinct_rows.selectExpr(
            "copies", f"stack({len(df.columns)}, {stack_args}) AS (place, value)"
        )

    value, n_rows = col("value"), col("n_rows")
    counts = (
        union_all(unpivot_table(table, df) for table, df in tables.items())
        .groupBy("place", "value")
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_distinct_rows"))
        .groupBy("place")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum("n_distinct_rows").alias("n_distinct_rows"),
            F.sum(when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(when(value.rlike(BLANK_PATTERN), n_rows)).alias("n_blank"),
            count(value).alias("n_distinct"),
        )
    )
    column_lookup = create_literal_df(
        counts.sparkSession,
        (
            {"place": i, "table_name": table, "column_name": column}
            for i, (table, column) in enumerate(table_columns)
        ),
        "place int, table_name string, column_name string",
    )
    return column_lookup.join(counts, "place", "left").drop("place").fillna(0)


def filter_funnel(runs: DataFrame, routes: DataFrame, rules: RunRules) -> DataFrame:
    """Aggregate rows, runs and runtime seconds by log date and first failed rule (``kept`` if none fails)."""
    predicates = {"date_range": filed_between(*rules.log_days), **content_rules(rules)}
    failures = [
        when(~predicate.eqNullSafe(True), name)
        for name, predicate in predicates.items()
    ]
    outcome = coalesce(*failures, when(has_project_id_length(project_prefix()), "kept"))
    # Unresolved outcomes depend only on the project name, so pre-aggregate before the alias lookup.
    grain = ["log_date", "outcome", "project_name"]
    subtotals = (
        runs.select(
            "row_sha2",
            "job_run_time",
            log_date(),
            "project_name",
            outcome.alias("outcome"),
        )
        .withColumn("project_name", when(col("outcome").isNull(), col("project_name")))
        .groupBy("row_sha2", "job_run_time", *grain)
        .count()
        .groupBy(*grain)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_runs"),
            F.sum("job_run_time").alias("run_seconds"),
        )
    )
    alias_matches = routes.select(
        "project_name", lit("kept").alias("by_alias")
    ).distinct()
    return (
        subtotals.join(alias_matches, "project_name", "left")
        .groupBy(
            "log_date", coalesce("outcome", "by_alias", lit("project")).alias("outcome")
        )
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("n_rows", "n_runs", "run_seconds")
            )
        )
    )
