"""Register the files in a data folder as tables in the session catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from runcast.sources.filesystem import qualify_path
from runcast.sources.scratch import new_folder
from runcast.sources.tables import Inputs, Tables

# Model input tables, grouped by source system.
DATABASES = {
    "scheduler": ("job_runs", "tool_usage"),
    "portfolio": (
        "project_aliases",
        "project_registry",
        "projects",
        "project_plan",
        "milestone_map",
    ),
    "staff": ("user_allocations", "user_snapshots"),
}


@contextmanager
def named_tables(spark: SparkSession, inputs: Inputs) -> Iterator[Mapping[str, str]]:
    """Yield a mapping of table names to locations, valid within the context.

    If ``inputs`` is a folder, its files are registered as external tables in temporary databases. Only the catalog
    entries are dropped on exit, so the files and any DataFrames that read them remain valid.
    """
    if not isinstance(inputs, str):
        yield inputs
        return
    source_tables = Tables(spark, inputs)
    suffix = uuid4().hex[:12]
    qualified_names = {}
    with ExitStack() as cleanup:
        for system, tables in DATABASES.items():
            database = f"{system}_{suffix}"
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {{folder}}",
                folder=new_folder(spark, system),
            )
            cleanup.callback(spark.sql, f"DROP DATABASE {database} CASCADE")
            for table in tables:
                qualified_names[table] = f"{database}.{table}"
                spark.catalog.createTable(
                    qualified_names[table],
                    qualify_path(spark, source_tables.location(table)),
                    "parquet",
                )
                if any(
                    column.isPartition
                    for column in spark.catalog.listColumns(qualified_names[table])
                ):
                    spark.catalog.recoverPartitions(qualified_names[table])
        yield qualified_names
