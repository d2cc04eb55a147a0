"""Load raw run records into a clean log partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from runcast.features.runs import deduplicate_runs
from runcast.functions.aggregates import sum_or_zero
from runcast.functions.times import log_date
from runcast.sources.filesystem import is_folder
from runcast.sources.schemas import SCHEMAS
from runcast.sources.scratch import stage

DAY_COLUMNS = ("year", "month", "day")
MAX_DAYS_PER_TASK = 8
RUN_SCHEMA = SCHEMAS["job_runs"]
QUARANTINE_SCHEMA = StructType([*RUN_SCHEMA, StructField("reason", StringType())])


def rejection_reason() -> Column:
    """Return the first validation failure in a run's timestamps or runtime, or null for a valid run."""
    return (
        when(isnull("start_time_gmt"), "missing_start")
        .when(isnull("finish_time_gmt"), "missing_finish")
        .when(isnull("job_run_time"), "missing_runtime")
        .when(col("job_run_time") < 0, "negative_runtime")
        .when(col("finish_time_gmt") < col("start_time_gmt"), "finish_before_start")
    )


@dataclass(frozen=True)
class RunLog:
    """The clean run log and its quarantine table, stored in one folder."""

    spark: SparkSession
    folder: str

    def stored(self) -> DataFrame:
        """Read the deduplicated valid runs."""
        return self.spark.read.schema(RUN_SCHEMA).parquet(self._path("run_log"))

    def quarantined(self) -> DataFrame:
        """Read the deduplicated invalid runs, each with its rejection ``reason``."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            self._path("quarantine")
        )

    def load(self, raw_runs: DataFrame) -> DataFrame:
        """Overwrite both tables' partitions for the days in ``raw_runs`` and return daily reconciliation counts."""
        runs = raw_runs.withColumn("reason", rejection_reason())
        by_run = runs.groupBy(*DAY_COLUMNS, "row_sha2", "reason").count()
        by_day = by_run.groupBy(*DAY_COLUMNS).agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_runs"),
            count("reason").alias("n_bad"),
        )
        input_counts = stage(by_day, "received-days")
        days = input_counts.collect()

        valid_runs = deduplicate_runs(runs.filter("reason IS NULL")).select(
            *RUN_SCHEMA.names
        )
        invalid_runs = deduplicate_runs(runs.filter("reason IS NOT NULL")).select(
            *QUARANTINE_SCHEMA.names
        )
        # Each task writes one file per day it holds, so rebalance by day when that would produce many
        # small files. Unlike plain repartitioning, rebalancing still splits a skewed day.
        if len(days) > MAX_DAYS_PER_TASK:
            valid_runs = valid_runs.hint("rebalance", *DAY_COLUMNS)
        self._replace_days(
            "run_log",
            valid_runs,
            emptied=[day for day in days if day.n_bad == day.n_runs],
        )
        self._replace_days(
            "quarantine",
            invalid_runs.hint("rebalance", *DAY_COLUMNS),
            emptied=[day for day in days if not day.n_bad],
        )
        return self._account_for(input_counts)

    def _replace_days(self, table: str, df: DataFrame, emptied: list[Row]) -> None:
        writer = df.write.partitionBy(*DAY_COLUMNS).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._path(table))
        # Dynamic partition overwrite skips days with no incoming rows, so clear their stale data explicitly.
        for day in emptied:
            partition_path = "/".join(
                [
                    self._path(table),
                    *(f"{column}={day[column]}" for column in DAY_COLUMNS),
                ]
            )
            if is_folder(self.spark, partition_path):
                df.drop(*DAY_COLUMNS).filter(lit(False)).write.mode(
                    "overwrite"
                ).parquet(partition_path)

    def _account_for(self, input_counts: DataFrame) -> DataFrame:
        quarantined = (
            self.quarantined()
            .groupBy(*DAY_COLUMNS)
            .agg(count("*").alias("n_quarantined"))
        )
        stored = (
            self.stored()
            .groupBy(*DAY_COLUMNS)
            .agg(
                count("*").alias("n_stored"),
                sum_or_zero("job_run_time").alias("run_seconds"),
            )
        )
        counts = (
            input_counts.join(quarantined, list(DAY_COLUMNS), "left")
            .join(stored, list(DAY_COLUMNS), "left")
            .fillna(0)
        )
        n_duplicates = (col("n_rows") - col("n_runs")).alias("n_repeats")
        return counts.select(
            log_date(),
            "n_rows",
            n_duplicates,
            "n_quarantined",
            "n_stored",
            "run_seconds",
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
