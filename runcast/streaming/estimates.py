"""Streaming runtime predictions from a previously trained and saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runcast.features.runs import deduplicate_runs, is_batch_work
from runcast.functions.times import log_date
from runcast.models.submission import SubmissionModel
from runcast.settings import Settings
from runcast.streaming.copies import deduplicate_run_stream

ESTIMATE_SCHEMA = (
    "row_sha2 string, job_run_time long, in_training boolean, predicted_runtime double"
)


def fit_estimator(runs: DataFrame, settings: Settings, path: str) -> None:
    """Train on batch runs with a known runtime before the latest log date, then save the model and training run IDs."""
    max_date = runs.agg(F.max(log_date())).first()[0]
    train_df = runs.filter(
        is_batch_work(settings.runs)
        & (col("job_run_time") >= 0)
        & (log_date() < lit(max_date))
    )
    SubmissionModel.fit(deduplicate_runs(train_df), settings.submission).save(
        runs.sparkSession, path
    )
    train_df.select("row_sha2", log_date()).distinct().write.partitionBy(
        "log_date"
    ).parquet(f"{path}/training_runs")


class RunEstimator:
    """Scores runs using the model and training run IDs saved by `fit_estimator`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.model = SubmissionModel.load(spark, path)
        self.training_runs = spark.read.schema(
            "row_sha2 string, log_date date"
        ).parquet(f"{path}/training_runs")

    def estimate(self, runs: DataFrame) -> DataFrame:
        """Return a deduplicated stream of runs with their ``predicted_runtime``."""
        scored_df = self.model.predict(runs)
        return deduplicate_run_stream(
            scored_df.select(
                "row_sha2", log_date(), "job_run_time", "predicted_runtime"
            )
        )

    def mark_training(self, estimates: DataFrame) -> DataFrame:
        """Add the ``in_training`` flag. Partitions are pruned by log date, so a batch of new dates reads no data."""
        min_date, max_date = estimates.agg(F.min("log_date"), F.max("log_date")).first()
        train_df = self.training_runs.filter(
            col("log_date").between(lit(min_date), lit(max_date))
        )
        flagged_df = estimates.join(
            train_df.selectExpr("row_sha2", "true AS in_training"), "row_sha2", "left"
        )
        return flagged_df.fillna({"in_training": False})
