"""A runtime model for individual runs that uses only features available at submission time.

Run attributes are tokenised and hashed, and a ridge regression is fitted to the log runtime. Feature
hashing needs no vocabulary, so scoring is stateless and suitable for streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expm1,
    greatest,
    least,
    lit,
    log2,
    rint,
    transform,
)

from runcast.features.runs import project_prefix
from runcast.functions.text import extract_words
from runcast.models.inputs import log_seconds
from runcast.reporting import LOGGER
from runcast.settings import SubmissionSettings
from runcast.sources.filesystem import read_json, write_json
from runcast.sources.scratch import checkpoint

# Cap the exponent to avoid overflowing a double.
_MAX_EXPONENT = 709.0


@dataclass(frozen=True)
class SubmissionModel:
    """A ridge regression on submission-time features. ``regression`` is None if there was no training data."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls, runs_df: DataFrame, settings: SubmissionSettings = SubmissionSettings()
    ) -> SubmissionModel:
        """Fit on runs with a known ``job_run_time``."""
        features_df = _with_features(runs_df, settings.hash_buckets)
        train_df = checkpoint(
            features_df.select("features", log_seconds("job_run_time").alias("label"))
        )
        n_rows = train_df.count()
        if n_rows == 0:
            return cls(None)
        params = {"maxIter": settings.max_iterations, "tol": settings.tolerance}
        model = LinearRegression(
            regParam=settings.prior_runs / n_rows, standardization=False, **params
        ).fit(train_df)
        if model.summary.totalIterations >= settings.max_iterations:
            LOGGER.warning(
                "the submission model has not converged in %d iterations",
                settings.max_iterations,
            )
        return cls(model)

    def predict(self, runs_df: DataFrame) -> DataFrame:
        """Add ``predicted_runtime`` in seconds to a batch or streaming DataFrame of runs."""
        if self.regression is None:
            return runs_df.withColumn("predicted_runtime", lit(None).cast("double"))
        seconds = expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_EXPONENT)))
        scored_df = self.regression.transform(
            _with_features(runs_df, self.regression.numFeatures)
        )
        return scored_df.select(*runs_df.columns, seconds.alias("predicted_runtime"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.regression is not None:
            self.regression.save(f"{path}/regression")
        write_json(spark, f"{path}/model.json", {"fitted": self.regression is not None})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubmissionModel:
        """Load a model written by `save`."""
        is_fitted = read_json(spark, f"{path}/model.json")["fitted"]
        return cls(
            LinearRegressionModel.load(f"{path}/regression") if is_fitted else None
        )


def _with_features(runs_df: DataFrame, n_buckets: int) -> DataFrame:
    attributes = {
        "user": col("user_name"),
        "group": col("user_group"),
        "project": project_prefix(),
        "cluster": col("cluster_name"),
        "queue": col("queue_name"),
        "memory": rint(log2("mem_req")),
        "slots": col("num_slots"),
    }
    attribute_tokens = array(
        *(F.hash(lit(name), value) for name, value in attributes.items())
    )
    tokens_df = runs_df.withColumn(
        "tokens",
        concat(attribute_tokens, _word_tokens("job_cmd"), _word_tokens("job_name")),
    )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets, binary=True
    ).transform(tokens_df)


def _word_tokens(column: str) -> Column:
    return transform(
        extract_words(coalesce(column, lit(""))), lambda word: F.hash(lit(column), word)
    )
