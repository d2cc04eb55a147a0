"""Evaluation metrics for predicted versus actual runtimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from runcast.features.split import ALL_SEGMENTS, SEGMENTS, explode_segments
from runcast.models.inputs import NO_HISTORY
from runcast.models.runtime_model import UNIFIED, RuntimeModel
from runcast.operators.frames import create_literal_df


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))


def metric_columns() -> list[Column]:
    """Return ``n_test``, ``r2``, ``rmse`` and ``mae`` aggregates comparing ``predicted_runtime`` to ``target_runtime``.

    For constant targets, R-squared is 1 if the predictions are exact and 0 otherwise. Without predictions, all three
    metrics are null.
    """
    actual = col("target_runtime")
    error = col("predicted_runtime") - actual
    mse = avg(error * error)
    r2 = when(F.min(actual) == F.max(actual), (mse == 0).cast("double")).otherwise(
        1 - try_divide(mse, var_pop(actual))
    )
    return [
        count("*").alias("n_test"),
        r2.alias("r2"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    ]


def score_models(
    models: Sequence[RuntimeModel], predictions_df: DataFrame
) -> DataFrame:
    """Return the training size, test size and metrics per ``model``, including models with no predictions."""
    train_sizes = ({"model": model.name, "n_train": model.n_train} for model in models)
    models_df = create_literal_df(
        predictions_df.sparkSession, train_sizes, "model string, n_train long"
    )
    return models_df.join(
        predictions_df.groupBy("model").agg(*metric_columns()), "model", "left"
    ).fillna({"n_test": 0})


def score_by_segment(
    predictions_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Compute metrics per segment for the given ``values`` of ``key``, including ``all`` and empty segments."""
    pairs = [
        {key: value, "segment": segment}
        for value in values
        for segment in (*SEGMENTS, ALL_SEGMENTS)
    ]
    pairs_df = create_literal_df(
        predictions_df.sparkSession, pairs, f"{key} string, segment string"
    )
    metrics_df = predictions_df.groupBy(key, "segment").agg(*metric_columns())
    return pairs_df.join(metrics_df, [key, "segment"], "left").fillna({"n_test": 0})


def break_down_errors(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's metrics, mean signed error, and fraction of jobs that ran longer than predicted."""
    error = col("predicted_runtime") - col("target_runtime")
    return predictions_df.groupBy(*keys).agg(
        *metric_columns(),
        avg(error).alias("bias"),
        avg((error < 0).cast("double")).alias("overrun_share"),
    )


def score_baselines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Evaluate the mean, log-mean and moving-average baselines, per segment and overall."""
    means_df = (
        explode_segments(train_df)
        .groupBy("segment")
        .agg(
            avg("target_runtime").alias("train_mean"),
            exp(avg("log_target")).alias("log_mean"),
        )
    )
    has_history = col("train_mean").isNotNull() & (col("moving_average") != NO_HISTORY)
    predictors = ["train_mean", "log_mean", "moving_average"]
    predictions_df = (
        explode_segments(test_df)
        # Safe to broadcast: one row per segment, so at most four rows.
        .join(broadcast(means_df), "segment", "left")
        .withColumn(
            "moving_average",
            when(has_history, col("moving_average")).otherwise(col("train_mean")),
        )
        .unpivot(
            ["segment", "target_runtime"], predictors, "predictor", "predicted_runtime"
        )
    )
    return score_by_segment(predictions_df, "predictor", predictors)


def compare_approaches(
    models: Sequence[RuntimeModel], predictions_df: DataFrame
) -> DataFrame:
    """Compare the unified and per-queue models on the same rows, using only segments that had training data."""
    trained_segments = [
        model.segment for model in models if model.segment and model.n_train
    ]
    approach = when(col("model") == UNIFIED, "unified").otherwise("per_queue")
    comparable_df = predictions_df.filter(
        col("segment").isin(trained_segments)
    ).withColumn("approach", approach)
    return score_by_segment(
        explode_segments(comparable_df), "approach", ["unified", "per_queue"]
    )
