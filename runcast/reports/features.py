"""Reports on feature coverage, drift and predictive power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    var_pop,
    when,
)

from runcast.features.split import TEST, TRAIN
from runcast.models.inputs import Features
from runcast.operators.frames import unpivot_features, fill_missing_groups

# These features are rounded to six decimal places when counting distinct values.
_COMPUTED_FEATURES = ("STDEV_runtime", "moving_average")


def measure_coverage(jobs: DataFrame, max_runtime_seconds: int) -> DataFrame:
    """Count the jobs covered by each feature group, and the outliers, per start date and cluster."""
    coverage_columns = {
        "n_with_milestone": "milestone_forecast_date",
        "n_with_project": "has_project",
        "n_with_profile": "has_profile",
        "n_with_average": "moving_average",
        "n_with_tools": "tool",
    }
    return jobs.groupBy("start_time", "cluster_name").agg(
        count("*").alias("n_jobs"),
        *(count(column).alias(name) for name, column in coverage_columns.items()),
        count_if(col("target_runtime").isNull()).alias("n_no_target"),
        count_if(col("target_runtime") > max_runtime_seconds).alias("n_too_long"),
    )


def measure_drift(model_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the values unseen in training and compute the train/test total variation distance for each feature."""
    train_count = col(TRAIN)
    test_count = col(TEST)
    split_counts = [
        count_if(col("split") == name).alias(name) for name in (TRAIN, TEST)
    ]
    train_total, test_total = model_rows.agg(*split_counts).first()
    frequency_diff = F.abs(
        try_divide(train_count, lit(train_total))
        - try_divide(test_count, lit(test_total))
    )
    count_exprs = {
        "n_train_values": count_if(train_count > 0),
        "n_test_values": count_if(test_count > 0),
        "n_unseen_values": count_if(train_count == 0),
        "n_unseen_rows": F.sum(when(train_count == 0, test_count)),
    }
    drift = (
        unpivot_features(model_rows, ["split"], features)
        .groupBy("feature", "value")
        .agg(*split_counts)
        .groupBy("feature")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            _clip_to_one(F.sum(frequency_diff) / 2).alias("distance"),
        )
    )
    return fill_missing_groups(drift, "feature", features, list(count_exprs))


def measure_signal(train: DataFrame, features: Features) -> DataFrame:
    """Compute the fraction of variance in ``log_target`` explained by each feature individually.

    This is eta squared (between-group over total variance) for categorical features and the squared Pearson correlation
    for numeric features. Both are derived from two aggregates per feature value: the row count ``n``, and ``excess``,
    the sum of label deviations from the global mean.
    """
    label = col("log_target")
    n = col("n")
    deviation_sum = col("excess")
    global_stats = train.agg(
        *(avg(name).alias(name) for name in ("log_target", *features.numeric)),
        when(F.min(label) < F.max(label), var_pop(label) * count(label)).alias(
            "squares"
        ),
    ).first()

    def summarise_features(
        feature_type: str, feature_names: Sequence[str], explained_sum_squares: Column
    ) -> DataFrame:
        rounded_values = [
            when(col("feature") == name, F.round("value", 6))
            for name in feature_names
            if name in _COMPUTED_FEATURES
        ]
        n_values = count_distinct(coalesce(*rounded_values, "value"))
        explained_ratio = try_divide(
            when(n_values > 1, explained_sum_squares).otherwise(0.0),
            lit(global_stats.squares),
        )
        summary = (
            unpivot_features(train, ["log_target"], feature_names)
            .groupBy("feature", "value")
            .agg(
                count("*").alias("n"),
                F.sum(label - lit(global_stats.log_target)).alias("excess"),
            )
            .groupBy("feature")
            .agg(
                n_values.alias("n_values"),
                _clip_to_one(explained_ratio).alias("explained"),
            )
        )
        filled_summary = fill_missing_groups(
            summary, "feature", feature_names, ["n_values"]
        )
        return filled_summary.select(
            "feature", lit(feature_type).alias("kind"), "n_values", "explained"
        )

    feature_mean = coalesce(
        *(
            when(col("feature") == name, lit(global_stats[name]))
            for name in features.numeric
        )
    )
    centred_value = col("value") - feature_mean
    between_group_sum_squares = F.sum(deviation_sum * deviation_sum / n)
    regression_sum_squares = try_divide(
        F.sum(centred_value * deviation_sum) ** 2,
        F.sum(n * centred_value * centred_value),
    )
    return summarise_features(
        "categorical", features.categorical, between_group_sum_squares
    ).unionByName(
        summarise_features("numeric", features.numeric, regression_sum_squares)
    )


def _clip_to_one(ratio: Column) -> Column:
    """Cap a ratio at 1.0 to correct for floating-point summation error, preserving nulls."""
    return when(ratio > 1, 1.0).otherwise(ratio)
