"""Aggregate feature contributions across predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, count, count_if

from runcast.operators.frames import unpivot_features


def summarise_effects(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean, mean absolute value and range of ``contributions`` per group and feature.

    ``n_led`` counts the jobs for which the feature has the largest non-zero absolute contribution, including ties.
    Jobs without a prediction are not counted.
    """
    features = explanations.schema["contributions"].dataType.names
    max_abs = array_max(
        array(*(F.abs(col("contributions")[name]) for name in features))
    ).alias("_largest")
    contributions = unpivot_features(
        explanations.select(*keys, max_abs, "contributions.*"),
        [*keys, "_largest"],
        features,
    )
    value = col("value")
    return contributions.groupBy(*keys, "feature").agg(
        count(value).alias("n_jobs"),
        count_if((F.abs(value) == col("_largest")) & (value != 0)).alias("n_led"),
        avg(value).alias("mean_effect"),
        avg(F.abs(value)).alias("mean_abs_effect"),
        F.min(value).alias("min_effect"),
        F.max(value).alias("max_effect"),
    )
