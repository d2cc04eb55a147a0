"""Quantile-based runtime limits for a job scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, percentile_approx

from runcast.models.runtime_model import RuntimeModel
from runcast.models.specs import ModelSpec
from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage


def predict_limits(
    tree_spec: ModelSpec, train_df: DataFrame, jobs_df: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Fit a tree and add ``runtime_limit``, the ``coverage`` quantile of the training runtimes in each job's leaf.

    Per-leaf quantiles give tight limits to job types with stable runtimes and wide limits to those with high variance.
    """
    model = RuntimeModel.fit(tree_spec, train_df)
    quantile = percentile_approx(greatest("target_runtime", lit(0.0)), coverage).alias(
        "runtime_limit"
    )
    # The predicted value identifies the leaf, so it serves as the join key.
    limits_df = stage(
        model.predict(train_df).groupBy("predicted_runtime").agg(quantile),
        "leaf-limits",
    )
    return lookup_join(model.predict(jobs_df), limits_df, ["predicted_runtime"])
