"""Experiments that measure how features and hyperparameters affect model accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode

from runcast.concurrency import map_concurrently
from runcast.models.groups import GROUP
from runcast.models.inputs import Features
from runcast.models.learners import LearnerSettings, fit_variant
from runcast.models.metrics import metric_columns, root_mean_square
from runcast.models.preparation import prepare_training_data
from runcast.models.runtime_model import RuntimeModel, with_scores
from runcast.models.specs import ModelSpec, filter_by_segment
from runcast.operators.frames import create_literal_df, fill_missing_groups
from runcast.trees.ensemble import Scorer

FEATURE_GROUPS = {
    "none": (),
    "tool": ("tool_extracted",),
    "user": ("user_name", "user_group", "user_skills"),
    "history": ("STDEV_runtime", "moving_average"),
    "request": ("queue_name", "cluster_name", "mem_req", "num_slots"),
    "project": (
        "project_name",
        "ifrs_type",
        "technology",
        "pf_level_6",
        "project_life_cycle",
        "project_mag_code",
        "milestone_code_mapping",
    ),
}


def score_against_mean(spec: ModelSpec, train: DataFrame, test: DataFrame) -> dict:
    """Fit a model and return its row counts and metrics, with the baseline MAE of predicting the training mean."""
    model = RuntimeModel.fit(spec, train)
    train_mean = (
        filter_by_segment(train, spec.segment).agg(avg("target_runtime")).first()[0]
    )
    baseline = avg(F.abs(col("target_runtime") - lit(train_mean))).alias("baseline_mae")
    return {
        "n_train": model.n_train,
        **model.predict(test).agg(baseline, *metric_columns()).first().asDict(),
    }


def ablate_feature_groups(
    spec: ModelSpec, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Refit a log-runtime model without each feature group in turn and return the test errors."""
    feature_sets = {
        group: spec.features.without(*names) for group, names in FEATURE_GROUPS.items()
    }
    scores = _score_variants(
        spec,
        [(features, spec.learner) for features in feature_sets.values()],
        train,
        test,
    )
    records = [
        {"left_out": group, "n_features": len(features.names), **score}
        for (group, features), score in zip(feature_sets.items(), scores)
    ]
    return create_literal_df(
        train.sparkSession,
        records,
        "left_out string, n_features int, n_train long, n_test long,"
        " baseline_log_rmse double, log_rmse double, mae double",
    )


def tune_tree(
    spec: ModelSpec,
    train: DataFrame,
    validation: DataFrame,
    depths: Sequence[int] = (5, 10, 15),
    leaf_sizes: Sequence[int] = (20, 50, 200),
) -> DataFrame:
    """Grid-search depth and leaf size, flagging the lowest validation error. Ties go to the simpler tree."""
    grid = [
        {"max_depth": depth, "min_leaf_rows": leaf_size}
        for depth, leaf_size in product(depths, leaf_sizes)
    ]
    variants = [(spec.features, replace(spec.learner, **params)) for params in grid]
    scores = _score_variants(spec, variants, train, validation)
    records = [
        {**params, **score, "n_fit": score["n_train"], "n_validation": score["n_test"]}
        for params, score in zip(grid, scores)
    ]
    best = min(
        (record for record in records if record["log_rmse"] is not None),
        key=lambda record: (
            record["log_rmse"],
            record["max_depth"],
            -record["min_leaf_rows"],
        ),
        default=None,
    )
    return create_literal_df(
        train.sparkSession,
        ({**record, "is_best": record is best} for record in records),
        "max_depth int, min_leaf_rows int, n_fit long, n_validation long,"
        " baseline_log_rmse double, log_rmse double, is_best boolean",
    )


def compare_tree_shapes(
    spec: ModelSpec, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compare a gradient-boosted log-runtime model's errors with per-node and per-level (symmetric) splits."""
    learners = {
        shape: replace(spec.learner, symmetric=shape == "symmetric")
        for shape in ("free", "symmetric")
    }
    scores = _score_variants(
        spec, [(spec.features, learner) for learner in learners.values()], train, test
    )
    return create_literal_df(
        train.sparkSession,
        ({"tree_shape": shape, **score} for shape, score in zip(learners, scores)),
        "tree_shape string, n_train long, n_test long, baseline_log_rmse double, log_rmse double, mae double",
    )


def trace_learning_curve(
    spec: ModelSpec, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return the train and test error of a gradient-boosted log-runtime model after each boosting round."""
    model = RuntimeModel.fit(spec, train)
    baseline_expr = root_mean_square(col("log_target") - lit(model.ensemble.base))
    n_test, baseline = (
        filter_by_segment(test, spec.segment).agg(count("*"), baseline_expr).first()
    )
    by_round = with_scores([model], test, Scorer.value_by_round).select(
        "log_target", posexplode("_scores")
    )
    test_rmse = dict(
        by_round.groupBy("pos")
        .agg(root_mean_square(col("log_target") - col("col")))
        .collect()
    )
    train_rmse = dict(enumerate(model.ensemble.training_errors()))
    common_fields = {
        "n_train": model.n_train,
        "n_test": n_test,
        "baseline_log_rmse": baseline,
    }
    records = [
        {
            "rounds": i + 1,
            **common_fields,
            "train_log_rmse": train_rmse.get(i),
            "test_log_rmse": test_rmse.get(i),
        }
        for i in range(spec.learner.trees)
    ]
    return create_literal_df(
        train.sparkSession,
        records,
        "rounds int, n_train long, n_test long, baseline_log_rmse double, train_log_rmse double, test_log_rmse double",
    )


def rank_features(spark: SparkSession, models: Sequence[RuntimeModel]) -> DataFrame:
    """Rank each model's features by importance (share of total split gain), breaking ties by name."""
    records = [
        {
            "model": model.name,
            "feature": feature,
            "importance": importance,
            "importance_rank": rank,
        }
        for model in models
        for rank, (feature, importance) in enumerate(
            sorted(model.importances().items(), key=lambda item: (-item[1], item[0])),
            start=1,
        )
    ]
    return create_literal_df(
        spark,
        records,
        "model string, feature string, importance double, importance_rank int",
    )


def _score_variants(
    spec: ModelSpec,
    variants: Sequence[tuple[Features, LearnerSettings]],
    train: DataFrame,
    test: DataFrame,
) -> list[dict]:
    """Fit model variants concurrently on the same binned rows, and score them all in one pass."""
    ((encoder, training),) = prepare_training_data([spec], train)
    with training.binned() as blocks:
        ensembles = map_concurrently(
            train.sparkSession,
            lambda variant: fit_variant(training, blocks, variant[1], variant[0].names),
            variants,
        )
    models = [
        RuntimeModel(
            spec.segment, spec.features, spec.target, encoder, ensemble, training.size
        )
        for ensemble in ensembles
    ]
    prediction = col("_scores")[0]
    label = col("log_target")
    errors = (
        with_scores(models, test, Scorer.value)
        .groupBy(GROUP)
        .agg(
            count("*").alias("n_test"),
            root_mean_square(label - lit(training.mean)).alias("baseline_log_rmse"),
            root_mean_square(label - prediction).alias("log_rmse"),
            avg(
                F.abs(spec.target.to_seconds(prediction) - col("target_runtime"))
            ).alias("mae"),
        )
    )
    scores = fill_missing_groups(
        errors, GROUP, range(len(models)), ["n_test"]
    ).collect()
    return [{"n_train": training.size, **score.asDict()} for score in sorted(scores)]
