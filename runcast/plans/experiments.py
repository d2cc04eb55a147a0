"""Queries that refit the models under different conditions to show what drives their accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from runcast.concurrency import map_concurrently
from runcast.features.split import (
    BATCH,
    select_test_rows,
    split_by_date,
    select_train_rows,
)
from runcast.models import experiments
from runcast.models.runtime_model import fit_models
from runcast.models.specs import all_specs, queue_specs, unified_spec
from runcast.operators.frames import create_literal_df
from runcast.plans.study import Holdout, Study
from runcast.settings import DEFAULTS, Settings
from runcast.sources.tables import Inputs

BACKTEST_DAYS = 3


def rolling_backtest(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the unified tree on the last three days, refitting the dictionary, encodings and tree for each."""
    study = Study(spark, data, settings)
    holdouts = study.holdouts(BACKTEST_DAYS)
    dfs_by_holdout = dict(zip(holdouts, study.model_rows(holdouts)))

    def evaluate_holdout(holdout: Holdout) -> dict:
        df = dfs_by_holdout[holdout]
        metrics = experiments.score_against_mean(
            unified_spec(settings), select_train_rows(df), select_test_rows(df)
        )
        return {"split_date": holdout.split_date, **metrics}

    return create_literal_df(
        spark,
        map_concurrently(spark, evaluate_holdout, holdouts),
        "split_date date, n_train long, n_test long, baseline_mae double, r2 double, rmse double, mae double",
    )


def feature_group_ablation(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much the tool, user, history, request and project features each contribute to the unified tree."""
    holdout = Study(spark, data, settings).holdout
    return experiments.ablate_feature_groups(
        unified_spec(settings), holdout.train, holdout.test
    )


def tree_tuning(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the unified tree's depth and leaf size, validating on the last training day to avoid test leakage."""
    holdout = Study(spark, data, settings).holdout
    validation_date = holdout.split_date and holdout.split_date - timedelta(days=1)
    tuning_df = split_by_date(holdout.train, validation_date)
    return experiments.tune_tree(
        unified_spec(settings),
        select_train_rows(tuning_df),
        select_test_rows(tuning_df),
    )


def boosting_learning_curve(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the batch-queue model's train and test error per boosting round, to help choose the number of trees."""
    holdout = Study(spark, data, settings).holdout
    return experiments.trace_learning_curve(
        queue_specs(settings)[BATCH], holdout.train, holdout.test
    )


def tree_shape_comparison(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the batch-queue model's holdout error with unconstrained and symmetric trees."""
    holdout = Study(spark, data, settings).holdout
    return experiments.compare_tree_shapes(
        queue_specs(settings)[BATCH], holdout.train, holdout.test
    )


def model_feature_importance(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by importance for each of the four models."""
    models = fit_models(all_specs(settings), Study(spark, data, settings).holdout.train)
    return experiments.rank_features(spark, models)
