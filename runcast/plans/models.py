"""Queries that encode features, train the runtime models and evaluate them on the held-out day.

When ``store`` is set, training checkpoints its trees to the ``fits`` subfolder. An interrupted fit resumes from the
checkpoint when it is rerun on the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runcast.concurrency import run_concurrently
from runcast.features.split import (
    BATCH,
    MEDIUM,
    SHORT,
    count_splits,
    select_test_rows,
    split_by_date,
    select_train_rows,
)
from runcast.models import metrics
from runcast.models.effects import summarise_effects
from runcast.models.encoders import BinaryEncoder, OrderedTargetEncoder, code_column
from runcast.models.forecaster import Forecaster
from runcast.models.inputs import FEATURES
from runcast.models.limits import predict_limits
from runcast.models.preparation import fit_encoders
from runcast.models.runtime_model import RuntimeModel, fit_models, predict, read_nodes
from runcast.models.specs import (
    ModelSpec,
    all_specs,
    leak_free_spec,
    queue_specs,
    unified_spec,
)
from runcast.models.stages import PIPELINE_INPUT, ToolTagging, unified_pipeline
from runcast.operators.frames import union_all
from runcast.plans.study import MODEL_INPUT_COLUMNS, Study, model_details
from runcast.reporting import LOGGER, log_summary
from runcast.reports.queues import replay_schedules
from runcast.settings import DEFAULTS, Settings
from runcast.sources.databases import named_tables
from runcast.sources.scratch import new_folder, stage
from runcast.sources.tables import Inputs
from runcast.trees.training import warm_up_workers

_SCORED_JOB_COLUMNS = ("row_sha2", "segment", "target_runtime")


def model_report(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end and return the test R-squared, RMSE and MAE of the unified and per-queue models."""
    study = Study(spark, data, settings)
    (models, predictions), _ = run_concurrently(
        spark,
        lambda: _fit_and_predict(study, all_specs(settings), store),
        lambda: log_summary(
            "split",
            count_splits(study.clean(study.tooled_jobs), study.holdout.split_date),
        ),
    )
    return log_summary("scores", metrics.score_models(models, predictions))


def model_input(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typed, model-ready features and label of every train and test job."""
    return Study(spark, data, settings).holdout.prepared.select(*MODEL_INPUT_COLUMNS)


def binary_encoded_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model input with binary-encoded categorical features, fitting the encoder on the training set."""
    holdout = Study(spark, data, settings).holdout
    encoder = BinaryEncoder.fit(holdout.train, FEATURES.categorical)
    encoded_columns = [
        encoder.digits(name).alias(name) for name in FEATURES.categorical
    ]
    return encoder.transform(holdout.model_rows).select(
        "split", "row_sha2", *encoded_columns, *FEATURES.numeric, "log_target"
    )


def target_encoded_features(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model input with ordered target encoding of categorical features, excluding each job's own label."""
    holdout = Study(spark, data, settings).holdout
    encoder, train = OrderedTargetEncoder.fit_transform(
        holdout.train, FEATURES.categorical
    )
    encoded_columns = [
        col(code_column(name)).alias(name) for name in FEATURES.categorical
    ]
    encoded = train.unionByName(encoder.transform(holdout.test))
    return encoded.select(
        "split", "row_sha2", *encoded_columns, *FEATURES.numeric, "log_target"
    )


def queue_category_codes(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each per-queue model's category-to-code mapping, which is needed to interpret its tree splits.

    The batch queue uses target statistics. The other queues use ordinals and split on their binary digits.
    """
    specs = list(queue_specs(settings).values())
    encoders, _ = fit_encoders(specs, Study(spark, data, settings).holdout.train)
    segments = (lit(spec.segment).alias("segment") for spec in specs)
    return union_all(
        encoder.listing().select(segment, "*")
        for segment, encoder in zip(segments, encoders.values())
    )


def baseline_metrics(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the R-squared, RMSE and MAE of three baseline predictors for comparison with the models."""
    holdout = Study(spark, data, settings).holdout
    return metrics.score_baselines(holdout.train, holdout.test)


def unified_tree_model(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict runtimes for held-out jobs using a single regression tree for all queues."""
    return _reported_predictions(Study(spark, data, settings), unified_spec(settings))


def batch_queue_model(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Predict runtimes for held-out batch-queue jobs using boosted trees on target-encoded features."""
    return _reported_predictions(
        Study(spark, data, settings), queue_specs(settings)[BATCH], store=store
    )


def medium_queue_model(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Predict runtimes for held-out medium-queue jobs using dropout-boosted trees (DART) trained on log runtime."""
    return _reported_predictions(
        Study(spark, data, settings), queue_specs(settings)[MEDIUM], store=store
    )


def short_queue_model(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Predict runtimes for held-out short-queue jobs using dropout-boosted trees (DART) trained on raw seconds."""
    return _reported_predictions(
        Study(spark, data, settings), queue_specs(settings)[SHORT], store=store
    )


def prior_history_model(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict runtimes using the unified tree without the two features that cause target leakage."""
    return _reported_predictions(
        Study(spark, data, settings), leak_free_spec(settings), "prior_average"
    )


def runtime_limit_model(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the 90th-percentile runtime for each held-out job, for use as a scheduler limit."""
    holdout = Study(spark, data, settings).holdout
    return predict_limits(leak_free_spec(settings), holdout.train, holdout.test).select(
        *_SCORED_JOB_COLUMNS, "runtime_limit"
    )


def model_errors_by_tool(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the unified tree's test errors by inferred tool set and segment to show where it is unreliable."""
    _, predictions = _fit_and_predict(
        Study(spark, data, settings), [unified_spec(settings)]
    )
    return metrics.break_down_errors(predictions, ["tool_extracted", "segment"])


def pooled_model_comparison(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Compare the unified model with the per-queue models on the same held-out jobs, per segment and pooled."""
    return metrics.compare_approaches(
        *_fit_and_predict(Study(spark, data, settings), all_specs(settings), store)
    )


def queue_model_trees(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Publish the three per-queue models and return all their tree nodes from the saved node table.

    Each node records its training job count, the mean residual at the time its tree was fitted, and the squared error
    around that mean. A leaf adds its mean residual, scaled by the tree's ``weight``, to the segment's mean label. Each
    call publishes a ``forecaster`` to a new timestamped folder under ``store``. The saved node table also includes the
    split conditions.
    """
    version_path = _publish_forecaster(Study(spark, data, settings), store)
    return read_nodes(spark, f"{version_path}/forecaster").drop("digit", "threshold")


def prediction_explanations(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Return the predicted runtime and per-feature contributions for each held-out job.

    Models are published as in `queue_model_trees`, and only the published artifacts are used. Contributions are added
    to ``base_value``, and are in seconds for the short queue and log seconds for the other queues.
    """
    explanations = _explain_held_out(Study(spark, data, settings), store)
    return explanations.select(
        *_SCORED_JOB_COLUMNS, "predicted_runtime", "base_value", "contributions.*"
    )


def feature_effects(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Summarise, per segment, each feature's effect on held-out predictions and how often it is the top contributor."""
    return summarise_effects(
        _explain_held_out(Study(spark, data, settings), store), ["segment"]
    )


def saved_model_scoring(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Save and reload the models and keyword dictionary, then score every job with its queue's model.

    Each call writes ``forecaster`` and ``predictions.parquet`` to a new timestamped folder under ``store``.
    """
    study = Study(spark, data, settings)
    version_path = _publish_forecaster(study, store)
    scored = Forecaster.load(spark, f"{version_path}/forecaster").predict(
        study.clean(study.featured_jobs)
    )
    predictions = scored.select(
        "row_sha2", "segment", "tool_extracted", "target_runtime", "predicted_runtime"
    )
    predictions.write.parquet(f"{version_path}/predictions.parquet")
    return spark.read.schema(predictions.schema).parquet(
        f"{version_path}/predictions.parquet"
    )


def new_run_scoring(
    spark: SparkSession,
    data: Inputs,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Score runs logged after the configured log days with a saved pipeline, returning features and predictions.

    Inputs are read through the catalog. Each call saves its pipeline to a new timestamped folder under ``store``.
    """
    with named_tables(spark, data) as table_names:
        study = Study(spark, table_names, settings)
        train = stage(
            select_train_rows(study.holdout.untagged).select(*PIPELINE_INPUT), "train"
        )
        pipeline = unified_pipeline(settings)
        new_runs = study.new_runs
    if train.isEmpty():
        null_predictor = SQLTransformer(
            statement="SELECT *, double(NULL) AS predicted_runtime FROM __THIS__"
        )
        pipeline.setStages([ToolTagging(settings.keywords), null_predictor])
    pipeline_path = f"{_new_version_path(spark, store)}/pipeline"
    pipeline.fit(train).save(pipeline_path)
    LOGGER.info("saved the pipeline in %s", pipeline_path)
    scored = PipelineModel.load(pipeline_path).transform(new_runs)
    return scored.select(
        "row_sha2", *FEATURES.names, "job_run_time", "predicted_runtime"
    )


def schedule_replay(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate wait times for held-out jobs scheduled by submission time, predicted runtime or actual runtime."""
    study = Study(spark, data, settings, model_details(settings))
    _, predictions = _fit_and_predict(study, [unified_spec(settings)])
    return replay_schedules(
        _stage_predictions(predictions, "cluster_name", "submit_time_gmt")
    )


def _new_version_path(spark: SparkSession, store: str | None) -> str:
    return (
        f"{store or new_folder(spark, 'models')}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )


def _fit_study_models(
    study: Study, specs: Sequence[ModelSpec], store: str | None
) -> list[RuntimeModel]:
    train, _ = run_concurrently(
        study.spark, lambda: study.holdout.train, lambda: warm_up_workers(study.spark)
    )
    return fit_models(specs, train, store=store and f"{store}/fits")


def _publish_forecaster(study: Study, store: str | None) -> str:
    """Fit the per-queue models, save them with the keyword dictionary as a new version, and return its path."""
    store = store or new_folder(study.spark, "models")
    models = _fit_study_models(study, list(queue_specs(study.settings).values()), store)
    version_path = _new_version_path(study.spark, store)
    Forecaster(study.holdout.tagger, study.settings.keywords, models).save(
        study.spark, f"{version_path}/forecaster"
    )
    LOGGER.info("saved the forecaster in %s", version_path)
    return version_path


def _explain_held_out(study: Study, store: str | None) -> DataFrame:
    forecaster = Forecaster.load(
        study.spark, f"{_publish_forecaster(study, store)}/forecaster"
    )
    return forecaster.explain(
        select_test_rows(
            split_by_date(study.clean(study.featured_jobs), study.holdout.split_date)
        )
    )


def _fit_and_predict(
    study: Study, specs: Sequence[ModelSpec], store: str | None = None
) -> tuple[list[RuntimeModel], DataFrame]:
    models = _fit_study_models(study, specs, store)
    return models, predict(models, study.holdout.test)


def _stage_predictions(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    return stage(
        predictions.select(*_SCORED_JOB_COLUMNS, *extra_columns, "predicted_runtime"),
        "predictions",
    )


def _reported_predictions(
    study: Study, spec: ModelSpec, *extra_columns: str, store: str | None = None
) -> DataFrame:
    models, predictions = _fit_and_predict(study, [spec], store)
    staged_predictions = _stage_predictions(predictions, *extra_columns, "model")
    log_summary("scores", metrics.score_models(models, staged_predictions))
    return staged_predictions.drop("model")
