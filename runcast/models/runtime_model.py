"""Training, prediction, explanation and persistence for runtime models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runcast.concurrency import map_concurrently
from runcast.models.encoders import ENCODERS, CategoryEncoder, encode_groups
from runcast.models.groups import GROUP, value_by_group, with_segment_groups
from runcast.models.inputs import Features, TargetTransform
from runcast.models.learners import fit_ensemble
from runcast.models.preparation import prepare_training_data, tree_inputs
from runcast.models.specs import ModelSpec, filter_by_segment
from runcast.sources.filesystem import read_json, write_json
from runcast.trees.ensemble import NODE_COLUMNS, Ensemble, Scorer, make_group_scorer

UNIFIED = "unified"
_NODE_TABLE_SCHEMA = f"segment string, {NODE_COLUMNS}"


@dataclass(frozen=True)
class RuntimeModel:
    """A fitted encoder and tree ensemble that predict runtimes from prepared features."""

    segment: str | None
    features: Features
    target: TargetTransform
    encoder: CategoryEncoder
    ensemble: Ensemble
    n_train: int

    @classmethod
    def fit(
        cls,
        spec: ModelSpec,
        train_df: DataFrame,
        tasks: int = 0,
        store: str | None = None,
    ) -> RuntimeModel:
        """Fit a single model. See `fit_models`."""
        return fit_models([spec], train_df, tasks, store)[0]

    @property
    def name(self) -> str:
        """The model's segment, or ``unified`` if it has none."""
        return self.segment or UNIFIED

    def predict(self, df: DataFrame) -> DataFrame:
        """Filter to the model's segment and add ``predicted_runtime`` in seconds (null without training data)."""
        return predict([self], df, name_column=None)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain (error reduction); all zero if there are no splits."""
        gains = self.ensemble.removed_errors()
        return {
            name: gains.get(name, 0.0) / (sum(gains.values()) or 1)
            for name in self.features.names
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a single model. See `save_models`."""
        save_models(spark, [self], path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuntimeModel:
        """Load a model written by `save`."""
        (model,) = load_models(spark, path)
        return model


def fit_models(
    specs: Sequence[ModelSpec],
    train_df: DataFrame,
    tasks: int = 0,
    store: str | None = None,
) -> list[RuntimeModel]:
    """Prepare training data jointly for models with the same features, then fit their ensembles concurrently.

    ``tasks`` overrides the number of tasks per fit, which affects speed but not the fitted model. If ``store`` is set,
    trees are checkpointed there during training, and an interrupted fit resumes from them when rerun.
    """
    prepared = prepare_training_data(specs, train_df, tasks)
    ensembles = map_concurrently(
        train_df.sparkSession,
        lambda i: fit_ensemble(prepared[i].training, specs[i].learner, store),
        range(len(specs)),
    )
    return [
        RuntimeModel(
            spec.segment,
            spec.features,
            spec.target,
            encoder,
            ensemble,
            training_set.size,
        )
        for spec, (encoder, training_set), ensemble in zip(specs, prepared, ensembles)
    ]


def predict(
    models: Sequence[RuntimeModel], df: DataFrame, name_column: str | None = "model"
) -> DataFrame:
    """Return one row per input row and applicable model, with the model name and ``predicted_runtime``."""
    scored_df = with_scores(models, df, Scorer.value)
    new_cols = (
        {name_column: value_by_group({i: model.name for i, model in enumerate(models)})}
        if name_column
        else {}
    )
    new_cols["predicted_runtime"] = _prediction_to_seconds(models, col("_scores")[0])
    return scored_df.withColumns(new_cols).drop(GROUP, "_scores")


def explain(models: Sequence[RuntimeModel], df: DataFrame) -> DataFrame:
    """Return predictions with the model's ``base_value`` and a struct of per-feature ``contributions``.

    Both are on the scale of the training label, and together they sum to the raw prediction.
    """
    base_value = value_by_group(
        {i: model.ensemble.base for i, model in enumerate(models)}
    ).cast("double")
    contributions = {
        name: col("_scores")[i] for i, name in enumerate(models[0].features.names)
    }
    new_cols = {
        "predicted_runtime": _prediction_to_seconds(
            models, aggregate("_scores", base_value, lambda acc, x: acc + x)
        ),
        "base_value": base_value,
        "contributions": struct(
            *(contribution.alias(name) for name, contribution in contributions.items())
        ),
    }
    return (
        with_scores(models, df, Scorer.contributions)
        .withColumns(new_cols)
        .drop(GROUP, "_scores")
    )


def with_scores(
    models: Sequence[RuntimeModel],
    df: DataFrame,
    method: Callable[[Scorer, pa.Array], np.ndarray],
) -> DataFrame:
    """Assign rows to model groups and add a `Scorer` method's output as ``_scores``, scoring all models in one pass.

    If the models are variants sharing a segment and encoder, each row is encoded once and then replicated per model.
    """
    (features,) = {model.features for model in models}
    encoders = {group: model.encoder for group, model in enumerate(models)}
    scorers = {
        group: Scorer(model.ensemble, features.names)
        for group, model in enumerate(models)
        if model.n_train
    }
    score_udf = arrow_udf(make_group_scorer(scorers, method), "array<double>")
    segments = [model.segment for model in models]
    if len({(model.segment, model.encoder) for model in models}) == 1:
        encoded_df = with_segment_groups(
            encoders[0].transform(filter_by_segment(df, segments[0])), segments
        )
    else:
        encoded_df = encode_groups(with_segment_groups(df, segments), encoders)
    code_cols = set(encoded_df.columns) - {*df.columns, GROUP}
    return encoded_df.withColumn(
        "_scores", score_udf(GROUP, tree_inputs(features, encoders))
    ).drop(*code_cols)


def save_models(spark: SparkSession, models: Sequence[RuntimeModel], path: str) -> None:
    """Save models to a new directory: a shared node table, each model's encoder, and their metadata.

    The metadata is written last, so a partially written directory cannot be loaded.
    """
    records = [
        {"segment": model.name, **record}
        for model in models
        for record in model.ensemble.records()
    ]
    nodes = pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(_NODE_TABLE_SCHEMA))
    )
    spark.createDataFrame(nodes, _NODE_TABLE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/nodes.parquet"
    )
    map_concurrently(
        spark, lambda model: model.encoder.save(f"{path}/{model.name}"), models
    )
    metadata_by_model = {
        model.name: {
            "segment": model.segment,
            "features": vars(model.features),
            "target": model.target.value,
            "encoder": type(model.encoder).__name__,
            "mean_label": model.ensemble.base,
            "n_train": model.n_train,
        }
        for model in models
    }
    write_json(spark, f"{path}/models.json", metadata_by_model)


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table written by `save_models`.

    A row is routed to a node's even-numbered child if bit ``digit`` of the ``feature``'s code is set, or if its value
    or target statistic is at least ``threshold``. Otherwise it is routed to the odd-numbered child.
    """
    return spark.read.schema(_NODE_TABLE_SCHEMA).parquet(f"{path}/nodes.parquet")


def load_models(spark: SparkSession, path: str) -> list[RuntimeModel]:
    """Load models written by `save_models`. Trees are collected to the driver; the settings bound their size."""
    metadata_by_model = read_json(spark, f"{path}/models.json")
    records = read_nodes(spark, path).toArrow().to_pylist()
    return [
        RuntimeModel(
            metadata["segment"],
            Features(
                **{
                    feature_type: tuple(names)
                    for feature_type, names in metadata["features"].items()
                }
            ),
            TargetTransform(metadata["target"]),
            ENCODERS[metadata["encoder"]].load(spark, f"{path}/{name}"),
            Ensemble.from_records(
                metadata["mean_label"],
                (record for record in records if record["segment"] == name),
            ),
            metadata["n_train"],
        )
        for name, metadata in metadata_by_model.items()
    ]


def _prediction_to_seconds(
    models: Sequence[RuntimeModel], prediction: Column
) -> Column:
    return value_by_group(
        {
            group: model.target.to_seconds(prediction)
            for group, model in enumerate(models)
        }
    )
