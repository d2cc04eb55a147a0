"""Specifications for the runtime models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runcast.features.split import BATCH, MEDIUM, SHORT
from runcast.models.encoders import BinaryEncoder, CategoryEncoder, OrderedTargetEncoder
from runcast.models.inputs import (
    FEATURES,
    LEAK_FREE_FEATURES,
    Features,
    TargetTransform,
)
from runcast.models.learners import LearnerSettings
from runcast.settings import Settings


@dataclass(frozen=True)
class ModelSpec:
    """A model's configuration. If ``segment`` is None, the model applies to all queues."""

    segment: str | None
    encoder: type[CategoryEncoder]
    learner: LearnerSettings
    target: TargetTransform
    features: Features = FEATURES


def unified_spec(settings: Settings) -> ModelSpec:
    """Return the spec for a single decision tree covering all queues."""
    return ModelSpec(None, BinaryEncoder, settings.tree, TargetTransform.LOG)


def leak_free_spec(settings: Settings) -> ModelSpec:
    """Return the spec for the unified tree using only features without target leakage."""
    return replace(
        unified_spec(settings),
        target=TargetTransform.LOG_EXACT,
        features=LEAK_FREE_FEATURES,
    )


def queue_specs(settings: Settings) -> dict[str, ModelSpec]:
    """Return a boosted model spec per segment. Short jobs span a narrow range, so their target is in raw seconds."""
    return {
        BATCH: ModelSpec(
            BATCH, OrderedTargetEncoder, settings.boosting, TargetTransform.LOG
        ),
        MEDIUM: ModelSpec(MEDIUM, BinaryEncoder, settings.dropout, TargetTransform.LOG),
        SHORT: ModelSpec(
            SHORT, BinaryEncoder, settings.dropout, TargetTransform.SECONDS
        ),
    }


def all_specs(settings: Settings) -> list[ModelSpec]:
    """Return the unified spec followed by the per-queue specs."""
    return [unified_spec(settings), *queue_specs(settings).values()]


def filter_by_segment(df: DataFrame, segment: str | None) -> DataFrame:
    """Return the rows in ``segment``, or all rows if it is None."""
    return df if segment is None else df.filter(col("segment") == segment)
