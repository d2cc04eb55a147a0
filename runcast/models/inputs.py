"""Feature and label definitions for the runtime models."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expm1, greatest, lit, log1p

from runcast.functions.text import NOT_MENTIONED, as_category

NO_HISTORY = -1.0


@dataclass(frozen=True)
class Features:
    """The input columns of a model."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, categorical first."""
        return (*self.categorical, *self.numeric)

    def without(self, *names: str) -> Features:
        """Return a copy without the named features."""
        return Features(
            tuple(name for name in self.categorical if name not in names),
            tuple(name for name in self.numeric if name not in names),
        )


FEATURES = Features(
    categorical=(
        "user_name",
        "user_group",
        "queue_name",
        "tool_extracted",
        "cluster_name",
        "project_name",
        "user_skills",
        "ifrs_type",
        "technology",
        "pf_level_6",
        "project_life_cycle",
        "project_mag_code",
        "milestone_code_mapping",
    ),
    numeric=("mem_req", "num_slots", "STDEV_runtime", "moving_average"),
)

# These categorical features vary per run. The others are determined by a job's project, user and day.
RUN_CATEGORIES = ("queue_name", "tool_extracted", "cluster_name")

# Excludes the standard deviation and moving average, which are computed from a job's own runs and leak the target.
LEAK_FREE_FEATURES = Features(
    FEATURES.categorical, ("mem_req", "num_slots", "prior_average")
)


class TargetTransform(Enum):
    """The transform applied to the training target, and its inverse back to seconds."""

    SECONDS = "seconds"
    # Fitted on ln(seconds + 1) but inverted with exp rather than expm1, so predictions are one second too high.
    LOG = "log"
    LOG_EXACT = "log_exact"

    @property
    def label(self) -> str:
        """The name of the label column."""
        return "target_runtime" if self is TargetTransform.SECONDS else "log_target"

    def to_seconds(self, prediction: Column) -> Column:
        """Convert a raw prediction to a runtime in seconds."""
        if self is TargetTransform.SECONDS:
            return prediction
        return exp(prediction) if self is TargetTransform.LOG else expm1(prediction)


def log_seconds(column: str) -> Column:
    """Return ln(seconds + 1), clamping negative durations to 0."""
    return log1p(greatest(column, lit(0)))


def prepare_features(df: DataFrame) -> DataFrame:
    """Prepare feature table rows for a model by converting lists to categories and filling null features.

    Also adds ``log_target`` if the label column is present.
    """
    history_defaults = {
        name: NO_HISTORY
        for name in ("moving_average", "prior_average")
        if name in df.columns
    }
    filled = df.fillna({"project_name": NOT_MENTIONED, **history_defaults})
    label = (
        {"log_target": log_seconds("target_runtime")}
        if "target_runtime" in df.columns
        else {}
    )
    return filled.withColumns(
        {name: as_category(name) for name in ("user_skills", "milestone_code_mapping")}
        | label
    )
