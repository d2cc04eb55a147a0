"""Configurable date ranges, thresholds and hyperparameters."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any, Literal


@dataclass(frozen=True)
class RunRules:
    """Filters that select completed batch runs from the run log. Date ranges are inclusive."""

    log_days: tuple[date, date] = (date(2024, 1, 1), date(2024, 1, 4))
    discovery_days: tuple[date, date] = (date(2024, 1, 1), date(2024, 1, 2))
    clusters: tuple[str, ...] = ("east", "west")
    excluded_queues: tuple[str, ...] = ("interq", "spotq")
    desktop_prefix: str = "DCV"


@dataclass(frozen=True)
class KeywordRules:
    """Settings for mining the keyword dictionary. ``min_jobs`` and ``min_share`` are exclusive lower bounds.

    ``match`` selects the jobs that supply a tool's candidate keywords: jobs whose tool names contain every
    character of the tool's name (``characters``), or jobs that used the tool (``member``).
    """

    min_jobs: int = 200
    top_words: int = 25
    min_share: float = 0.85
    match: Literal["characters", "member"] = "characters"
    use_job_name: bool = False

    def __post_init__(self) -> None:
        if self.match not in ("characters", "member"):
            raise ValueError(
                f"match must be 'characters' or 'member', not {self.match!r}"
            )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a single regression tree, grown leaf-wise by highest gain. None disables a limit.

    Numeric features are discretized into up to ``max_bins`` bins (at most 256). Only the MLlib tree uses ``seed``.
    """

    max_depth: int = 10
    max_leaves: int | None = None
    min_leaf_rows: int = 50
    max_bins: int = 128
    seed: int = 7


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees, initialized with the mean label.

    If ``shrink_first_tree`` is False, the learning rate is not applied to the first tree.

    ``staggered`` trees share passes over the data (see `runcast.trees.staggering`). Otherwise trees are trained
    sequentially, which takes about four times as many passes at depth 6.

    A ``symmetric`` (oblivious) tree uses one split per level, chosen by total gain across the level's nodes. Each
    split is then based on all rows, which reduces overfitting. A node is not split if a child would be too small.
    """

    trees: int = 100
    learning_rate: float = 0.05
    shrink_first_tree: bool = True
    max_depth: int | None = 6
    max_leaves: int | None = None
    min_leaf_rows: int = 40
    max_bins: int = 64
    staggered: bool = True
    symmetric: bool = False

    def __post_init__(self) -> None:
        if self.staggered and (
            self.max_depth not in range(1, 9) or self.max_leaves is not None
        ):
            raise ValueError(
                "staggered trees need a max_depth from 1 to 8, and no max_leaves"
            )
        if self.symmetric and not self.staggered:
            raise ValueError(
                "symmetric trees grow level by level, so they must be staggered"
            )


@dataclass(frozen=True)
class DropoutSettings:
    """Hyperparameters for boosting with dropout (DART). ``skip_rate`` is the fraction of iterations without dropout."""

    trees: int = 50
    learning_rate: float = 0.1
    drop_rate: float = 0.1
    skip_rate: float = 0.0
    max_depth: int | None = None
    max_leaves: int | None = 31
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = 7


@dataclass(frozen=True)
class SubmissionSettings:
    """Hyperparameters for the ridge regression that predicts runtime at submission.

    Users, projects and words are hashed into ``hash_buckets`` weights; increase it if their cardinality is much
    higher. The solver warns if it does not converge within ``max_iterations``. ``prior_runs`` sets the
    regularization strength: a token seen in that many runs is shrunk to half its observed effect.
    """

    hash_buckets: int = 1 << 16
    max_iterations: int = 300
    tolerance: float = 1e-4
    prior_runs: float = 10


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a study."""

    runs: RunRules = RunRules()
    usage_months: tuple[date, date] = (date(2024, 1, 1), date(2024, 1, 31))
    # Product groups that contain no real engineering projects.
    excluded_product_groups: tuple[str, ...] = (
        "Support IT",
        "The Support IT",
        "The Demo Portfolio",
        "The Archive",
    )
    history_days: int = 7
    max_runtime_seconds: int = 28 * 24 * 3600
    now: datetime = datetime(2024, 1, 5)
    recent_days: int = 7
    # Number of hash buckets per batch in a keyed table. An upsert reads only the buckets that contain its keys.
    table_buckets: int = 16
    keywords: KeywordRules = KeywordRules()
    tree: TreeSettings = TreeSettings()
    boosting: BoostingSettings = BoostingSettings()
    dropout: DropoutSettings = DropoutSettings()
    submission: SubmissionSettings = SubmissionSettings()

    def changed(self, **overrides: Any) -> Settings:
        """Return a copy with overrides applied. Nested groups take a dict, e.g. ``changed(tree={"max_depth": 5})``."""
        return _apply_overrides(self, overrides)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file with one table per group, using defaults for omitted values."""
        with open(path, "rb") as file:
            return cls().changed(**tomllib.load(file))


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    unknown = set(overrides) - {field.name for field in fields(settings)}
    if unknown:
        raise ValueError(
            f"{type(settings).__name__} has no setting {', '.join(sorted(unknown))}"
        )
    values = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current) and isinstance(value, Mapping):
            values[name] = _apply_overrides(current, value)
        else:
            values[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **values)


DEFAULTS = Settings()
