"""Regression tree learners: a single decision tree, gradient boosting, and boosting with dropout (DART).

All three start from the mean label and fit each tree to the residuals. They differ in how trees are weighted and in
which earlier trees are dropped during each round. For dropout see Rashmi and Gilad-Bachrach, "DART: Dropouts meet
Multiple Additive Regression Trees", 2015.
"""

from __future__ import annotations

import json
import random
from collections.abc import Collection
from contextlib import closing
from dataclasses import asdict
from hashlib import sha256

import numpy as np
from pyspark import RDD

from runcast.reporting import LOGGER
from runcast.settings import BoostingSettings, DropoutSettings, TreeSettings
from runcast.trees.blocks import Block
from runcast.trees.ensemble import Ensemble, Tree
from runcast.trees.growing import TreeGrower
from runcast.trees.journal import Journal
from runcast.trees.splits import CandidateSplits
from runcast.trees.staggering import grow_trees_pipelined
from runcast.trees.training import Residuals, TrainingSet

LearnerSettings = TreeSettings | BoostingSettings | DropoutSettings

TREES_PER_CHECKPOINT = 10


def fit_ensemble(
    training_set: TrainingSet, settings: LearnerSettings, store: str | None = None
) -> Ensemble:
    """Fit an ensemble using the learner selected by the type of ``settings``.

    If ``store`` is set, trees are saved there at each checkpoint, in a directory keyed by the data and settings.
    Rerunning the fit, optionally with more trees, resumes from them and gives the same result as an uninterrupted run.
    """
    if not training_set.size:
        return Ensemble(None)
    journal = store and Journal(
        training_set.rows.sparkSession,
        f"{store}/{_fit_fingerprint(training_set, settings)}",
    )
    trees = journal.read() if journal else []
    weights = _weights_by_round(settings)[-1]
    if trees:
        LOGGER.info("found %d trees in %s", len(trees), journal.folder)
    if len(trees) < len(weights):
        # Pipelined trees depend on the other trees in their batch, so an incomplete batch must be refitted.
        del trees[len(trees) - len(trees) % TREES_PER_CHECKPOINT :]
        with training_set.binned() as blocks:
            _add_trees(
                trees,
                training_set,
                blocks,
                settings,
                training_set.binning.features,
                journal,
            )
    return Ensemble(training_set.mean, tuple(trees[: len(weights)]), weights)


def fit_variant(
    training_set: TrainingSet,
    blocks: RDD[Block],
    settings: LearnerSettings,
    features: Collection[str],
) -> Ensemble:
    """Like `fit_ensemble`, but fit on a subset of the features, using ``blocks`` shared with other variants."""
    if not training_set.size:
        return Ensemble(None)
    _add_trees(trees := [], training_set, blocks, settings, features, None)
    return Ensemble(training_set.mean, tuple(trees), _weights_by_round(settings)[-1])


def build_dropout_schedule(settings: DropoutSettings) -> list[np.ndarray]:
    """Return a mask of the earlier trees to drop in each round. Adding trees does not change the existing masks."""
    rng, schedule = random.Random(settings.seed), []
    for tree_index in range(settings.trees):
        drop_rate = 0.0 if rng.random() < settings.skip_rate else settings.drop_rate
        schedule.append(
            np.array([rng.random() < drop_rate for _ in range(tree_index)], bool)
        )
    return schedule


def _weights_by_round(settings: LearnerSettings) -> list[tuple[float, ...]]:
    """Return the weights of the earlier trees in each round, followed by the final weights of all trees."""
    match settings:
        case TreeSettings():
            return [(), (1.0,)]
        case BoostingSettings():
            first_weight = settings.learning_rate if settings.shrink_first_tree else 1.0
            weights = (first_weight, *[settings.learning_rate] * settings.trees)
            return [weights[:n_trees] for n_trees in range(settings.trees + 1)]
        case DropoutSettings():
            # DART normalisation: the k dropped trees share their previous weight with the new tree.
            round_weights, current = [], np.zeros(0)
            for dropped in build_dropout_schedule(settings):
                round_weights.append(current * ~dropped)
                k = dropped.sum()
                current = np.append(
                    np.where(dropped, current * k / (k + 1), current),
                    settings.learning_rate / (k + 1),
                )
            return [tuple(weights.tolist()) for weights in (*round_weights, current)]
    raise TypeError(f"no learner takes {type(settings).__name__}")


def _add_trees(
    trees: list[Tree],
    training_set: TrainingSet,
    blocks: RDD[Block],
    settings: LearnerSettings,
    features: Collection[str],
    journal: Journal | None,
) -> None:
    """Fit the remaining trees and append them to ``trees`` in place."""
    round_weights = _weights_by_round(settings)
    splits = CandidateSplits(training_set.binning, features, settings.min_leaf_rows)
    with closing(
        Residuals(
            training_set, blocks, keep_leaves=isinstance(settings, DropoutSettings)
        )
    ) as residuals:
        grower = TreeGrower(residuals, splits, settings.max_depth, settings.max_leaves)
        for tree in trees:
            residuals.add(tree)
        residuals.weigh(round_weights[len(trees)])
        for batch_start in range(
            len(trees), len(round_weights) - 1, TREES_PER_CHECKPOINT
        ):
            if batch_start:
                residuals.checkpoint()
            weights = round_weights[-1][
                batch_start : batch_start + TREES_PER_CHECKPOINT
            ]
            if isinstance(settings, BoostingSettings) and settings.staggered:
                new_trees = grow_trees_pipelined(
                    residuals, splits, settings.max_depth, weights, settings.symmetric
                )
            else:
                new_trees = (grower.grow() for _ in weights)
            for tree in new_trees:
                trees.append(tree)
                residuals.add(tree)
                residuals.weigh(round_weights[len(trees)])
            if journal:
                journal.append(trees[batch_start:], batch_start)


def _fit_fingerprint(training_set: TrainingSet, settings: LearnerSettings) -> str:
    """Hash the data and settings that determine each tree. The tree count is excluded, as no tree depends on it."""
    payload = [
        type(settings).__name__,
        asdict(settings) | {"trees": None},
        training_set.digest,
        [*training_set.binning.tests],
    ]
    return sha256(json.dumps(payload).encode()).hexdigest()[:24]
