"""Compare the distributed tree learner with a greedy reference, and test resuming, saving and explaining models."""

import math
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col

from runcast.models import encoders, learners
from runcast.models.encoders import BinaryEncoder, OrderedTargetEncoder
from runcast.models.inputs import Features, TargetTransform
from runcast.models.learners import build_dropout_schedule, fit_ensemble, fit_variant
from runcast.models.preparation import prepare_training_data
from runcast.models.runtime_model import (
    RuntimeModel,
    explain,
    fit_models,
    load_models,
    predict,
    read_nodes,
    save_models,
)
from runcast.models.specs import ModelSpec
from runcast.settings import BoostingSettings, DropoutSettings, TreeSettings
from runcast.trees import growing
from runcast.trees.binning import Binning, Condition
from runcast.trees.blocks import route_to_leaves
from runcast.trees.splits import CandidateSplits
from runcast.trees.training import Residuals
from tests.building import make_df, collect_sorted

FEATURES = Features(("kind",), ("size", "load"))
SPEC = ModelSpec(
    None,
    BinaryEncoder,
    TreeSettings(max_bins=16, min_leaf_rows=1),
    TargetTransform.SECONDS,
    FEATURES,
)
LEARNERS = {
    "depth": TreeSettings(max_depth=5, min_leaf_rows=10),
    "leaves": BoostingSettings(
        4, 0.3, max_depth=None, max_leaves=12, min_leaf_rows=5, staggered=False
    ),
    "stumps": BoostingSettings(trees=4, learning_rate=0.5, max_depth=1),
    "dropout": DropoutSettings(trees=7, drop_rate=0.4, max_leaves=8),
}


def jobs(spark, rows):
    """Build a DataFrame from (kind, size, load, seconds) rows, with sequential IDs and three round-robin segments."""
    records = [
        (f"{n:05}", "abc"[n % 3], *row, math.log1p(abs(row[3])))
        for n, row in enumerate(rows)
    ]
    feature_schema = "kind string, size double, load double"
    label_schema = "target_runtime double, log_target double"
    return make_df(
        spark,
        records,
        f"row_sha2 string, segment string, {feature_schema}, {label_schema}",
    )


def random_rows(n_rows):
    rng = np.random.default_rng(3)
    kind = rng.integers(100, size=n_rows)
    size = rng.random(n_rows)
    load = rng.integers(5, size=n_rows) * 1.0
    seconds = (
        50 * (kind % 2)
        + 30 * (kind > 62)
        + np.exp(6 * size) * (load > 1)
        + 10 * rng.random(n_rows)
    )
    return list(
        zip(
            (f"kind{number:02}" for number in kind),
            size.tolist(),
            load.tolist(),
            seconds.tolist(),
        )
    )


ROWS = random_rows(1500)


@pytest.fixture(scope="module")
def training(spark):
    return prepare_training_data([SPEC], jobs(spark, ROWS), tasks=3)[0].training


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the training data."""
    calls, original_tally = [], Residuals.tally
    monkeypatch.setattr(
        Residuals, "tally", lambda *args: calls.append(1) or original_tally(*args)
    )
    return calls


def meets(condition):
    kinds, size, load, _ = map(np.array, zip(*ROWS))
    if condition.feature == "kind":
        return (
            np.unique(kinds, return_inverse=True)[1] + 1
        ) >> condition.digit & 1 == 1
    return {"size": size, "load": load}[condition.feature] >= condition.threshold


def grow_reference_tree(residuals, masks, settings):
    """Grow a tree by trying every split of every leaf at each step. Return nodes as (parent, row mask, depth)."""

    def squared_error(rows):
        return residuals[rows].var() * rows.sum()

    nodes, leaves = [(None, np.ones(len(residuals), bool), 0)], [0]
    while len(leaves) != settings.max_leaves:
        candidates = [
            (
                round(
                    squared_error(rows)
                    - squared_error(rows & mask)
                    - squared_error(rows & ~mask),
                    6,
                ),
                leaf,
                mask,
            )
            for leaf in leaves
            for _, rows, depth in [nodes[leaf]]
            for mask in masks
            if depth != settings.max_depth
            and min((rows & mask).sum(), (rows & ~mask).sum()) >= settings.min_leaf_rows
        ]
        gain, leaf, mask = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if gain <= 0:
            break
        _, rows, depth = nodes[leaf]
        leaves = [
            *(other for other in leaves if other != leaf),
            len(nodes),
            len(nodes) + 1,
        ]
        nodes += [(leaf, rows & ~mask, depth + 1), (leaf, rows & mask, depth + 1)]
    return nodes


@pytest.mark.parametrize("name", LEARNERS)
def test_nodes_match_greedy_reference_tree(training, name):
    settings = LEARNERS[name]
    labels = np.array([row[3] for row in ROWS])
    ensemble = fit_ensemble(training, settings)
    masks = list(map(meets, training.binning.tests))
    schedule = (
        build_dropout_schedule(settings)
        if name == "dropout"
        else [np.zeros(n, bool) for n in range(len(ensemble.trees))]
    )
    outputs = np.zeros((0, len(ROWS)))
    weights = np.zeros(0)
    for tree, dropped in zip(ensemble.trees, schedule, strict=True):
        residuals = labels - labels.mean() - (weights * ~dropped) @ outputs
        output = np.zeros(len(ROWS))
        n_dropped = dropped.sum()
        for node, (parent, rows, _) in zip(
            tree, grow_reference_tree(residuals, masks, settings), strict=True
        ):
            assert (node.parent, node.n_rows) == (parent, rows.sum())
            assert node.mean_residual == pytest.approx(residuals[rows].mean(), abs=1e-8)
            assert node.squared_error == pytest.approx(
                residuals[rows].var() * rows.sum()
            )
            output[rows] = residuals[rows].mean()
        weights[dropped] *= n_dropped / (n_dropped + 1)
        weights = np.append(
            weights, getattr(settings, "learning_rate", 1) / (n_dropped + 1)
        )
        outputs = np.vstack([outputs, output])
    assert (ensemble.base, *ensemble.weights) == pytest.approx(
        (labels.mean(), *weights)
    )


def test_staggered_trees_share_passes_with_exact_node_stats_and_comparable_error(
    training, passes
):
    settings = BoostingSettings(trees=12, max_depth=4, min_leaf_rows=10)
    ensemble = fit_ensemble(training, settings)
    residuals = np.array([row[3] for row in ROWS]) - training.mean
    assert len(passes) == (10 + 3) + (2 + 3)
    for tree, error in zip(ensemble.trees, ensemble.training_errors(), strict=True):
        node_masks = [np.ones(len(ROWS), bool)]
        depths = [0]
        output = np.zeros(len(ROWS))
        for node_id, node in enumerate(tree[1:], 1):
            node_masks.append(
                node_masks[node.parent]
                & (meets(tree[node.parent].condition) == (node_id % 2 == 0))
            )
            depths.append(depths[node.parent] + 1)
        for node, rows in zip(tree, node_masks):
            output[rows], values = node.mean_residual, residuals[rows]
            assert node[2:] == pytest.approx(
                (len(values), values.mean(), values.var() * len(values)),
                rel=1e-9,
                abs=1e-6,
            )
        residuals -= 0.05 * output
        assert max(depths) == 4 and error == pytest.approx(
            np.sqrt(np.mean(residuals**2))
        )
    sequential = fit_ensemble(training, replace(settings, staggered=False))
    assert ensemble.training_errors() == pytest.approx(
        sequential.training_errors(), rel=0.01
    )


def test_symmetric_tree_maximizes_total_gain_at_each_level(training):
    settings = BoostingSettings(trees=1, max_depth=5, min_leaf_rows=25, symmetric=True)
    (tree,), labels = fit_ensemble(training, settings).trees, np.array(
        [row[3] for row in ROWS]
    )

    def split_gain(rows, mask):
        node_labels, *children = labels[rows], labels[rows & ~mask], labels[rows & mask]
        if min(map(len, children)) < settings.min_leaf_rows:
            return 0
        return node_labels.var() * len(node_labels) - sum(
            child.var() * len(child) for child in children
        )

    nodes, masks = [(None, np.ones(len(ROWS), bool))], list(
        map(meets, training.binning.tests)
    )
    for _ in range(settings.max_depth):
        internal_nodes = {parent for parent, _ in nodes}
        leaves = [
            (node_id, rows)
            for node_id, (_, rows) in enumerate(nodes)
            if node_id not in internal_nodes
        ]
        best = max(
            masks, key=lambda mask: sum(split_gain(rows, mask) for _, rows in leaves)
        )
        nodes += [
            (leaf, rows & side)
            for leaf, rows in leaves
            if split_gain(rows, best) > 0
            for side in (~best, best)
        ]
    assert 15 < len(nodes) < 63
    assert [(node.parent, node.n_rows) for node in tree] == [
        (parent, rows.sum()) for parent, rows in nodes
    ]
    means = [labels[rows].mean() - labels.mean() for _, rows in nodes]
    assert [node.mean_residual for node in tree] == pytest.approx(means, abs=1e-8)


def test_boosted_symmetric_trees_use_one_condition_per_level(training):
    settings = BoostingSettings(trees=4, max_depth=3, symmetric=True)
    ensemble = fit_ensemble(training, settings)
    assert {
        len({node.condition for node in tree} - {None}) for tree in ensemble.trees
    } == {3}
    assert (np.diff(ensemble.training_errors()) < 0).all()
    with pytest.raises(ValueError, match="staggered"):
        replace(settings, staggered=False)


def test_leaf_wise_growth_has_no_implicit_depth_limit(spark):
    df = jobs(spark, [("a", float(n), 0.0, 4.0**n) for n in range(10)])
    model = RuntimeModel.fit(
        replace(SPEC, learner=TreeSettings(None, max_leaves=6, min_leaf_rows=1)), df
    )
    assert [node.n_rows for node in model.ensemble.trees[0]] == [
        10,
        9,
        1,
        8,
        1,
        7,
        1,
        6,
        1,
        5,
        1,
    ]


def test_variants_share_binned_rows_and_use_only_selected_features(training):
    with training.binned() as blocks:
        for features in ({"size", "load"}, {"kind"}, set()):
            assert (
                set(
                    fit_variant(
                        training, blocks, TreeSettings(max_depth=2), features
                    ).removed_errors()
                )
                == features
            )


def test_speculative_splits_reduce_passes_at_low_learning_rate(training, passes):
    trees = fit_ensemble(training, DropoutSettings(trees=20, learning_rate=0.01)).trees
    assert all(len(tree) == 61 for tree in trees)
    assert len(passes) <= 3 * len(trees)


def test_fit_is_identical_across_task_counts_checkpoint_intervals_and_pass_sizes(
    training, monkeypatch
):
    settings = replace(LEARNERS["dropout"], trees=5)
    expected = fit_ensemble(training, settings)
    single_tree_settings = replace(settings, trees=1)
    assert (
        fit_ensemble(replace(training, tasks=20), single_tree_settings).trees
        == expected.trees[:1]
    )
    monkeypatch.setattr(learners, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(growing, "MAX_SUM_BYTES", 1)
    assert fit_ensemble(replace(training, tasks=1), settings) == expected


def test_fit_recovers_from_losing_all_cached_blocks(spark, training, monkeypatch):
    expected = fit_ensemble(training, LEARNERS["leaves"])
    original_grow = growing.TreeGrower.grow

    def unpersist_and_grow(grower):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return original_grow(grower)

    monkeypatch.setattr(learners, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(growing.TreeGrower, "grow", unpersist_and_grow)
    assert fit_ensemble(training, LEARNERS["leaves"]) == expected


@pytest.mark.parametrize(
    ("encoder", "learner"),
    [
        (BinaryEncoder, LEARNERS["dropout"]),
        (OrderedTargetEncoder, BoostingSettings(trees=7, max_depth=3)),
    ],
)
def test_interrupted_fit_resumes_from_stored_trees(
    spark, tmp_path, monkeypatch, encoder, learner
):
    def fail_on_sixth_tree(*args):
        if next(calls) == 6:
            raise InterruptedError
        return build_tree(*args)

    monkeypatch.setattr(learners, "TREES_PER_CHECKPOINT", 2)
    spec = replace(SPEC, encoder=encoder, learner=learner)
    df = jobs(spark, ROWS)
    expected = RuntimeModel.fit(spec, df).ensemble
    build_tree = CandidateSplits.tree
    calls = count(1)
    monkeypatch.setattr(CandidateSplits, "tree", fail_on_sixth_tree)
    with pytest.raises(InterruptedError):
        RuntimeModel.fit(spec, df, store=str(tmp_path))
    (checkpoint_dir,) = tmp_path.iterdir()
    # Simulate the partial file left by a crash during a write.
    (checkpoint_dir / "000004-000006.json.0.draft").write_text("[[[null, ")
    assert (
        RuntimeModel.fit(spec, df.repartition(5), tasks=2, store=str(tmp_path)).ensemble
        == expected
    )
    assert next(calls) == 6 + 3 + 1


def test_stored_trees_are_reused_only_for_same_data_and_settings(
    spark, training, tmp_path, passes
):
    settings = BoostingSettings(trees=3, max_depth=1)
    store = str(tmp_path)
    stored = fit_ensemble(training, settings, store)
    assert fit_ensemble(training, settings, store) == stored
    assert (
        fit_ensemble(training, replace(settings, trees=2), store).trees
        == stored.trees[:2]
    )
    assert len(passes) == 3
    fit_ensemble(training, replace(settings, learning_rate=0.5), store)
    modified_training = prepare_training_data(
        [SPEC], jobs(spark, [*ROWS[:-1], (*ROWS[-1][:3], 1.0)])
    )[0].training
    fit_ensemble(modified_training, settings, store)
    assert len(passes) == 3 + 3 + 3


def test_stored_ensemble_can_be_extended_with_more_trees(
    training, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr(learners, "TREES_PER_CHECKPOINT", 2)
    settings = BoostingSettings(trees=6, learning_rate=0.5, max_depth=2)
    fit_ensemble(training, replace(settings, trees=3), str(tmp_path))
    passes.clear()
    extended = fit_ensemble(training, settings, str(tmp_path))
    assert (
        fit_ensemble(training, settings, str(tmp_path)) == extended
        and len(passes) == 2 * 3
    )
    assert fit_ensemble(training, settings) == extended


def test_jointly_prepared_models_match_individually_fitted_models(either_spark):
    settings = BoostingSettings(trees=2, max_depth=3, min_leaf_rows=5, max_bins=8)
    specs = [
        SPEC,
        ModelSpec("a", OrderedTargetEncoder, settings, TargetTransform.LOG, FEATURES),
        ModelSpec(
            "b", OrderedTargetEncoder, settings, TargetTransform.SECONDS, FEATURES
        ),
        ModelSpec("c", BinaryEncoder, settings, TargetTransform.LOG, FEATURES),
        ModelSpec("unknown", BinaryEncoder, settings, TargetTransform.LOG, FEATURES),
    ]
    df = jobs(either_spark, ROWS[:240])
    models = fit_models(specs, df)
    predicted = collect_sorted(
        predict(models, df), "model", "row_sha2", "predicted_runtime"
    )
    assert len(predicted) == 2 * 240 and models[-1].n_train == 0
    for index in (1, 3):
        standalone = RuntimeModel.fit(
            specs[index], df.filter(col("segment") == specs[index].segment)
        )
        assert standalone.ensemble == models[index].ensemble
        assert set(
            collect_sorted(
                predict([standalone], df), "model", "row_sha2", "predicted_runtime"
            )
        ) < set(predicted)


def test_two_boosting_rounds_with_shrinkage_match_hand_computed_values(spark, tmp_path):
    df = jobs(
        spark,
        [
            ("a", 0.0, 0.0, 0.0),
            ("a", 1.0, 0.0, 60.0),
            ("b", 0.0, 0.0, 100.0),
            ("b", 1.0, 0.0, 160.0),
        ],
    )
    settings = BoostingSettings(
        trees=2, learning_rate=0.5, max_depth=1, min_leaf_rows=1
    )
    save_models(
        spark, [RuntimeModel.fit(replace(SPEC, learner=settings), df)], str(tmp_path)
    )
    # Relative to the mean of 80, kind adds +/-50 and size +/-30. Round 1 halves kind to +/-25, so round 2 splits on size.
    assert collect_sorted(read_nodes(spark, str(tmp_path)).drop("segment")) == [
        (1, 0, None, "kind", 1, None, 4, 0, 13600, 0.5),
        (1, 1, 0, None, None, None, 2, -50, 1800, 0.5),
        (1, 2, 0, None, None, None, 2, 50, 1800, 0.5),
        (2, 0, None, "size", None, math.nextafter(0, 1), 4, 0, 6100, 0.5),
        (2, 1, 0, None, None, None, 2, -30, 1250, 0.5),
        (2, 2, 0, None, None, None, 2, 30, 1250, 0.5),
    ]
    explained_df = explain(load_models(spark, str(tmp_path)), df)
    assert collect_sorted(
        explained_df, "predicted_runtime", "base_value", "contributions.*"
    ) == [
        (40, 80, -25, -15, 0),
        (70, 80, -25, 15, 0),
        (90, 80, 25, -15, 0),
        (120, 80, 25, 15, 0),
    ]


def test_feature_contributions_match_traversal_of_saved_nodes(spark, tmp_path):
    df = jobs(spark, ROWS)
    model = RuntimeModel.fit(replace(SPEC, learner=LEARNERS["dropout"]), df)
    model.save(spark, str(tmp_path))
    nodes = {
        (node.tree, node.node): node
        for node in read_nodes(spark, str(tmp_path)).collect()
    }
    node_masks = {}
    expected = {name: np.zeros(len(ROWS)) for name in FEATURES.names}
    for key, node in sorted(nodes.items()):
        node_masks[key] = np.ones(len(ROWS), bool)
        if parent := nodes.get((node.tree, node.parent)):
            node_masks[key] = node_masks[node.tree, node.parent] & (
                meets(parent) == (node.node % 2 == 0)
            )
            expected[parent.feature] += (
                node_masks[key]
                * node.weight
                * (node.mean_residual - parent.mean_residual)
            )
        assert node_masks[key].sum() == node.n_rows

    explained_df = explain(load_models(spark, str(tmp_path)), df).orderBy("row_sha2")
    actual = np.array(
        explained_df.select("predicted_runtime", "contributions.*").collect()
    )
    assert actual[:, 1:].T == pytest.approx(np.array([*expected.values()]))
    predicted = dict(collect_sorted(model.predict(df), "row_sha2", "predicted_runtime"))
    assert actual[:, 0] == pytest.approx(list(predicted.values()))


def test_binning_rejects_more_than_256_bins():
    with pytest.raises(ValueError, match="at most 256"):
        Binning(
            ["size"], [Condition("size", threshold=float(edge)) for edge in range(256)]
        )


@pytest.mark.parametrize("tasks", [2, 4, 6, 18])
def test_driver_collects_one_copy_of_aggregates_regardless_of_task_count(
    training, monkeypatch, tasks
):
    settings = TreeSettings(max_depth=1)
    collected_sizes = []
    original_collect = RDD.collect
    expected = fit_ensemble(training, settings)

    def collect_and_record_sizes(rdd):
        results = original_collect(rdd)
        collected_sizes.extend(
            result.size for result in results if isinstance(result, np.ndarray)
        )
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_sizes)
    assert fit_ensemble(replace(training, tasks=tasks), settings) == expected
    assert sum(collected_sizes) == 3 * (len(training.binning.tests) + 1)


def test_model_variants_encode_each_row_once(spark, monkeypatch):
    df = jobs(spark, ROWS[:90])
    model = RuntimeModel.fit(
        replace(SPEC, segment="a", learner=TreeSettings(max_depth=1, min_leaf_rows=1)),
        df,
    )
    variants = [model, replace(model, ensemble=replace(model.ensemble, weights=(0.5,)))]
    expected = sorted(
        row for variant in variants for row in collect_sorted(predict([variant], df))
    )
    row_counts = []
    original_join = encoders._join_broadcast_codes

    def join_and_record_counts(input_df, codes_df, features):
        row_counts.append((input_df.count(), codes_df.count()))
        return original_join(input_df, codes_df, features)

    monkeypatch.setattr(encoders, "_join_broadcast_codes", join_and_record_counts)
    assert collect_sorted(predict(variants, df)) == expected
    assert row_counts == [(30, model.encoder.codes.count())]


@pytest.mark.parametrize(
    ("tasks", "symmetric"), [(1, False), (2, True), (4, False), (6, False), (18, True)]
)
def test_driver_collects_only_selected_splits_for_staggered_trees(
    training, monkeypatch, tasks, symmetric
):
    settings = BoostingSettings(trees=2, max_depth=2, symmetric=symmetric)
    collected_sizes = []
    original_collect = RDD.collect
    expected = fit_ensemble(training, settings)

    def collect_and_record_sizes(rdd):
        results = original_collect(rdd)
        collected_sizes.extend(
            result.size for result in results if isinstance(result, np.ndarray)
        )
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_sizes)
    assert fit_ensemble(replace(training, tasks=tasks), settings) == expected
    # Seven values per node, three nodes per tree (the root and its children), two trees.
    assert sum(collected_sizes) == 7 * 3 * 2


@pytest.mark.parametrize("n_splits", [0, 30, 127, 128])
def test_leaf_routing_matches_traversal_and_avoids_per_row_lookups_for_small_trees(
    n_splits,
):
    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, index):
            lookups.append(isinstance(index, np.ndarray))
            return np.asarray(self)[index]

    rng, lookups = np.random.default_rng(n_splits), []
    candidates = [
        Condition(name, threshold=float(edge))
        for name in ("size", "load")
        for edge in range(255)
    ]
    binning, parents, conditions = Binning(["size", "load"], candidates), [None], [None]
    for _ in range(n_splits):
        leaf = int(
            rng.choice(
                [node for node, condition in enumerate(conditions) if condition is None]
            )
        )
        conditions[leaf] = candidates[rng.integers(len(candidates))]
        parents, conditions = [*parents, leaf, leaf], [*conditions, None, None]

    def find_leaf(size, load):
        node = 0
        while condition := conditions[node]:
            node = parents.index(node) + (
                {"size": size, "load": load}[condition.feature] > condition.threshold
            )
        return node

    bins = rng.integers(256, size=(2, 500), dtype=np.uint8)
    assert route_to_leaves(
        binning.router(parents, conditions), bins.view(IndexTrackingArray)
    ).tolist() == list(map(find_leaf, *bins.tolist()))
    assert any(lookups) == (n_splits > 127)
