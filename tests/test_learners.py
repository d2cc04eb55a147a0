"""Unit tests for encoders, learners and metrics, using small hand-checkable datasets."""

import logging
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import spark_partition_id

from runcast.models import learners
from runcast.models.encoders import BinaryEncoder, OrderedTargetEncoder, code_column
from runcast.models.inputs import Features, TargetTransform
from runcast.models.metrics import metric_columns
from runcast.models.runtime_model import RuntimeModel
from runcast.models.specs import ModelSpec
from runcast.models.submission import SubmissionModel
from runcast.operators.quantiles import bucket_edges
from runcast.settings import (
    BoostingSettings,
    DropoutSettings,
    SubmissionSettings,
    TreeSettings,
)
from runcast.sources.tables import Tables
from tests.building import make_df, run, collect_sorted, write_tables

TREE_SPEC = ModelSpec(
    None,
    BinaryEncoder,
    TreeSettings(min_leaf_rows=1),
    TargetTransform.LOG,
    Features(("kind",), ("size",)),
)
SPECS = {
    "tree": TREE_SPEC,
    "boosting": replace(
        TREE_SPEC,
        encoder=OrderedTargetEncoder,
        learner=BoostingSettings(trees=2, max_depth=2),
    ),
    "dropout": replace(
        TREE_SPEC,
        learner=DropoutSettings(trees=3, max_depth=2),
        target=TargetTransform.SECONDS,
    ),
}


def jobs(spark, rows):
    """Build a jobs DataFrame from (kind, size, seconds) tuples, with sequential row IDs."""
    records = [(f"{i:04}", *row, math.log1p(row[2])) for i, row in enumerate(rows)]
    return make_df(
        spark,
        records,
        "row_sha2 string, kind string, size double, target_runtime double, log_target double",
    )


def noisy_rows(count):
    rng = random.Random(1)
    samples = [(rng.choice("abc"), rng.random()) for _ in range(count)]
    return [
        (kind, size, 100 * ("abc".index(kind) + size + rng.random()))
        for kind, size in samples
    ]


def collect_predictions(model, df):
    return [
        value
        for _, value in collect_sorted(
            model.predict(df), "row_sha2", "predicted_runtime"
        )
    ]


def test_binary_encoder_assigns_sorted_codes_and_maps_unseen_values_to_zero(
    either_spark,
):
    encoder = BinaryEncoder.fit(
        jobs(either_spark, [(kind, 0.0, 0.0) for kind in "dbcab"]), ["kind"]
    )
    encoded_df = encoder.transform(
        jobs(either_spark, [(kind, 0.0, 0.0) for kind in "abcdz"])
    )
    digits_df = encoded_df.select("kind", encoder.digits("kind").alias("digits"))
    assert collect_sorted(digits_df) == [
        ("a", "001"),
        ("b", "010"),
        ("c", "011"),
        ("d", "100"),
        ("z", "000"),
    ]
    assert tuple(
        encoded_df.filter("kind = 'c'").selectExpr(*encoder.inputs("kind")).first()
    ) == (0, 1, 1)


def test_ordered_target_encoder_uses_only_preceding_rows(either_spark):
    rows = noisy_rows(200)
    labels = [math.log1p(seconds) for _, _, seconds in rows]
    prior = sum(labels) / len(labels)

    def expected_encoding(kind, end):
        preceding_labels = [
            label for row, label in zip(rows[:end], labels) if row[0] == kind
        ]
        return (sum(preceding_labels) + prior) / (len(preceding_labels) + 1)

    encoder, encoded_df = OrderedTargetEncoder.fit_transform(
        jobs(either_spark, rows), ["kind"]
    )
    actual = [
        code for _, code in collect_sorted(encoded_df, "row_sha2", code_column("kind"))
    ]
    assert actual == pytest.approx(
        [expected_encoding(row[0], i) for i, row in enumerate(rows)]
    )
    encoded_test_df = encoder.transform(
        jobs(either_spark, [("a", 0.0, 0.0), ("unseen", 0.0, 0.0)])
    )
    codes = dict(collect_sorted(encoded_test_df, "kind", code_column("kind")))
    assert codes == pytest.approx({"a": expected_encoding("a", 200), "unseen": prior})


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], (3, -1.0, 1.154701, 0.666667)),
        ([(0.1, 0.1)] * 3, (3, 1.0, 0.0, 0.0)),
        ([(4.0, 4.0), (4.0, 6.0)], (2, 0.0, 1.414214, 1.0)),
        ([(4.0, None)], (1, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_metrics_match_known_values(spark, pairs, expected):
    scores = (
        make_df(spark, pairs, "target_runtime double, predicted_runtime double")
        .agg(*metric_columns())
        .first()
    )
    assert tuple(scores) == pytest.approx(expected, abs=1e-6)


def test_metrics_agree_with_mllib(spark):
    pairs = [(seconds, 300 * size) for _, size, seconds in noisy_rows(50)]
    scored_df = make_df(spark, pairs, "target_runtime double, predicted_runtime double")
    scores = scored_df.agg(*metric_columns()).first()
    for name in ("r2", "rmse", "mae"):
        evaluator = RegressionEvaluator(
            labelCol="target_runtime",
            predictionCol="predicted_runtime",
            metricName=name,
        )
        assert scores[name] == pytest.approx(evaluator.evaluate(scored_df))


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (TargetTransform.LOG, 10),
        (TargetTransform.LOG_EXACT, 9),
        (TargetTransform.SECONDS, 9),
    ],
)
def test_predict_applies_inverse_target_transform(spark, target, expected):
    df = jobs(spark, [("a", 1.0, 9.0)] * 2)
    assert collect_predictions(
        RuntimeModel.fit(replace(TREE_SPEC, target=target), df), df
    ) == pytest.approx([expected] * 2)


@pytest.mark.parametrize(
    ("shrink_first_tree", "expected"),
    # With first-tree shrinkage, both stumps split on kind and shift the mean of 60 by 0.05 * 50, then 0.05 * 47.5.
    [(False, [9.5, 10.5, 109.5, 110.5]), (True, [55.125, 55.125, 64.875, 64.875])],
)
def test_boosting_scales_residuals_by_learning_rate(spark, shrink_first_tree, expected):
    df = jobs(
        spark, [("a", 0.0, 0.0), ("a", 1.0, 20.0), ("b", 0.0, 100.0), ("b", 1.0, 120.0)]
    )
    stump_settings = BoostingSettings(
        2, 0.05, shrink_first_tree, max_depth=1, min_leaf_rows=1
    )
    model = RuntimeModel.fit(
        replace(TREE_SPEC, learner=stump_settings, target=TargetTransform.SECONDS), df
    )
    assert collect_predictions(model, df) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("drop_rate", "trees", "learned"),
    [
        # No dropout: each tree removes 10% of the remaining residual.
        (0.0, 15, 1 - 0.9**15),
        # Full dropout: each tree fits the full residual, and the weights sum to that of a single tree.
        (1.0, 4, 0.1),
    ],
)
def test_tree_weights_with_zero_and_full_dropout(spark, drop_rate, trees, learned):
    df = jobs(spark, [("a", 0.0, 0.0), ("b", 0.0, 200.0)])
    settings = DropoutSettings(
        trees=trees, drop_rate=drop_rate, skip_rate=0.0, max_depth=1, min_leaf_rows=1
    )
    model = RuntimeModel.fit(
        replace(TREE_SPEC, learner=settings, target=TargetTransform.SECONDS), df
    )
    assert collect_predictions(model, df) == pytest.approx(
        [100 - 100 * learned, 100 + 100 * learned]
    )


@pytest.mark.parametrize("size", [0, 1, 150])
@pytest.mark.parametrize("kind", SPECS)
def test_save_and_load_preserves_predictions(spark, tmp_path, kind, size):
    model = RuntimeModel.fit(SPECS[kind], jobs(spark, noisy_rows(size)))
    model.save(spark, str(tmp_path / "model"))
    test_df = jobs(spark, [*noisy_rows(20), ("unseen", math.inf, 1.0)])
    predictions = collect_predictions(model, test_df)
    assert np.isfinite(predictions).all() if size else set(predictions) == {None}
    assert (
        collect_predictions(RuntimeModel.load(spark, str(tmp_path / "model")), test_df)
        == predictions
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    df = jobs(spark, noisy_rows(12_000))
    spec = replace(TREE_SPEC, learner=TreeSettings(max_depth=4, max_bins=16))
    shuffled_df = df.orderBy("size").repartition(7)
    assert collect_predictions(RuntimeModel.fit(spec, df), df) == collect_predictions(
        RuntimeModel.fit(spec, shuffled_df), df
    )


@pytest.mark.parametrize("kind", SPECS)
def test_fit_is_independent_of_task_count(spark, kind):
    train_df = jobs(spark, noisy_rows(40_000))
    test_df = jobs(spark, noisy_rows(42_000)[40_000:])
    spec = replace(
        SPECS[kind], learner=replace(SPECS[kind].learner, max_depth=6, min_leaf_rows=20)
    )
    two_task_preds, eight_task_preds = (
        collect_predictions(RuntimeModel.fit(spec, train_df, num_tasks), test_df)
        for num_tasks in (2, 8)
    )
    assert len(set(two_task_preds)) > 40
    assert two_task_preds == pytest.approx(eight_task_preds, rel=1e-9)


def test_bucket_edges_use_exact_quantiles_and_isolate_frequent_values(spark):
    skewed_expr = "double(if(id < 10, id, greatest(id, 79))) AS lumpy"
    df = spark.range(100).selectExpr("double(id) AS even", skewed_expr, "1D AS flat")
    edges = bucket_edges(df, buckets=4)
    assert np.searchsorted(edges["even"], np.arange(100), "right").tolist() == [
        n // 25 for n in range(100)
    ]
    assert np.searchsorted(edges["lumpy"], [9, 79, 80], "right").tolist() == [0, 1, 2]
    assert edges["flat"] == []


def test_stump_treats_buckets_as_ordinal_not_categorical(spark):
    df = jobs(spark, [("a", 0.0, 0.0), ("a", 1.0, 90.0), ("a", 2.0, 10.0)])
    stump_settings = TreeSettings(max_depth=1, min_leaf_rows=1)
    spec = ModelSpec(
        None,
        OrderedTargetEncoder,
        stump_settings,
        TargetTransform.SECONDS,
        Features(("kind",), ("size",)),
    )
    constant_log_target_df = df.withColumn("log_target", df.size * 0)
    assert collect_predictions(
        RuntimeModel.fit(spec, constant_log_target_df), df
    ) == pytest.approx([0, 50, 50])


def test_default_dropout_schedule_drops_ten_percent_of_trees():
    assert np.concatenate(
        learners.build_dropout_schedule(DropoutSettings())
    ).mean() == pytest.approx(0.1, abs=0.015)


def test_dropout_checkpoints_without_changing_predictions(spark, monkeypatch):
    df = jobs(spark, noisy_rows(300))
    checkpointed_rdds = []
    original_checkpoint = RDD.checkpoint
    spec = replace(
        SPECS["dropout"], learner=DropoutSettings(trees=7, drop_rate=0.4, max_depth=2)
    )
    expected = collect_predictions(RuntimeModel.fit(spec, df), df)
    monkeypatch.setattr(learners, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: checkpointed_rdds.append(rdd) or original_checkpoint(rdd),
    )
    assert collect_predictions(RuntimeModel.fit(spec, df), df) == expected
    assert [(rdd.isCheckpointed(), rdd.is_cached) for rdd in checkpointed_rdds] == [
        (True, False)
    ] * 4


@pytest.mark.parametrize(
    ("learner", "removed"),
    [
        # kind explains a squared error of 2,500 and size explains 100. A tree with weight 0.5 removes 75% of its part.
        (
            BoostingSettings(
                2, 0.5, shrink_first_tree=False, max_depth=1, min_leaf_rows=1
            ),
            (2500, 75),
        ),
        (
            BoostingSettings(trees=2, learning_rate=0.9, max_depth=1, min_leaf_rows=1),
            (2475, 99),
        ),
        (
            DropoutSettings(
                trees=2, learning_rate=0.9, drop_rate=0, max_depth=1, min_leaf_rows=1
            ),
            (2475, 99),
        ),
    ],
)
def test_feature_importance_weights_trees_by_error_reduction(spark, learner, removed):
    df = jobs(
        spark, [("a", 0.0, 0.0), ("a", 1.0, 20.0), ("b", 0.0, 100.0), ("b", 1.0, 120.0)]
    )
    importances = RuntimeModel.fit(
        replace(TREE_SPEC, learner=learner, target=TargetTransform.SECONDS), df
    ).importances()
    assert (importances["kind"], importances["size"]) == pytest.approx(
        np.array(removed) / sum(removed)
    )


def test_submission_model_extrapolates_and_warns_when_not_converged(
    spark, tmp_path, caplog
):
    variants = [
        {"seconds": 9},
        {"seconds": 99, "queue_name": "slow"},
        {"seconds": 99, "user_name": "bob"},
    ]
    train_data = [run(**overrides) for overrides in variants for _ in range(100)]
    test_data = [run(queue_name="slow", user_name="bob")]
    train_data, test_data = (
        Tables(spark, write_tables(tmp_path / str(len(rows)), job_runs=rows))
        for rows in (train_data, test_data)
    )
    assert (
        collect_predictions(
            SubmissionModel.fit(train_data.read("job_runs")), test_data.read("job_runs")
        )[0]
        > 300
    )
    assert not caplog.records
    with caplog.at_level(logging.WARNING, "runcast"):
        SubmissionModel.fit(
            train_data.read("job_runs"), SubmissionSettings(max_iterations=1)
        )
    assert "has not converged" in caplog.text


def test_only_predictive_feature_has_importance(spark):
    df = jobs(
        spark,
        [(kind, size, 100.0 * "abc".index(kind)) for kind, size, _ in noisy_rows(100)],
    )
    assert RuntimeModel.fit(TREE_SPEC, df).importances() == pytest.approx(
        {"kind": 1.0, "size": 0.0}, abs=1e-9
    )


@pytest.mark.parametrize("size", [0, 1, 60])
def test_submission_model_scores_edge_cases_after_reload(spark, tmp_path, size):
    train_runs = [
        run(seconds=10 ** (1 + n % 2), queue_name=f"queue{n % 2}") for n in range(size)
    ]
    null_run = {**dict.fromkeys(run()), "row_sha2": "blank"}
    edge_cases = [
        null_run,
        run(mem_req=math.nan, job_cmd=""),
        run(mem_req=-math.inf, queue_name="unseen"),
    ]
    model = SubmissionModel.fit(
        Tables(spark, write_tables(tmp_path / "known", job_runs=train_runs)).read(
            "job_runs"
        )
    )
    model.save(spark, str(tmp_path / "model"))
    runs_df = Tables(
        spark, write_tables(tmp_path / "all", job_runs=train_runs + edge_cases)
    ).read("job_runs")
    predictions = collect_predictions(model, runs_df)
    assert (
        all(0 <= value <= 100.001 for value in predictions)
        if size
        else set(predictions) == {None}
    )
    assert (
        collect_predictions(
            SubmissionModel.load(spark, str(tmp_path / "model")), runs_df
        )
        == predictions
    )


def test_ordered_target_encoder_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("runcast.models.encoders.MAX_BLOCK_ROWS", 50)
    rows = [(f"{n:03}", str(n % 7), float(n % 11)) for n in range(600)]
    train_df = make_df(spark, rows, "row_sha2 string, kind string, log_target double")
    _, encoded_df = OrderedTargetEncoder.fit_transform(train_df, ["kind"])
    _, codes, partition_ids = zip(
        *sorted(
            encoded_df.select(
                "row_sha2", code_column("kind"), spark_partition_id()
            ).collect()
        )
    )
    labels = [label for *_, label in rows]
    label_histories = (labels[n % 7 : n : 7] for n in range(600))
    assert codes == pytest.approx(
        [
            (sum(history) + np.mean(labels)) / (len(history) + 1)
            for history in label_histories
        ],
        rel=1e-12,
    )
    assert np.bincount(partition_ids).max() <= 60
