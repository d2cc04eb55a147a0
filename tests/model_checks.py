"""Checks for each model query on held-out jobs. SQL cannot express model fitting, but provides the evaluation data."""

from __future__ import annotations

from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from runcast.models.inputs import FEATURES
from runcast.plans.sql import standalone_sql
from tests.comparing import run_sql

SEGMENTS = ["batchq", "mediumq", "shortq"]


@cache
def stated(name: str, data: str) -> pd.DataFrame:
    return run_sql(standalone_sql(name), data).to_pandas()


def get_train_test(
    data: str, segment: str | None = None
) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = stated("model_input", data).set_index("row_sha2")
    df = df[df.segment == segment] if segment in SEGMENTS else df
    return df[df.split == "train"], df[df.split == "test"]


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def align_to_expected(result: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Reorder the result to match the expected jobs, asserting that each appears once with the expected label."""
    assert sorted(result.row_sha2) == sorted(expected.index)
    result = result.set_index("row_sha2").loc[expected.index]
    assert np.allclose(result.target_runtime, expected.target_runtime)
    return result


def assert_beats_segment_means(log_predictions, train, test) -> None:
    baseline = test.segment.map(train.groupby("segment").log_target.mean())
    assert rms(log_predictions - test.log_target) <= 0.95 * rms(
        baseline - test.log_target
    )


def assert_segment_is_learned(result: pd.DataFrame, data: str, segment: str) -> None:
    train, test = get_train_test(data, segment)
    predicted = align_to_expected(result, test).predicted_runtime
    assert np.isfinite(predicted).all()
    if segment == "shortq":
        assert rms(predicted - test.target_runtime) <= 0.95 * rms(
            train.target_runtime.mean() - test.target_runtime
        )
    else:
        max_ratio = 0.8 if segment == "batchq" else 0.95
        assert rms(np.log(predicted) - test.log_target) <= max_ratio * rms(
            train.log_target.mean() - test.log_target
        )


def unified_tree_model(result, data):
    train, test = get_train_test(data)
    predicted = align_to_expected(result, test).predicted_runtime
    assert predicted.between(
        train.target_runtime.min() + 1, train.target_runtime.max() + 1
    ).all()
    assert predicted.nunique() <= min(1024, len(train) // 50)
    assert (
        predicted.groupby([test[name] for name in FEATURES.names]).nunique().max() == 1
    )
    assert_beats_segment_means(np.log(predicted), train, test)


def batch_queue_model(result, data):
    assert_segment_is_learned(result, data, "batchq")


def medium_queue_model(result, data):
    assert_segment_is_learned(result, data, "mediumq")


def short_queue_model(result, data):
    assert_segment_is_learned(result, data, "shortq")


def prior_history_model(result, data):
    train, test = get_train_test(data)
    result = align_to_expected(result, test)
    prior_averages = (
        stated("prior_moving_average", data)
        .set_index("row_sha2")
        .prior_average.fillna(-1)
    )
    assert np.allclose(result.prior_average, prior_averages[test.index])
    assert result.predicted_runtime.between(
        train.target_runtime.min(), train.target_runtime.max()
    ).all()
    assert_beats_segment_means(np.log1p(result.predicted_runtime), train, test)


def runtime_limit_model(result, data):
    train, test = get_train_test(data)
    limits = align_to_expected(result, test).runtime_limit

    def quantile_loss(limit):
        residuals = test.log_target - np.log1p(limit)
        return np.maximum(0.9 * residuals, -0.1 * residuals).mean()

    assert (limits >= 0).all()
    assert 0.83 <= (test.target_runtime <= limits).mean() <= 0.96
    assert quantile_loss(limits) <= 0.6 * quantile_loss(
        train.target_runtime.quantile(0.9)
    )


def model_report(result, data):
    assert sorted(result.model) == [*SEGMENTS, "unified"]
    for row in result.itertuples():
        train, test = get_train_test(data, row.model)
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.r2 == pytest.approx(1 - row.rmse**2 / np.var(test.target_runtime))
        assert row.mae <= row.rmse
        assert (
            row.mae < (test.target_runtime - train.target_runtime.mean()).abs().mean()
        )


def model_errors_by_tool(result, data):
    _, test = get_train_test(data)
    group_keys = ["tool_extracted", "segment"]
    assert (
        result.set_index(group_keys).n_test.to_dict()
        == test.groupby(group_keys).size().to_dict()
    )
    assert (result.bias.abs() <= result.mae + 1e-9).all() and (
        result.mae <= result.rmse + 1e-9
    ).all()
    assert result.overrun_share.between(0, 1).all()
    assert 0.3 < np.average(result.overrun_share, weights=result.n_test) < 0.7


def pooled_model_comparison(result, data):
    train, test = get_train_test(data)
    assert len(result) == 8
    for _, metrics in result.groupby("approach"):
        pooled = metrics[metrics.segment == "all"].iloc[0]
        per_segment = metrics[metrics.segment != "all"]
        assert (
            dict(zip(per_segment.segment, per_segment.n_test))
            == test.segment.value_counts().to_dict()
        )
        assert pooled.mae == pytest.approx(
            np.average(per_segment.mae, weights=per_segment.n_test)
        )
        assert pooled.rmse**2 == pytest.approx(
            np.average(per_segment.rmse**2, weights=per_segment.n_test)
        )
        assert (
            pooled.mae
            <= 0.7 * (test.target_runtime - train.target_runtime.mean()).abs().mean()
        )


def saved_model_scoring(result, data):
    scored = align_to_expected(
        result, stated("feature_table", data).set_index("row_sha2")
    )
    assert np.isfinite(scored.predicted_runtime).all()
    for segment in SEGMENTS:
        _, test = get_train_test(data, segment)
        assert list(scored.tool_extracted[test.index]) == list(test.tool_extracted)
        assert_segment_is_learned(scored.loc[test.index].reset_index(), data, segment)


def queue_model_trees(result, data):
    assert (
        list(result)
        == "segment tree node parent feature n_rows mean_residual squared_error weight".split()
    )
    assert sorted(set(result.segment)) == SEGMENTS and set(
        result.feature.dropna()
    ) <= set(FEATURES.names)
    for segment, nodes in result.sort_values(["tree", "node"]).groupby("segment"):
        labels = get_train_test(data, segment)[0][
            "target_runtime" if segment == "shortq" else "log_target"
        ]
        roots = nodes[nodes.parent.isna()]
        assert list(roots.tree) == list(range(1, 101 if segment == "batchq" else 51))
        assert (roots.n_rows == len(labels)).all() and np.allclose(
            roots.mean_residual, 0, atol=1e-9 * labels.std()
        )
        assert roots.squared_error.iloc[0] == pytest.approx(
            np.var(labels) * len(labels)
        )
        assert roots.squared_error.iloc[-1] <= 0.85 * roots.squared_error.iloc[0]
        assert (
            (nodes.weight == 0.05).all()
            if segment == "batchq"
            else nodes.weight.between(0, 0.1).all()
        )
        for _, tree in nodes.groupby("tree"):
            assert_valid_tree(tree.set_index("node"), leaf_wise=segment != "batchq")


def assert_valid_tree(tree: pd.DataFrame, leaf_wise: bool) -> None:
    depths = [0]
    for parent in tree.parent[1:]:
        depths.append(depths[int(parent)] + 1)
    assert list(tree.index) == list(range(len(tree)))
    assert tree.feature.isna().sum() == 31 if leaf_wise else max(depths) <= 6
    left = tree[1::2].reset_index()
    right = tree[2::2].reset_index()
    parents = tree.loc[left.parent].reset_index()
    assert left.parent.equals(right.parent) and set(left.parent) == set(
        tree.feature.dropna().index
    )
    assert (left.n_rows + right.n_rows).equals(
        parents.n_rows
    ) and tree.n_rows.min() >= 20
    gains = parents.squared_error - left.squared_error - right.squared_error
    squared_mean_diffs = (left.mean_residual - right.mean_residual) ** 2
    assert np.allclose(
        gains, squared_mean_diffs * left.n_rows * right.n_rows / parents.n_rows
    )
    for split_index, gain in gains.items() if leaf_wise else ():
        assert (
            gains[split_index:][left.parent[split_index:] <= 2 * split_index]
            <= gain * (1 + 1e-6)
        ).all()


def prediction_explanations(result, data):
    assert list(result) == [
        "row_sha2",
        "segment",
        "target_runtime",
        "predicted_runtime",
        "base_value",
        *FEATURES.names,
    ]
    for segment in SEGMENTS:
        train, test = get_train_test(data, segment)
        df = align_to_expected(result[result.segment == segment], test)
        raw_predictions = df.base_value + df[list(FEATURES.names)].sum(
            axis=1, skipna=False
        )
        assert np.allclose(
            df.base_value,
            train["target_runtime" if segment == "shortq" else "log_target"].mean(),
        )
        assert np.allclose(
            df.predicted_runtime,
            raw_predictions if segment == "shortq" else np.exp(raw_predictions),
        )
        assert segment == "batchq" or (df.queue_name == 0).all()
        assert (
            df.mem_req.corr(test.mem_req) > 0 and df.num_slots.corr(test.num_slots) > 0
        )
        assert_segment_is_learned(df.reset_index(), data, segment)


def feature_effects(result, data):
    assert sorted(set(result.segment)) == SEGMENTS
    for segment, df in result.set_index("feature").groupby("segment"):
        assert sorted(df.index) == sorted(FEATURES.names)
        assert (
            df.n_jobs == len(get_train_test(data, segment)[1])
        ).all() and df.n_led.sum() == df.n_jobs.iloc[0]
        assert df.mean_effect.between(df.min_effect, df.max_effect).all()
        assert (df.mean_effect.abs() <= df.mean_abs_effect + 1e-12).all()
        assert "mem_req" in df.mean_abs_effect.nlargest(4)
        assert segment == "batchq" or df.mean_abs_effect.queue_name == 0


def rolling_backtest(result, data):
    jobs = stated("feature_table", data)
    start_dates = jobs.start_time_gmt.dt.floor("D")
    assert (
        sorted(map(pd.Timestamp, result.split_date))
        == sorted(start_dates.dropna().unique())[-3:]
    )
    for row in result.itertuples():
        cutoff = pd.Timestamp(row.split_date)
        train = jobs.target_runtime[jobs.finish_time_gmt < cutoff]
        test = jobs.target_runtime[start_dates == cutoff]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.baseline_mae == pytest.approx((test - train.mean()).abs().mean())
        assert row.mae <= row.rmse
        assert row.mae < row.baseline_mae


def feature_group_ablation(result, data):
    train, test = get_train_test(data)
    metrics = result.set_index("left_out")
    assert dict(metrics.n_features) == {
        "none": 17,
        "tool": 16,
        "user": 14,
        "history": 15,
        "request": 13,
        "project": 10,
    }
    assert set(zip(metrics.n_train, metrics.n_test)) == {(len(train), len(test))}
    assert np.allclose(
        metrics.baseline_log_rmse, rms(test.log_target - train.log_target.mean())
    )
    assert metrics.log_rmse.idxmax() == "request"
    assert (metrics.log_rmse <= metrics.baseline_log_rmse / 2).drop("request").all()


def tree_tuning(result, data):
    train = stated("temporal_split", data).query("split == 'train'")
    cutoff = pd.Timestamp(train.split_date.iloc[0] - timedelta(days=1))
    expected_sizes = (train.finish_time_gmt < cutoff).sum(), (
        train.start_time_gmt.dt.floor("D") == cutoff
    ).sum()
    assert len(set(zip(result.max_depth, result.min_leaf_rows))) == 9
    assert set(zip(result.n_fit, result.n_validation)) == {expected_sizes}
    ranked = result.sort_values(
        ["log_rmse", "max_depth", "min_leaf_rows"], ascending=[True, True, False]
    )
    assert list(ranked.is_best) == [True] + [False] * 8
    assert ranked.log_rmse.iloc[0] <= ranked.baseline_log_rmse.iloc[0] / 2


def boosting_learning_curve(result, data):
    train, test = get_train_test(data, "batchq")
    curve = result.set_index("rounds").sort_index()
    assert list(curve.index) == list(range(1, 101))
    assert set(zip(curve.n_train, curve.n_test)) == {(len(train), len(test))}
    assert np.allclose(
        curve.baseline_log_rmse, rms(test.log_target - train.log_target.mean())
    )
    assert curve.train_log_rmse.is_monotonic_decreasing
    assert curve.test_log_rmse[100] < curve.test_log_rmse[1]
    assert curve.test_log_rmse[100] <= 0.8 * curve.baseline_log_rmse[100]


def tree_shape_comparison(result, data):
    train, test = get_train_test(data, "batchq")
    assert sorted(result.tree_shape) == ["free", "symmetric"]
    assert set(zip(result.n_train, result.n_test)) == {(len(train), len(test))}
    assert np.allclose(
        result.baseline_log_rmse, rms(test.log_target - train.log_target.mean())
    )
    assert (
        result.log_rmse.is_unique
        and (result.log_rmse <= 0.8 * result.baseline_log_rmse).all()
    )


def model_feature_importance(result, data):
    assert sorted(set(result.model)) == [*SEGMENTS, "unified"]
    for model, df in result.sort_values("importance_rank").groupby("model"):
        assert sorted(df.feature) == sorted(FEATURES.names)
        assert list(df.importance_rank) == list(range(1, 18))
        assert df.importance.is_monotonic_decreasing
        assert df.importance.sum() == pytest.approx(1)
        queue_feature = df[df.feature == "queue_name"].iloc[0]
        if model == "unified":
            assert queue_feature.importance_rank == 1
        elif model != "batchq":
            assert queue_feature.importance == 0


def stream_runtime_estimates(result, data):
    runs = run_sql(
        "SELECT DISTINCT row_sha2, make_date(year, month, day) AS log_date FROM job_runs",
        data,
    ).to_pandas()
    valid_runs = stated("batch_work_runs", data).query("job_run_time >= 0")
    is_train = valid_runs.log_date < runs.log_date.max()
    assert sorted(result.row_sha2) == sorted(runs.row_sha2)
    assert set(result.row_sha2[result.in_training]) == set(
        valid_runs.row_sha2[is_train]
    )
    assert (
        np.isfinite(result.predicted_runtime).all()
        and (result.predicted_runtime >= 0).all()
    )
    predicted = (
        result.set_index("row_sha2")
        .predicted_runtime[valid_runs.row_sha2[~is_train]]
        .to_numpy()
    )
    labels = np.log1p(valid_runs.job_run_time)
    assert rms(np.log1p(predicted) - labels[~is_train]) <= 0.6 * rms(
        labels[is_train].mean() - labels[~is_train]
    )


def new_run_scoring(result, data):
    expected, result = (
        df.set_index("row_sha2").sort_index()
        for df in (stated("new_run_features", data), result)
    )
    pd.testing.assert_frame_equal(
        result.drop(columns="predicted_runtime"),
        expected.drop(columns="job_exit_status"),
    )
    assert result.groupby(list(FEATURES.names)).predicted_runtime.nunique().max() == 1
    completed = result[
        (expected.job_exit_status == "DONE") & (expected.job_run_time >= 0)
    ]
    labels = np.log1p(completed.job_run_time)
    assert rms(np.log(completed.predicted_runtime) - labels) <= 0.45 * rms(
        get_train_test(data)[0].log_target.mean() - labels
    )


def schedule_replay(result, data):
    submit_times = stated("feature_table", data).set_index("row_sha2").submit_time_gmt
    jobs = (
        get_train_test(data)[1]
        .assign(submitted=submit_times, hour=submit_times.dt.floor("h"))
        .reset_index()
    )
    group_keys = ["cluster_name", "segment"]
    result = result.set_index(group_keys).sort_index()
    assert result.n_jobs.equals(jobs.groupby(group_keys).size())
    assert result.n_batches.equals(jobs.groupby(group_keys).hour.nunique(dropna=False))
    for column, priority_keys in (("fifo_wait", []), ("best_wait", ["target_runtime"])):
        schedule = jobs.sort_values([*priority_keys, "submitted", "row_sha2"])
        schedule["wait"] = (
            schedule.groupby(
                [*group_keys, "hour"], dropna=False
            ).target_runtime.cumsum()
            - schedule.target_runtime
        )
        assert np.allclose(result[column], schedule.groupby(group_keys).wait.mean())
    totals = (
        result[["predicted_wait", "fifo_wait"]]
        .mul(result.n_jobs, axis=0)
        .groupby("segment")
        .sum()
    )
    assert (totals.predicted_wait <= 0.9 * totals.fifo_wait).all()


CHECKS = {
    check.__name__: check
    for check in (
        saved_model_scoring,
        rolling_backtest,
        feature_group_ablation,
        tree_tuning,
        model_feature_importance,
        boosting_learning_curve,
        tree_shape_comparison,
        unified_tree_model,
        prior_history_model,
        runtime_limit_model,
        model_errors_by_tool,
        new_run_scoring,
        schedule_replay,
        stream_runtime_estimates,
        queue_model_trees,
        prediction_explanations,
        feature_effects,
        model_report,
        pooled_model_comparison,
        batch_queue_model,
        medium_queue_model,
        short_queue_model,
    )
}
