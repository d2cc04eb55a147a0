"""Check the reports against hand-computed results for a cluster with eight jobs."""

import logging
import math
from datetime import date, datetime

import pytest

from runcast import Settings
from runcast.models.inputs import FEATURES
from runcast.plans import keywords, models, reports
from tests.building import run, collect_sorted, make_tool_usage, write_tables

SETTINGS = Settings().changed(keywords={"min_jobs": 1})
# Day, runtime in seconds, command, job name and logged tool. Day 1 is the training set.
JOBS = [
    (1, 10, "go deck", "wave", "sim"),
    (1, 20, "go deck", "wave", "sim"),
    (1, 60, "go", "wave", "sim"),
    (1, 100, "go rules", "style", "lint"),
    (1, 310, "rules", "style", "lint"),
    (2, 40, "deck", "x", "sim"),
    (2, 100, "go wrapper", "wave", "sim"),
    (2, 220, "deck rules", "x", "lint"),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs a query on the test data and collects the selected columns as sorted rows."""
    runs = [
        run(day, seconds, job_cmd=command, job_name=name, num_slots=2)
        for day, seconds, command, name, _ in JOBS
    ]
    runs[-1]["project_name"] = "falcon"
    site = {"city": "Eastwick", "country": "XX"}
    plan_item = {
        "project_id": "100001",
        "version_code": "Published",
        "milestone_code": "M1",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("cluster"),
        job_runs=runs,
        tool_usage=[
            make_tool_usage(job_run, f"acme-{job[-1]}")
            for job_run, job in zip(runs, JOBS)
        ],
        project_aliases=[
            {"project_id": project, "alias": alias}
            for project, alias in [
                ("2", "Falcon"),
                ("2", "a.b"),
                ("2", "owl"),
                ("3", "OWL"),
                ("3", "wren"),
            ]
        ],
        project_plan=[{**plan_item, "forecast_date": date(2024, 1, 2)}],
        milestone_map=[{"milestone_code": "M1", "milestone_code_mapping": "design"}],
        user_snapshots=[
            {"user_name": "ann", "ingestion_time": datetime(2024, 1, 1), **site}
        ],
        city_zones=[{**site, "timezone": "Etc/GMT-2"}],
    )
    return lambda query, *columns: collect_sorted(
        query(spark, data_dir, SETTINGS), *columns
    )


def test_tag_precision_and_recall(ask):
    assert ask(keywords.tagger_quality) == [
        ("lint", 1, 1, 1, 1.0, 1.0),
        ("sim", 2, 2, 1, 0.5, 0.5),
    ]


def test_missed_tool_words_come_from_false_negatives(ask):
    assert ask(keywords.missed_tool_words) == [
        ("sim", "go", 1, 1),
        ("sim", "wrapper", 1, 2),
    ]


def test_keyword_with_75_percent_precision_passes_thresholds_up_to_70(ask):
    expected = [(percent, 5, 3, 3, 2) for percent in (50, 70)] + [
        (percent, 4, 3, 2, 1) for percent in (80, 85, 90, 95)
    ]
    assert ask(keywords.keyword_threshold_sweep) == expected


def test_job_name_identifies_tool_for_wrapper_command(ask):
    tags = [
        tag for _, tag in ask(keywords.tags_with_job_name, "split", "tool_extracted")
    ]
    assert tags == ["lint@sim", "sim", "sim", "lint", "lint", "sim", "sim", "sim"]


def test_conflicting_aliases(ask):
    assert ask(reports.alias_conflicts) == [
        ("a.b", ["2"], False, False, True, 0),
        ("falcon", ["2"], False, True, False, 1),
        ("owl", ["2", "3"], True, False, False, 0),
    ]


def test_coverage_by_day(ask):
    assert ask(reports.feature_coverage) == [
        (date(2024, 1, 1), "east", 5, 0, 0, 5, 5, 5, 0, 0),
        (date(2024, 1, 2), "east", 3, 2, 0, 3, 3, 3, 0, 0),
    ]


def test_baseline_metrics(ask):
    scores = {
        row[:2]: row[2:]
        for row in ask(models.baseline_metrics, "predictor", "segment", "n_test", "mae")
    }
    log_mean = (11 * 21 * 61 * 101 * 311) ** (1 / 5)
    assert scores["train_mean", "all"] == scores["train_mean", "shortq"] == (3, 60)
    assert scores["log_mean", "all"] == pytest.approx((3, (280 - log_mean) / 3))
    # The first project averages its two daily means, 100 and 70. The other project's window contains only the scored job.
    assert scores["moving_average", "all"] == (3, 20)
    assert scores["train_mean", "batchq"] == (0, None)


def test_usage_before_and_after_a_milestone(ask):
    assert ask(reports.stage_compute_usage) == [
        ("100001", "Not_mentioned", 5, 1, 1000),
        ("100001", "design", 2, 1, 280),
        ("falcon", "Not_mentioned", 1, 1, 440),
    ]


def test_runtimes_by_inferred_tool(ask):
    assert ask(reports.tool_runtime_profile) == [
        ("None", "shortq", 1, 1, 60, 60, 60),
        ("lint", "shortq", 2, 1, 205, 205, pytest.approx(289)),
        ("sim", "shortq", 2, 1, 15, 15, pytest.approx(19)),
    ]


def test_runtimes_by_local_time(ask):
    assert ask(reports.office_hours_runtimes) == [
        ("Early_Afternoon", "shortq", 8, 107.5, 80, 60)
    ]


def test_model_logs_split_sizes_and_metrics(ask, caplog):
    with caplog.at_level(logging.INFO, "runcast"):
        pairs = ask(models.unified_tree_model, "target_runtime", "predicted_runtime")
    (line,) = [
        message
        for message in caplog.messages
        if message.startswith("scores: model=unified, ")
    ]
    reported = {
        name: float(value)
        for name, value in (item.split("=") for item in line.split(", ")[1:])
    }
    mse = sum((label - predicted) ** 2 for label, predicted in pairs) / 3
    mae = sum(abs(label - predicted) for label, predicted in pairs) / 3
    expected = {
        "n_train": 5,
        "n_test": 3,
        "r2": 1 - mse / 5600,
        "rmse": math.sqrt(mse),
        "mae": mae,
    }
    assert reported == pytest.approx(expected)


def test_only_pipeline_input_columns_are_staged_for_training(ask, monkeypatch):
    def raise_with_columns(df, _):
        raise InterruptedError(df.columns)

    monkeypatch.setattr(models, "stage", raise_with_columns)
    with pytest.raises(InterruptedError) as exc_info:
        ask(models.new_run_scoring)
    (columns,) = exc_info.value.args
    assert set(columns) - set(FEATURES.names) == {
        "row_sha2",
        "job_cmd",
        "job_name",
        "tool",
        "log_target",
    }
