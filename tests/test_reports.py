"""Tests for reports, using hand-computed expected values."""

import math
from datetime import date, datetime

import pytest

from runcast.models.inputs import Features
from runcast.plans import reports
from runcast.reports.features import measure_drift, measure_signal
from runcast.reports.inputs import profile_columns
from tests.building import make_df, run, collect_sorted, write_tables


def make_alias_rows(*pairs):
    return [{"project_id": project_id, "alias": alias} for project_id, alias in pairs]


def test_column_profile_distinguishes_null_blank_and_nan(spark):
    rows = [
        ("", math.nan),
        ("", math.nan),
        (" \t\r\n", None),
        ("x\n", 1.0),
        (None, 1.0),
    ]
    assert collect_sorted(
        profile_columns({"t": make_df(spark, rows, "text string, number double")})
    ) == [
        ("t", "number", 5, 4, 1, 0, 2),
        ("t", "text", 5, 4, 1, 3, 3),
    ]


def test_funnel_reports_first_failed_rule_and_counts_shared_alias_once(spark, tmp_path):
    shared_alias_run = run(seconds=5, project_name="apollo7")
    runs = [
        run(seconds=1),
        shared_alias_run,
        shared_alias_run,
        run(cluster_name=None, queue_name="spotq"),
        run(project_name=None),
    ]
    data_dir = write_tables(
        tmp_path,
        job_runs=runs,
        project_aliases=make_alias_rows(("100001", "Apollo7"), ("100002", "apollo7")),
    )
    assert collect_sorted(reports.run_filter_funnel(spark, data_dir)) == [
        (date(2024, 1, 1), "cluster", 1, 1, 60),
        (date(2024, 1, 1), "kept", 3, 2, 6),
        (date(2024, 1, 1), "project", 1, 1, 60),
    ]


def test_mistyped_project_name_gets_suggested_ids(spark, tmp_path):
    runs = [
        run(project_name=name)
        for name in ("100001", "apollo7", " Apollo7 .rf", "unknown", None)
    ]
    data_dir = write_tables(
        tmp_path, job_runs=runs, project_aliases=make_alias_rows(("100001", "Apollo7"))
    )
    assert collect_sorted(
        reports.unresolved_project_names(spark, data_dir),
        "project_name",
        "suggested_ids",
    ) == [
        (" Apollo7 .rf", ["100001"]),
        ("unknown", []),
        (None, []),
    ]


def test_only_matching_aliases_link_projects(spark, tmp_path):
    pairs = [
        ("3", "x"),
        ("2", "X"),
        ("2", "y"),
        ("1", "y"),
        ("4", "y "),
        ("4", None),
        ("5", None),
        ("5", "1"),
    ]
    families_df = reports.project_alias_families(
        spark, write_tables(tmp_path, project_aliases=make_alias_rows(*pairs))
    )
    assert collect_sorted(families_df) == [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]


def test_managers_in_reporting_cycle_share_team_totals(spark, tmp_path):
    managers = {"ann": "bo", "bo": "ann", "cy": "bo", "di": "gone"}
    snapshots = [
        {
            "user_name": user,
            "directmanagerid": manager,
            "ingestion_time": datetime(2024, 1, 1),
        }
        for user, manager in managers.items()
    ]
    runs = [
        run(seconds=10, user_name="cy", num_slots=4),
        run(seconds=1, num_slots=None),
        run(user_name="gone"),
    ]
    rollup_df = reports.manager_usage_rollup(
        spark, write_tables(tmp_path, job_runs=runs * 2, user_snapshots=snapshots)
    )
    assert collect_sorted(rollup_df) == [
        ("ann", 3, 1, 2, 41),
        ("bo", 3, 0, 2, 41),
        ("cy", 1, 1, 1, 40),
        ("di", 1, 0, 0, 0),
    ]


def test_drift_is_total_variation_distance(spark):
    rows = [*(("train", kind) for kind in "aaab"), *(("test", kind) for kind in "abzz")]
    drift_df = measure_drift(
        make_df(spark, rows, "split string, kind string"), ["kind"]
    )
    assert collect_sorted(drift_df) == [("kind", 2, 3, 1, 2, 0.5)]


def test_signal_is_explained_variance_ratio(spark):
    rows = [
        (kind, "same", 2 * label, 0.1, label)
        for kind, label in zip("aabb", (1.0, 2.0, 3.0, 4.0))
    ]
    train_df = make_df(
        spark,
        rows,
        "kind string, fixed string, linear double, flat double, log_target double",
    )
    signal_df = measure_signal(
        train_df, Features(("kind", "fixed"), ("linear", "flat"))
    )
    explained_variance = dict(collect_sorted(signal_df, "feature", "explained"))
    assert explained_variance == pytest.approx(
        {"kind": 0.8, "fixed": 0.0, "linear": 1.0, "flat": 0.0}
    )
