"""Tests for deriving features from job runs, with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from runcast import Settings, Study
from runcast.features import history, table
from runcast.functions.aggregates import integer_stddev
from runcast.functions.text import lower_case
from runcast.functions.times import filed_between, half_hour_slot, classify_office_hours
from runcast.plans import features, jobs
from tests.building import make_df, run, collect_sorted, make_tool_usage, write_tables


def test_eligibility_filters_drop_invalid_and_null_values(spark, tmp_path):
    invalid_values = {
        "job_description": "adhoc",
        "cluster_name": "East",
        "queue_name": "spotq",
        "job_name": "DCV1",
        "job_exit_status": "EXIT",
    }
    invalid_runs = [
        run(day=5),
        *(
            run(**{column: value})
            for column, invalid in invalid_values.items()
            for value in (invalid, None)
        ),
    ]
    valid_runs = [
        run(row_sha2="a", job_name="dcv1", project_name="100001.x.y"),
        run(day=4, row_sha2="b", project_name=None),
    ]
    eligible_df = jobs.eligible_runs(
        spark, write_tables(tmp_path, job_runs=invalid_runs + valid_runs)
    )
    assert collect_sorted(eligible_df, "row_sha2", "project_prefix", "sub_str") == [
        ("a", "100001", "x"),
        ("b", None, ""),
    ]


def test_date_range_filter_spans_months_and_years(spark):
    days = [date(2023, 10, 1) + timedelta(offset) for offset in range(200)]
    df = make_df(
        spark,
        [(day, day.year, day.month, day.day) for day in days],
        "d date, year int, month int, day int",
    )
    start, end = date(2023, 11, 20), date(2024, 2, 3)
    assert collect_sorted(df.filter(filed_between(start, end)), "d") == [
        (day,) for day in days if start <= day <= end
    ]


def test_aliases_are_lower_cased_by_unicode_rules(spark):
    alias = "ÉİIΟΔΟΣ"
    assert collect_sorted(
        make_df(spark, [(alias,)], "alias string").select(lower_case("alias"))
    ) == [(alias.lower(),)]


def test_project_names_resolve_through_active_aliases_only(either_spark, tmp_path):
    aliases = [
        ("100001", "Apollo7"),
        ("100002", "gemini"),
        ("100003", "a.b"),
        ("100004", "dormant"),
    ]
    aliases += [("100009", "apollo7"), ("100003", "100003")]
    discovery_runs = [
        run(row_sha2=key, project_name=key) for key in ("100001", "100002", "100003")
    ]
    raw_names = [
        "apollo7",
        "Apollo7",
        "apollo7.x",
        "dormant",
        "gemini",
        "a.b",
        "100004",
    ]
    later_runs = [run(day=3, row_sha2=name, project_name=name) for name in raw_names]
    data_dir = write_tables(
        tmp_path,
        job_runs=discovery_runs + later_runs + later_runs,
        project_aliases=[{"project_id": key, "alias": alias} for key, alias in aliases],
    )
    assert collect_sorted(
        jobs.resolved_runs(either_spark, data_dir), "row_sha2", "project_name"
    ) == [
        *((key, key) for key in ("100001", "100002", "100003", "100004")),
        ("a.b", None),
        ("apollo7", "100001"),
        ("apollo7", "100009"),
        ("gemini", "100002"),
        ("gemini", "gemini"),
    ]


def test_canonical_job_is_longest_run_with_mean_runtime_as_label(spark, tmp_path):
    runtimes = [("a", 10), ("b", 20), ("d", 60), ("0", None)]
    runs = [
        run(seconds=seconds, row_sha2=key, job_description="x~1")
        for key, seconds in runtimes
    ]
    runs += [
        run(seconds=5, row_sha2=key, job_description="x~1", user_name=None)
        for key in "fe"
    ]
    runs += [run(seconds=None, row_sha2="g"), runs[0]]
    result = jobs.canonical_jobs(spark, write_tables(tmp_path, job_runs=runs))
    assert collect_sorted(
        result, "row_sha2", "n_runs", "target_runtime", "STDEV_runtime"
    ) == [
        ("d", 4, 30.0, pytest.approx(26.457513)),
        ("e", 2, 5.0, 0.0),
        ("g", 1, None, None),
    ]


def test_stddev_is_numerically_stable_for_large_values(spark):
    df = make_df(spark, [(10**12 + offset,) for offset in (1, 2, 3)], "seconds long")
    assert df.agg(integer_stddev("seconds")).first()[0] == pytest.approx(1.0)


def test_moving_averages_use_active_days_not_calendar_days(spark):
    rows = [("p", "u", date(2024, 1, 3 * i), float(i)) for i in range(1, 10)]
    daily_df = make_df(
        spark,
        rows,
        "project_name string, user_name string, start_time date, daily_mean double",
    )
    averages = (
        history.with_prior_average(history.with_moving_average(daily_df, 7), 7)
        .orderBy("start_time")
        .collect()
    )
    assert [row.moving_average for row in averages] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6]
    assert [row.prior_average for row in averages] == [
        None,
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]


def test_joins_latest_milestone_as_of_job_date(spark, tmp_path):
    def make_milestone(code, day, revision, phase_gate=None):
        return {
            "project_id": "100001",
            "version_code": "Published",
            "milestone_code": code,
            "phase_gate_milestone_code": phase_gate,
            "forecast_date": date(2024, 1, day),
            "design_revision_code": revision,
        }

    stages = {"M1": "design", "G1": "gate", "M2": "verify"}
    data_dir = write_tables(
        tmp_path,
        job_runs=[run(day=day, row_sha2=str(day)) for day in (1, 2, 3, 4)],
        project_plan=[
            make_milestone("M1", 2, "A", phase_gate="G1"),
            make_milestone("M1", 3, "B"),
            make_milestone("M2", 4, None, phase_gate="M2"),
        ],
        milestone_map=[
            {"milestone_code": code, "milestone_code_mapping": name}
            for code, name in stages.items()
        ],
    )
    result = features.project_features(spark, data_dir)
    assert collect_sorted(
        result, "row_sha2", "milestone_code_mapping", "design_revision_code"
    ) == [
        ("1", None, None),
        ("2", ["design", "gate"], ["A"]),
        ("3", ["design", "gate"], ["A"]),
        ("4", ["verify"], []),
    ]


def test_project_length_truncates_weeks_toward_zero(spark, tmp_path):
    start = date(2024, 2, 1)
    common_fields = {
        "version_code": "Published",
        "pf_product_group_name": "radio",
        "start_date": start,
    }
    projects = [
        {**common_fields, "project_id": str(i), "finish_date": start + timedelta(days)}
        for i, days in enumerate([6, 7, 13, -13])
    ]
    result = features.published_projects(
        spark, write_tables(tmp_path, projects=projects)
    )
    assert collect_sorted(result, "project_id", "project_length") == [
        ("0", 0),
        ("1", 1),
        ("2", 1),
        ("3", -1),
    ]


def test_profiles_exclude_users_missing_from_latest_snapshot(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_snapshots=[
            {"user_name": user, "ingestion_time": datetime(2024, 1, day)}
            for user, day in [("left", 1), ("ann", 1), ("ann", 2), ("new", 2)]
        ],
        user_allocations=[
            {"user_name": user, "skills": skill}
            for user, skill in [("left", "rf"), ("ann", "rf"), ("ann", None)]
        ],
    )
    profiles_df = features.current_user_profiles(spark, data_dir)
    assert collect_sorted(profiles_df, "user_name", "user_skills") == [
        ("ann", [None, "rf"]),
        ("new", None),
    ]


def test_packages_split_into_vendor_and_tool(spark, tmp_path):
    job = run()
    data_dir = write_tables(
        tmp_path,
        tool_usage=[
            make_tool_usage(job, name)
            for name in ("acme-sim-2.1", "standalone", "acme-", None)
        ],
    )
    assert collect_sorted(
        features.job_tool_sets(spark, data_dir), "tool", "vendor"
    ) == [(["", "sim"], ["acme"])]


def test_outliers_are_dropped_after_computing_moving_average(spark, tmp_path):
    max_runtime = Settings().max_runtime_seconds
    runs = [
        run(seconds=max_runtime, mem_req=math.nan, num_slots=None),
        run(seconds=max_runtime + 2),
        run(seconds=None),
    ]
    features_df = features.feature_table(spark, write_tables(tmp_path, job_runs=runs))
    assert collect_sorted(
        features_df,
        "target_runtime",
        "moving_average",
        "mem_req",
        "num_slots",
        "technology",
        "user_skills",
    ) == [(max_runtime, max_runtime + 1, 0.0, 1, "Not_mentioned", ["Not_mentioned"])]


def test_sharded_merge_returns_cross_product_for_shared_description(spark, tmp_path):
    runs = [
        run(job_description="x~1", user_name=f"u{i}", job_mem_usage=float(i))
        for i in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        job_runs=runs,
        tool_usage=[make_tool_usage(job, f"acme-{job['user_name']}") for job in runs],
    )
    merged_df = table.merge_by_description(
        Study(spark, data_dir).featured_jobs, combinations_per_task=20
    )
    assert collect_sorted(merged_df, "user_name", "job_mem_usage", "tool") == [
        (f"u{i}", j, [f"u{k}"]) for i in range(4) for j in range(4) for k in range(4)
    ]


def test_temporal_split_excludes_jobs_spanning_split_date(spark, tmp_path, caplog):
    day_ranges = {
        "train": (3, 3),
        "straddles": (3, 4),
        "test": (4, 5),
        "open": (3, None),
        "faulty": (4, 1),
    }
    runs = [
        run(
            day=start,
            row_sha2=name,
            finish_time_gmt=finish and datetime(2024, 1, finish, 23),
        )
        for name, (start, finish) in day_ranges.items()
    ]
    with caplog.at_level("INFO", "runcast"):
        result = features.temporal_split(spark, write_tables(tmp_path, job_runs=runs))
    assert collect_sorted(result, "split", "row_sha2") == [
        ("test", "faulty"),
        ("test", "test"),
        ("train", "faulty"),
        ("train", "train"),
    ]
    assert (
        "segment=all, split_date=2024-01-04, n_jobs=5, n_train=2, n_test=2, n_neither=2"
        in caplog.text
    )


def test_classifies_office_hours_by_weekday_and_hour(spread_spark):
    cases = [
        (datetime(2024, 1, 1, 8, 59), "Out_of_Office_Hour"),
        (datetime(2024, 1, 1, 10, 59), "Early_Morning"),
        (datetime(2024, 1, 2, 11), "Late_Morning"),
        (datetime(2024, 1, 3, 15), "Early_Afternoon"),
        (datetime(2024, 1, 4, 18), "Late_Afternoon"),
        (datetime(2024, 1, 4, 19), "Out_of_Office_Hour"),
        (datetime(2024, 1, 5, 21), "Just_before_weekend"),
        (datetime(2024, 1, 6, 10), "Out_of_Office_Hour"),
        (None, "Out_of_Office_Hour"),
    ]
    df = make_df(spread_spark, cases, "at timestamp_ntz, expected string")
    assert (
        collect_sorted(df.select("at", classify_office_hours("at").alias("found")))
        == cases
    )


def test_half_hour_slot_ignores_session_timezone_dst(spread_spark):
    dst_df = make_df(
        spread_spark, [(datetime(2024, 9, 29, 3, 29, 59, 999999),)], "at timestamp_ntz"
    )
    assert dst_df.select(half_hour_slot("at")).first()[0] == datetime(2024, 9, 29, 3)


def test_recent_submissions_are_filtered_and_sorted_by_slot(spread_spark, tmp_path):
    times = [
        datetime(2024, 1, 9),
        datetime(2023, 12, 29, 0, 29),
        datetime(2024, 1, 2),
        datetime(2023, 12, 29, 0, 30),
    ]
    data_dir = write_tables(
        tmp_path,
        job_runs=[run(submit_time_gmt=timestamp) for timestamp in times]
        + [run(user_name="nowhere")],
        user_snapshots=[
            {"user_name": "ann", "city": "Port", "ingestion_time": times[0]}
        ],
    )
    slots = [
        row.submit_slot
        for row in features.recent_submissions(spread_spark, data_dir).collect()
    ]
    assert slots == [times[3], times[2], times[0]]


def test_estimate_uses_last_two_runs_finished_before_submission(spread_spark, tmp_path):
    timings = {
        "a": (1, 2, 10),
        "c": (1, 3, 40),
        "b": (2, 3, 20),
        "d": (3, 3, 80),
        "e": (4, 5, 0),
    }
    runs = [
        run(
            seconds=seconds,
            row_sha2=name,
            submit_time_gmt=datetime(2024, 1, 1, submit_hour),
            finish_time_gmt=datetime(2024, 1, 1, finish_hour),
        )
        for name, (submit_hour, finish_hour, seconds) in timings.items()
    ]
    estimates_df = features.previous_run_estimates(
        spread_spark, write_tables(tmp_path, job_runs=runs * 2)
    )
    assert collect_sorted(
        estimates_df, "row_sha2", "n_earlier", "last_runtime", "estimated_runtime"
    ) == [
        ("a", 0, None, None),
        ("b", 0, None, None),
        ("c", 0, None, None),
        ("d", 1, 10, 10.0),
        ("e", 4, 80, 60.0),
    ]


def test_merges_only_jobs_with_shared_description(spark, monkeypatch):
    staged_dfs, original_stage = {}, table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda df, name: staged_dfs.setdefault(name, original_stage(df, name)),
    )
    feature_exprs = (
        f"id AS {name}" for name in table.ALL_FEATURES if name != "job_description"
    )
    features_df = spark.range(200).selectExpr(
        "string(nullif(greatest(id, 1), 199)) AS job_description", *feature_exprs
    )
    combinations = [(i, j, k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]
    merged_df = table.merge_by_description(features_df)
    assert collect_sorted(merged_df, "row_sha2", "city", "tool") == combinations + [
        (n, n, n) for n in range(2, 199)
    ]
    assert staged_dfs["sharing-jobs"].count() < 10
