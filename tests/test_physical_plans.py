"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from runcast import Study
from runcast.models.encoders import BinaryEncoder
from runcast.models.inputs import FEATURES, Features, TargetTransform
from runcast.models.preparation import prepare_training_data
from runcast.models.specs import ModelSpec
from runcast.plans import features, jobs, keywords, models, reports
from runcast.plans.study import MODEL_INPUT_COLUMNS
from runcast.settings import TreeSettings
from tests.building import run, collect_sorted, make_tool_usage, write_tables
from tests.comparing import explained


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(explained(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def count_shuffles_with_column(column, plan):
    """Count the shuffle exchanges in the plan whose input includes the column."""
    return sum(
        f"{column}#" in shuffle_input
        for shuffle_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    )


def test_run_filters_are_pushed_down_to_scan(spark, small_data):
    pushed_filters = re.search(
        "PushedFilters: (.*)", explained(jobs.eligible_runs(spark, small_data))
    ).group(1)
    for predicate in (
        "year,2024",
        "StringContains(job_description,~)",
        "In(cluster_name",
        "EqualTo(job_exit_status,DONE)",
    ):
        assert predicate in pushed_filters


def test_unused_command_column_is_pruned(spark, small_data):
    schemas = re.findall(
        "ReadSchema: (.*)",
        explained(features.runtime_moving_average(spark, small_data)),
    )
    assert schemas and not any("job_cmd" in schema for schema in schemas)


def test_runs_are_partially_deduplicated_and_aggregated_before_shuffle(
    spark, small_data
):
    plan = explained(Study(spark, small_data, details=["start_time"]).jobs)
    assert plan.count("job_runs.parquet") == 1
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "row_sha2",
        "job_description",
    ]
    assert "row_number(), 1, Partial" in plan
    assert "partial_min(run" in plan


@pytest.mark.parametrize("query", [jobs.canonical_jobs, features.tool_features])
def test_commands_are_shuffled_once_after_partial_deduplication(
    either_spark, small_data, query
):
    plan = explained(query(either_spark, small_data))
    assert count_shuffles_with_column("job_cmd", plan) == 1 and not re.search(
        r"struct\(untimed.*job_cmd", plan
    )
    assert plan.count("row_number(), 1, Partial") == 2 and "partial_min(run" in plan


def test_tool_join_does_not_reshuffle_jobs(spark, small_data):
    plans = (
        explained(query(spark, small_data))
        for query in (jobs.canonical_jobs, features.tool_features)
    )
    keys_without_tools, keys_with_tools = (
        sorted(re.findall(r"hashpartitioning\((\w+)", plan)) for plan in plans
    )
    assert (
        keys_with_tools
        == ["job_description", *keys_without_tools]
        == [*["job_description"] * 2, *["row_sha2"] * 3]
    )


def test_feature_join_does_not_shuffle_commands(spread_spark, small_data):
    holdout = Study(spread_spark, small_data).holdout
    assert (
        count_shuffles_with_column(
            "job_cmd", explained(holdout.prepared.select(*MODEL_INPUT_COLUMNS))
        )
        == 0
    )


def test_binary_encoding_shuffles_jobs_twice_unless_broadcast(spark, spread_spark):
    def encode_categories(session):
        category_exprs = [
            f"string(id % {i + 2}) AS {name}"
            for i, name in enumerate(FEATURES.categorical)
        ]
        df = session.range(60).selectExpr("string(id) AS row_sha2", *category_exprs)
        return BinaryEncoder.fit(df.where("id < 9"), FEATURES.categorical).transform(df)

    broadcast_df = encode_categories(spark)
    shuffled_df = encode_categories(spread_spark)
    assert [
        count_shuffles_with_column("row_sha2", explained(df))
        for df in (broadcast_df, shuffled_df)
    ] == [0, 2]
    assert collect_sorted(shuffled_df, *broadcast_df.columns) == collect_sorted(
        broadcast_df
    )


def test_additional_segments_need_no_extra_staging_or_count_scans(
    spark, staged_plans, monkeypatch
):
    columns = (
        "string(id) AS row_sha2",
        "string(id % 3) AS segment",
        "string(id % 7) AS kind",
        "id / 9 AS size",
    )
    df = spark.range(90).selectExpr(*columns, "id / 2 AS target_runtime")
    feature_set = Features(("kind",), ("size",))
    specs = [
        ModelSpec(
            segment, BinaryEncoder, TreeSettings(), TargetTransform.SECONDS, feature_set
        )
        for segment in "012"
    ]
    for method_name in ("count", "agg"):
        monkeypatch.setattr(type(df), method_name, None)
    prepare_training_data(specs[:1], df)
    single_segment_writes = len(staged_plans)
    assert [
        (segment_data.size, segment_data.mean)
        for _, segment_data in prepare_training_data(specs, df)
    ] == [(30, 21.75), (30, 22.25), (30, 22.75)]
    assert len(staged_plans) == 2 * single_segment_writes


def test_feature_table_shuffles_jobs_once_without_broadcast(spread_spark, small_data):
    plan = explained(Study(spread_spark, small_data).feature_table)
    assert "Broadcast" not in plan
    assert (
        len(re.findall(r"hashpartitioning\(.*_salt", plan))
        == plan.count("hashpartitioning")
        == 2
    )


@pytest.mark.slow
def test_feature_pipeline_avoids_python_execution_and_nested_loop_joins(
    spark, small_data, staged_plans
):
    staged_plans.append(explained(models.target_encoded_features(spark, small_data)))
    assert len(staged_plans) > 10
    assert not re.findall(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|ExistingRDD",
        "".join(staged_plans),
    )


def test_keyword_search_runs_once_without_shuffling_commands(
    spread_spark, small_data, staged_plans
):
    staged_plans.append(explained(keywords.keyword_precision(spread_spark, small_data)))
    (search_plan,) = [plan for plan in staged_plans if "Contains(text" in plan]
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", search_plan)
    assert shuffle_inputs and not re.findall("text|job_cmd", "".join(shuffle_inputs))


@pytest.mark.parametrize(
    "query",
    [
        features.recent_submissions,
        features.local_submit_times,
        reports.office_hours_runtimes,
    ],
)
def test_run_log_is_aggregated_once_when_sites_are_not_broadcast(
    spread_spark, small_data, staged_plans, query
):
    assert "job_runs.parquet" not in explained(query(spread_spark, small_data))
    assert sum("partial_min(run" in plan for plan in staged_plans) == 1


@pytest.mark.parametrize("hot", [False, True])
def test_only_hot_job_keys_need_an_extra_shuffle(
    spark, tmp_path, staged_plans, monkeypatch, hot
):
    monkeypatch.setattr("runcast.features.jobs.MIN_HOT_RUNS", 20 if hot else 100)
    runs = [
        run(seconds=n % 7 or None, job_description="flow~busy", user_name=None)
        for n in range(30)
    ]
    runs += [
        run(seconds=n % 3, job_description=f"flow~{n % 5}", project_name="owl")
        for n in range(15)
    ]
    aliases = [
        {"project_id": project_id, "alias": "owl"}
        for project_id in ("100001", "100002")
    ]
    usage = [
        make_tool_usage(runs[0], "acme-lint"),
        make_tool_usage(runs[-1], "acme-sim"),
    ]
    study = Study(
        spark,
        write_tables(
            tmp_path,
            job_runs=runs + runs[::2],
            project_aliases=aliases,
            tool_usage=usage,
        ),
    )
    staged_df = study.tooled_jobs
    expected_df = study.jobs_with_tools
    assert count_shuffles_with_column("row_sha2", staged_plans[-1]) == 1 + hot
    assert collect_sorted(staged_df, "n_runs") == [(6,)] * 5 + [(30,)]
    assert collect_sorted(staged_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_schedule_replay_prunes_columns_unused_by_models(spark, tmp_path, staged_plans):
    replay_df = models.schedule_replay(
        spark, write_tables(tmp_path, job_runs=[run(1), run(2)])
    )
    assert collect_sorted(replay_df, "n_jobs") == [(1,)]
    assert not re.findall("job_mem_usage|sub_str", "".join(staged_plans))
