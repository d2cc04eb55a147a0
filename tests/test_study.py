"""Check that a study reuses intermediate results and does not leak the holdout day into training."""

import pyarrow.parquet as pq

from runcast import Settings, Study
from runcast.concurrency import computed_once, map_concurrently
from runcast.models.runtime_model import RuntimeModel
from runcast.models.specs import unified_spec
from runcast.sources.schemas import SCHEMAS
from tests.building import run, collect_sorted, make_tool_usage, write_tables


def test_threads_share_one_computation_and_inherit_the_job_group(spark):
    class CallCounter:
        calls = 0

        @computed_once
        def size(self):
            self.calls += 1
            return spark.range(10).count()

    counter = CallCounter()
    context = spark.sparkContext
    context.setJobGroup("nightly", "")
    try:
        results = map_concurrently(
            spark,
            lambda _: (counter.size, context.getLocalProperty("spark.jobGroup.id")),
            range(4),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(10, "nightly")] * 4
    assert counter.calls == 1


def test_holdout_jobs_do_not_leak_into_dictionary_encoder_or_tree(
    spark, small_data, tmp_path
):
    settings = Settings().changed(keywords={"min_jobs": 10})

    def fit_and_collect_artifacts(holdout):
        model = RuntimeModel.fit(unified_spec(settings), holdout.train)
        predictions = collect_sorted(
            model.predict(holdout.train), "row_sha2", "predicted_runtime"
        )
        return (
            collect_sorted(holdout.tagger.owners),
            collect_sorted(model.encoder.codes),
            predictions,
        )

    original = Study(spark, small_data, settings).holdout
    test_only_keys = set(collect_sorted(original.test, "row_sha2")) - set(
        collect_sorted(original.train, "row_sha2")
    )
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for row in tables["job_runs"]:
        if (row["row_sha2"],) in test_only_keys:
            row.update(job_cmd="novel " * 50, user_group="A novel group", mem_req=1e9)
    modified = Study(spark, write_tables(tmp_path, **tables), settings).holdout

    assert set(collect_sorted(modified.test, "user_group")) == {("A novel group",)}
    expected = fit_and_collect_artifacts(original)
    assert all(expected)
    assert fit_and_collect_artifacts(modified) == expected


def test_holdouts_share_one_table_but_use_separate_dictionaries(spark, tmp_path):
    logged_jobs = [(1, "deck", "sim"), (2, "rules", "lint"), (3, "deck rules", "lint")]
    runs = [run(day, job_cmd=command) for day, command, _ in logged_jobs]
    usage = [
        make_tool_usage(job_run, f"acme-{tool}")
        for job_run, (*_, tool) in zip(runs, logged_jobs)
    ]
    settings = Settings().changed(keywords={"min_jobs": 0})
    study = Study(
        spark, write_tables(tmp_path, job_runs=runs, tool_usage=usage), settings
    )
    holdouts = study.holdouts(2)
    latest_df, earlier_df = study.model_rows(holdouts)
    assert set(latest_df.inputFiles()) == set(earlier_df.inputFiles())
    assert collect_sorted(latest_df, "split", "tool_extracted") == [
        ("test", "lint@sim"),
        ("train", "lint"),
        ("train", "sim"),
    ]
    assert collect_sorted(earlier_df, "split", "tool_extracted") == [
        ("test", "None"),
        ("train", "sim"),
    ]
    assert collect_sorted(earlier_df) == collect_sorted(holdouts[1].model_rows)
