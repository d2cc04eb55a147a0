"""Tests for streaming queries with incremental input, late duplicates and mid-batch failures."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runcast import Settings
from runcast.plans import streams
from runcast.sources import batch_table, tables
from runcast.streaming.copies import deduplicate_run_stream
from tests.awkward import write_awkward_tables
from tests.building import (
    append_rows,
    run,
    collect_sorted,
    make_tool_usage,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql

LOG_TABLES = ("job_runs", "tool_usage")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return Path(write_awkward_tables(tmp_path_factory.mktemp("awkward")))


def fail_at_commit_marker(monkeypatch, after_writing):
    """Make the next batch of any stored table fail just before or just after its commit marker is written."""
    original_write = batch_table.write_text

    def write_with_failure(*args):
        monkeypatch.undo()
        if after_writing:
            original_write(*args)
        raise InterruptedError

    monkeypatch.setattr(batch_table, "write_text", write_with_failure)


def copy_incrementally(source_dir, target_dir):
    """Copy a dataset in three batches, yielding each batch index. The first covers the alias discovery days."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in LOG_TABLES)),
    )
    runs, usage = (
        pq.read_table(source_dir / f"{name}.parquet").to_pylist() for name in LOG_TABLES
    )
    early = [row for row in runs if row["day"] <= 2]
    late = [row for row in runs if row["day"] > 2]
    for batch_id, batch in enumerate(
        [early, late[::2], late[1::2] + random.Random(1).sample(early, 100)]
    ):
        append_rows(target_dir, "job_runs", batch)
        append_rows(target_dir, "tool_usage", usage[batch_id::3])
        yield batch_id


@pytest.mark.parametrize(
    "name",
    [
        "stream_job_runtimes",
        "stream_submission_counts",
        "stream_job_tools",
        "stream_moving_average",
    ],
)
def test_incrementally_updated_table_matches_batch_result(
    spark, awkward, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    store = str(tmp_path / "store")
    query = getattr(streams, name)
    for batch_id in copy_incrementally(awkward, data_dir):
        if batch_id:
            fail_at_commit_marker(monkeypatch, after_writing=batch_id == 1)
            with pytest.raises(StreamingQueryException):
                query(spark, str(data_dir), store=store)
        result_df = query(spark, str(data_dir), store=store)
    assert_matches_reference_sql(result_df, name, str(data_dir))


def test_resolved_runs_are_appended_exactly_once_on_batch_replay(
    spark, awkward, tmp_path
):
    data_dir = tmp_path / "data"
    store = tmp_path / "store"
    for batch_id in copy_incrementally(awkward, data_dir):
        streams.stream_resolved_runs(spark, str(data_dir), store=str(store))
        # Delete the commit log entry to simulate a failure just before the batch was committed.
        for filename in (
            str(batch_id),
            f".{batch_id}.crc",
            f"{batch_id}.crc",
            f".{batch_id}.crc.crc",
        ):
            (store / "checkpoint/commits" / filename).unlink(missing_ok=True)
        result_df = streams.stream_resolved_runs(spark, str(data_dir), store=str(store))
    assert_matches_reference_sql(result_df, "stream_resolved_runs", str(data_dir))


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    data_dir = tmp_path / "data"
    store = tmp_path / "store"
    n_files = len(list(copy_incrementally(awkward, data_dir)))
    assert_matches_reference_sql(
        streams.stream_job_runtimes(spark, str(data_dir), store=str(store)),
        "stream_job_runtimes",
        str(data_dir),
    )
    assert len(list(store.glob("table/*.changes.*"))) == n_files


def test_duplicate_burst_is_reduced_before_stateful_deduplication(spark, tmp_path):
    duplicates = [run()] * 3000
    data_dir = write_tables(tmp_path / "data", job_runs=[*duplicates, run()])
    append_rows(data_dir, "job_runs", duplicates)
    writer = deduplicate_run_stream(
        tables.Tables(spark, data_dir).stream("job_runs")
    ).writeStream.format("noop")
    query = (
        writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state_metrics = query.lastProgress["stateOperators"][0]
    assert state_metrics["numRowsTotal"] == 2
    assert state_metrics["customMetrics"]["numDroppedDuplicateRows"] <= 1


def test_longer_run_reassigns_job_and_updates_later_moving_averages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", job_runs=[run(1, 10, job_description="moves~"), run(2, 30)]
    )
    store = str(tmp_path / "store")
    columns = ("project_name", "start_time", "moving_average")
    assert collect_sorted(
        streams.stream_moving_average(spark, data_dir, store=store), *columns
    ) == [
        ("100001", date(2024, 1, 1), 10),
        ("100001", date(2024, 1, 2), 20),
    ]
    append_rows(
        data_dir,
        "job_runs",
        [run(3, 99, job_description="moves~", project_name="100002")],
    )
    assert collect_sorted(
        streams.stream_moving_average(spark, data_dir, store=store), *columns
    ) == [
        ("100001", date(2024, 1, 2), 30),
        ("100002", date(2024, 1, 3), 99),
    ]


def test_resumed_tagger_reuses_its_dictionary(spark, tmp_path, monkeypatch):
    settings = Settings().changed(keywords={"min_jobs": 0})
    store = str(tmp_path / "store")
    initial_runs = [
        run(1, row_sha2="a", job_cmd="netlist"),
        run(4, row_sha2="b", job_cmd=None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        job_runs=initial_runs,
        tool_usage=[make_tool_usage(initial_runs[0], "acme-spice")],
    )
    streams.stream_tool_tags(spark, data_dir, settings, store)

    new_runs = [
        run(2, row_sha2="c", job_cmd="rules"),
        run(9, row_sha2="d", job_cmd="x netlist2"),
    ]
    append_rows(data_dir, "job_runs", [*new_runs, initial_runs[0]])
    append_rows(data_dir, "tool_usage", [make_tool_usage(new_runs[0], "acme-lint")])
    fail_at_commit_marker(monkeypatch, after_writing=True)
    with pytest.raises(StreamingQueryException):
        streams.stream_tool_tags(spark, data_dir, settings, store)
    append_rows(data_dir, "job_runs", new_runs)
    tags_df = streams.stream_tool_tags(spark, data_dir, settings, store)
    assert collect_sorted(tags_df, "row_sha2", "tool_extracted") == [
        ("a", "spice"),
        ("b", "None"),
        ("c", "None"),
        ("d", "spice"),
    ]


def test_resumed_estimator_reuses_its_model_and_flags_training_rows(spark, tmp_path):
    initial_runs = [
        run(1, 50, row_sha2="a"),
        run(1, row_sha2="failed", job_exit_status="EXIT"),
        run(2, 9, row_sha2="newest"),
    ]
    data_dir = write_tables(tmp_path / "data", job_runs=initial_runs)
    store = str(tmp_path / "store")
    streams.stream_runtime_estimates(spark, data_dir, store=store)
    append_rows(data_dir, "job_runs", [run(1, 7000, row_sha2="late"), initial_runs[0]])
    estimates_df = streams.stream_runtime_estimates(spark, data_dir, store=store)
    assert collect_sorted(
        estimates_df, "row_sha2", "in_training", "predicted_runtime"
    ) == [
        (name, name == "a", pytest.approx(50))
        for name in ("a", "failed", "late", "newest")
    ]
