"""Tests for reading source tables and storing intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from runcast import Study
from runcast.plans import features, jobs, reports, streams
from runcast.sources.databases import named_tables
from runcast.sources.schemas import SchemaMismatch
from runcast.sources.scratch import checkpoint, new_folder, scratch_scope, stage
from runcast.sources.tables import Tables
from tests.building import make_df, run, collect_sorted, write_tables
from tests.comparing import assert_matches_reference_sql


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("project_id string", "project_aliases.alias is missing"),
        (
            "project_id int, alias string",
            "project_aliases.project_id is int, expected string",
        ),
    ],
)
def test_schema_mismatch_reports_table_and_column(spark, tmp_path, columns, message):
    data_dir = write_tables(tmp_path)
    make_df(spark, [], columns).write.mode("overwrite").parquet(
        f"{data_dir}/project_aliases.parquet"
    )
    with pytest.raises(SchemaMismatch, match=message):
        reports.input_profile(spark, data_dir)


def test_date_partitioned_log_supports_partition_pruning_and_streaming(spark, tmp_path):
    runs_df = Tables(
        spark, write_tables(tmp_path / "flat", job_runs=[run(day) for day in (1, 4, 5)])
    ).read("job_runs")
    runs_df.write.partitionBy("year", "month", "day").parquet(
        str(tmp_path / "job_runs.parquet")
    )
    assert streams.stream_job_runtimes(spark, str(tmp_path)).count() == 3

    # Add a deliberately corrupt file to a partition that must be pruned.
    (tmp_path / "job_runs.parquet/year=2024/month=1/day=5/broken.parquet").write_text(
        "not Parquet"
    )
    assert len(jobs.eligible_runs(spark, str(tmp_path)).collect()) == 2


def test_catalog_tables_produce_same_features_and_keep_files_when_dropped(
    spark, small_data
):
    with named_tables(spark, small_data) as table_names:
        assert len({name.split(".")[0] for name in table_names.values()}) == 3
        features_df = features.feature_table(spark, table_names)
    assert not spark.catalog.tableExists(table_names["job_runs"])
    assert_matches_reference_sql(features_df, "feature_table", small_data)


def test_catalog_table_supports_schema_validation_partition_pruning_and_streaming(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "split")
    runs_df = Tables(
        spark, write_tables(tmp_path / "flat", job_runs=[run(day) for day in (1, 4, 5)])
    ).read("job_runs")
    runs_df.write.mode("overwrite").partitionBy("year", "month", "day").parquet(
        f"{data_dir}/job_runs.parquet"
    )
    with named_tables(spark, data_dir) as table_names:
        assert streams.stream_job_runtimes(spark, table_names).count() == 3
        # Add a deliberately corrupt file to a partition that must be pruned.
        Path(
            data_dir, "job_runs.parquet/year=2024/month=1/day=5/broken.parquet"
        ).write_text("not Parquet")
        spark.catalog.refreshTable(table_names["job_runs"])
        assert len(jobs.eligible_runs(spark, table_names).collect()) == 2
        with pytest.raises(SchemaMismatch, match="job_runs.row_sha2 is missing"):
            jobs.eligible_runs(spark, {"job_runs": table_names["projects"]})
    assert len(list(Path(data_dir).rglob("part-*.parquet"))) == 12


def test_staging_uses_configured_directory_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session._jconf.setConfString("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").write_text("not ours")
    unscoped_df = stage(session.range(2), "outside")
    with scratch_scope(session):
        files = [
            Path(name.removeprefix("file://"))
            for name in stage(session.range(3), "inside").inputFiles()
        ]
        assert files and all(tmp_path in file.parents for file in files)
    assert not any(file.exists() for file in files)
    assert collect_sorted(unscoped_df) == [(0,), (1,)]
    assert (tmp_path / "foreign").exists()


def test_checkpoint_is_written_to_files(spark):
    df = checkpoint(spark.range(0, 6, 1, 3))
    assert len(collect_sorted(df)) == 6
    assert list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
            "rdd-*/part-00002"
        )
    )


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(cluster_session, "jobs")


def test_explicit_checkpoint_directory_takes_precedence_in_local_mode():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: "file:/chosen"
    )
    assert new_folder(
        SimpleNamespace(conf={}, sparkContext=context), "jobs"
    ).startswith("file:/chosen/")


def test_concurrent_scratch_scopes_are_isolated(spark):
    entered, staged, exited = (Barrier(2, timeout=120) for _ in range(3))

    def exit_scope_first():
        with scratch_scope(spark):
            entered.wait()
            stage(spark.range(1), "first")
            staged.wait()
        exited.wait()

    def exit_scope_last():
        with scratch_scope(spark):
            entered.wait()
            df = stage(spark.range(2), "last")
            staged.wait()
            exited.wait()
            return collect_sorted(df)

    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(exit_scope_first), pool.submit(exit_scope_last)]
    assert [future.result() for future in futures] == [None, [(0,), (1,)]]


def test_closing_study_deletes_only_its_own_tables(spark, small_data):
    other_study = Study(spark, small_data)
    with Study(spark, small_data) as study:
        files = [
            Path(instance.routes.inputFiles()[0].removeprefix("file://"))
            for instance in (study, other_study)
        ]
    assert [file.exists() for file in files] == [False, True]
