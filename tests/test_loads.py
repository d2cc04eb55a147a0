"""Tests for table loads under reruns, data corrections and interrupted writes."""

import re
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, input_file_name
from pyspark.sql.types import StructType

from runcast import Study
from runcast.loads.feature_store import publish_features
from runcast.loads.job_table import JobTable
from runcast.loads.log_days import compute_day_fingerprints, cached_day_fingerprints
from runcast.loads.run_log import RunLog
from runcast.plans import loads
from runcast.settings import RunRules
from runcast.sources import batch_table
from runcast.sources.batch_table import KeyedTable
from runcast.sources.tables import Tables
from tests.building import append_rows, make_df, run, collect_sorted, write_tables
from tests.comparing import assert_matches_reference_sql, assert_same_table, explained

KEY_VALUE_SCHEMA = "key string, value int"


def stop(*_):
    raise InterruptedError


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        snapshot_every=2,
    )
    expected = {}
    assert collect_sorted(table.read()) == []
    for batch_id, keys in enumerate(
        [["a", None], ["b"], ["a"], [], [None, "c"], ["b"]]
    ):
        table.write(
            f"batch.{batch_id}",
            make_df(spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA),
        )
        table.write("batch.0", make_df(spark, [("repeated", -1)], KEY_VALUE_SCHEMA))
        expected.update(dict.fromkeys(keys, batch_id))
        assert sorted(collect_sorted(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
    joined_df = table.summarise_beside_stored(
        make_df(spark, [(None, 8), (None, 1), ("z", 7)], KEY_VALUE_SCHEMA),
        F.sum("value"),
    )
    assert collect_sorted(joined_df, "key", "new", "stored.value") == [
        ("z", 7, None),
        (None, 9, 4),
    ]

    assert len(table.superseded_folders()) == 4
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert (
        dict(collect_sorted(table.read())) == expected
        and not table.superseded_folders()
    )


def test_small_batch_does_not_shuffle_full_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.write(
        "all", spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    batch_df = spark.range(100).selectExpr("string(id * 7) AS key", "1 AS value")
    joined_df = table.summarise_beside_stored(batch_df, F.sum("value"))
    assert sorted(row.stored.value for row in joined_df.collect()) == list(
        range(0, 700, 7)
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", explained(joined_df)
    )
    assert 100 <= sum(map(float, shuffle_row_counts)) < 2500


def test_small_batch_prunes_buckets_and_handles_bucket_count_changes(spark, tmp_path):
    def open_table(num_buckets):
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(KEY_VALUE_SCHEMA),
            ["key"],
            buckets=num_buckets,
        )

    def look_up_keys(num_buckets):
        return open_table(num_buckets).summarise_beside_stored(
            make_df(spark, [("7", 1), (None, 1)], KEY_VALUE_SCHEMA), F.sum("value")
        )

    open_table(16).write(
        "all",
        spark.range(1000).selectExpr(
            "nullif(string(id), '5') AS key", "int(id) AS value"
        ),
    )
    assert collect_sorted(look_up_keys(16), "key", "stored.value") == [
        ("7", 7),
        (None, 5),
    ]
    assert (
        len(
            {
                path.rsplit("/", 1)[0]
                for path in look_up_keys(16).inputFiles()
                if str(tmp_path) in path
            }
        )
        == 2
    )
    open_table(3).write("more", make_df(spark, [("7", -7)], KEY_VALUE_SCHEMA))
    for num_buckets in (1, 3, 16):
        assert collect_sorted(look_up_keys(num_buckets), "key", "stored.value") == [
            ("7", -7),
            (None, 5),
        ]
    assert open_table(3).read().count() == 1000


def test_fingerprint_cache_reads_only_new_and_changed_files(spark, tmp_path):
    def assert_cache_up_to_date(files_read):
        runs_df = Tables(spark, data_dir).read("job_runs")
        assert cached_day_fingerprints(
            runs_df, str(tmp_path / "files")
        ) == compute_day_fingerprints(runs_df)
        subtotals_df = spark.read.parquet(str(tmp_path / "files/0*"))
        assert (
            subtotals_df.select("file_path", "_position").distinct().count()
            == files_read
        )

    data_dir = write_tables(tmp_path / "in", job_runs=[run(1), run(2)])
    assert_cache_up_to_date(files_read=1)
    assert_cache_up_to_date(files_read=1)
    append_rows(data_dir, "job_runs", [run(2), run(3)])
    assert_cache_up_to_date(files_read=2)
    (tmp_path / "in/job_runs.parquet/part-1.parquet").unlink()
    assert_cache_up_to_date(files_read=2)
    append_rows(data_dir, "job_runs", [run(4)])
    assert_cache_up_to_date(files_read=3)


def test_upsert_reprocesses_days_with_late_or_corrected_runs(spark, tmp_path):
    def make_job_run(day, seconds, job="a~"):
        return run(day, seconds, job_description=job)

    store_dir = str(tmp_path / "store")
    first_day_run = make_job_run(1, 10)
    data_dir = write_tables(
        tmp_path / "in", job_runs=[first_day_run, make_job_run(2, 30)]
    )
    loads.job_table_upsert(spark, data_dir, store=store_dir)
    append_rows(
        data_dir, "job_runs", [make_job_run(2, 500), make_job_run(2, 7, "new~")]
    )
    updated_df = loads.job_table_upsert(spark, data_dir, store=store_dir)
    assert collect_sorted(
        updated_df, "job_description", "n_runs", "target_runtime"
    ) == [("a~", 3, 180.0), ("new~", 1, 7.0)]
    assert_matches_reference_sql(updated_df, "job_table_upsert", data_dir)

    corrected_dir = write_tables(
        tmp_path / "corrected",
        job_runs=[first_day_run, *(make_job_run(2, n, "other~") for n in range(3))],
    )
    assert_matches_reference_sql(
        loads.job_table_upsert(spark, corrected_dir, store=store_dir),
        "job_table_upsert",
        corrected_dir,
    )


def test_invalid_runs_are_quarantined_with_reason(spark, tmp_path):
    invalid_cases = {
        "missing_start": {"start_time_gmt": None},
        "missing_finish": {"finish_time_gmt": None},
        "missing_runtime": {"job_run_time": None},
        "negative_runtime": {"job_run_time": -1},
        "finish_before_start": {"finish_time_gmt": datetime(1970, 1, 1)},
    }
    valid_run = run(seconds=0)
    data_dir = write_tables(
        tmp_path / "in",
        job_runs=[
            valid_run,
            valid_run,
            *(run(row_sha2=k, **v) for k, v in invalid_cases.items()),
        ],
    )
    assert collect_sorted(
        loads.run_log_load(spark, data_dir, store=str(tmp_path / "out"))
    ) == [(date(2024, 1, 1), 7, 1, 5, 1, 0)]
    run_log = RunLog(spark, str(tmp_path / "out"))
    assert collect_sorted(run_log.quarantined(), "row_sha2", "reason") == [
        (reason, reason) for reason in sorted(invalid_cases)
    ]
    assert [row.asDict() for row in run_log.stored().collect()] == [valid_run]
    assert (tmp_path / "out/run_log.parquet/year=2024/month=1/day=1").is_dir()


def test_reload_overwrites_only_affected_log_and_quarantine_partitions(spark, tmp_path):
    store_dir = str(tmp_path / "out")
    initial_runs = [
        run(day, seconds, row_sha2=f"old {day} {seconds}")
        for day in (1, 2, 3)
        for seconds in (5, None)
    ]
    loads.run_log_load(
        spark, write_tables(tmp_path / "first", job_runs=initial_runs), store=store_dir
    )
    corrected_runs = [run(2, row_sha2="new good"), run(3, -1, row_sha2="new bad")]
    corrected_dir = write_tables(tmp_path / "second", job_runs=corrected_runs)
    for _ in range(2):
        summary_df = loads.run_log_load(spark, corrected_dir, store=store_dir)
        assert collect_sorted(summary_df, "n_rows", "n_quarantined", "n_stored") == [
            (1, 0, 1),
            (1, 1, 0),
        ]
    assert collect_sorted(RunLog(spark, store_dir).stored(), "day", "row_sha2") == [
        (1, "old 1 5"),
        (2, "new good"),
    ]
    assert collect_sorted(
        RunLog(spark, store_dir).quarantined(), "day", "row_sha2"
    ) == [(1, "old 1 None"), (3, "new bad")]


def test_backfill_writes_one_file_per_day(spread_spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", job_runs=[run(day) for day in range(1, 13) for _ in range(10)]
    )
    summary_df = loads.run_log_load(spread_spark, data_dir, store=str(tmp_path / "out"))
    assert collect_sorted(summary_df, "n_stored") == [(10,)] * 12
    assert len(RunLog(spread_spark, str(tmp_path / "out")).stored().inputFiles()) == 12


def test_publish_features_preserves_data_and_overwrites_existing_table(
    spark, small_data, tmp_path
):
    features_df = Study(spark, small_data).feature_table
    publish_features(
        features_df.withColumn("start_time_gmt", expr("TIMESTAMP_NTZ '2020-01-01'")),
        str(tmp_path),
    )
    stored_df = publish_features(features_df, str(tmp_path))
    assert_same_table(stored_df.drop("start_date").toArrow(), features_df.toArrow())
    assert (tmp_path / "feature_table.parquet/start_date=2024-01-02").is_dir()


def test_job_table_handles_interrupted_repeated_and_late_loads(
    spark, small_data, tmp_path, monkeypatch
):
    runs_df = Tables(spark, small_data).read("job_runs")
    table = JobTable(spark, str(tmp_path), RunRules())
    for _ in range(2):
        table.apply_day(runs_df.filter("day = 3"), date(2024, 1, 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_table, "write_text", stop)
        table.apply_day(runs_df, date(2024, 1, 1))
    assert table.applied_days() == [date(2024, 1, 3)]

    assert_matches_reference_sql(
        loads.job_table_upsert(spark, small_data, store=str(tmp_path)),
        "job_table_upsert",
        small_data,
    )
    assert [day.day for day in table.applied_days()] == [3, 31, 1, 2, 4, 5]


def test_publish_features_compacts_only_small_date_partitions(spark, tmp_path):
    day_offset_expr = "CASE WHEN id % 50 > 1 THEN 0 WHEN id % 50 = 1 THEN 1 END"
    start_time_expr = f"timestampadd(DAY, {day_offset_expr}, TIMESTAMP_NTZ '2024-01-01') AS start_time_gmt"
    stored_df = publish_features(
        spark.range(200, numPartitions=4).selectExpr("id", start_time_expr),
        str(tmp_path),
    )
    by_date = stored_df.withColumn("file", input_file_name()).groupBy("start_date")
    expected = [(date(2024, 1, 1), 192, 4), (date(2024, 1, 2), 4, 1), (None, 4, 1)]
    assert (
        collect_sorted(
            by_date.agg(count("*").alias("rows"), count_distinct("file").alias("files"))
        )
        == expected
    )
