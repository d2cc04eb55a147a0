"""Tests for the CLI and the settings file."""

from datetime import date

import pytest

from runcast import Settings
from runcast.cli import main
from runcast.plans.catalog import QUERIES
from tests.building import run, collect_sorted, write_tables


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_applies_settings_file_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", job_runs=[run(1), run(9, cluster_name="lab"), run(9)]
    )
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "out")
    settings_path.write_text(
        '[runs]\nlog_days = [2024-01-08, 2024-01-09]\nclusters = ["lab"]\n'
    )
    main(
        [
            "run",
            "canonical_jobs",
            "--data",
            data_dir,
            "--settings",
            str(settings_path),
            "--out",
            output_path,
        ]
    )
    assert collect_sorted(
        spark.read.parquet(output_path), "start_time", "cluster_name"
    ) == [(date(2024, 1, 9), "lab")]


def test_upsert_persists_table_to_store(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", job_runs=[run(job_description="nightly~1")]
    )
    main(
        [
            "run",
            "job_table_upsert",
            "--data",
            data_dir,
            "--store",
            str(tmp_path / "store"),
        ]
    )
    assert "nightly~1" in capsys.readouterr().out
    assert (tmp_path / "store/job_days").is_dir()


def test_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "alias_map", "--data", "anywhere", "--store", "elsewhere"])
    assert "alias_map takes no --store" in capsys.readouterr().err


@pytest.mark.parametrize(
    "changes", [{"runz": {}}, {"tree": {"depth": 3}}, {"keywords": {"match": "fuzzy"}}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings().changed(**changes)
