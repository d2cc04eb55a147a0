"""Compare the approximate reports with exact results."""

import os
from bisect import bisect_left, bisect_right

import pytest

from runcast.plans import keywords, reports
from tests.awkward import write_awkward_tables
from tests.building import run, write_tables
from tests.comparing import run_sql, get_reference_rows


@pytest.fixture(scope="module", params=["large sample", "awkward", "empty"])
def data(request, tmp_path_factory):
    if request.param == "large sample":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return {"awkward": write_awkward_tables, "empty": write_tables}[request.param](
        tmp_path_factory.mktemp("data")
    )


def assert_frequent_words_within_bounds(spark, data_dir):
    exact = {
        row["word"]: row["n_occurrences"]
        for row in get_reference_rows("command_word_counts", data_dir)
    }
    total = sum(exact.values())
    estimates = dict(keywords.approx_frequent_words(spark, data_dir).collect())
    assert {word for word, count in exact.items() if count >= total / 1000} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact[word] >= total / 2000
        assert abs(estimate - exact[word]) <= total / 2000


def test_finds_all_frequent_words(spread_spark, data):
    assert_frequent_words_within_bounds(spread_spark, data)


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(
    spread_spark, tmp_path
):
    def make_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in f"{number:06}")

    def make_command(row_index):
        rare_words = [make_word(300 * row_index + offset) for offset in range(300)]
        return " ".join(
            rare_words
            + [f"W{make_word(step)}" for step in range(1, 12) if row_index % step == 0]
        )

    data_dir = write_tables(
        tmp_path,
        job_runs=[run(job_cmd=make_command(row_index)) for row_index in range(1000)],
    )
    assert_frequent_words_within_bounds(spread_spark, data_dir)


def test_runtime_quantiles_are_observed_values_within_rank_tolerance(
    spread_spark, data
):
    groups = run_sql(
        """
        SELECT cluster_name, queue_name, list_sort(list(job_run_time)) AS runtimes
        FROM (SELECT DISTINCT * FROM job_runs WHERE job_exit_status = 'DONE' AND job_run_time IS NOT NULL)
        GROUP BY ALL
        """,
        data,
    )
    exact = {
        (row["cluster_name"], row["queue_name"]): row["runtimes"]
        for row in groups.to_pylist()
    }
    estimates = reports.approx_runtime_quantiles(spread_spark, data).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        runtimes = exact[row.cluster_name, row.queue_name]
        tolerance = 0.002 * len(runtimes) + 1
        assert row.n_runs == len(runtimes)
        assert row.p50 <= row.p90 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(runtimes, value) + 1
            max_rank = bisect_right(runtimes, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(runtimes) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spread_spark, data):
    counts = run_sql(
        """
        SELECT make_date(year, month, day) AS log_date, count(*) AS n_rows, count(DISTINCT user_name) AS n_users,
            count(DISTINCT project_name) AS n_project_names, count(DISTINCT job_cmd) AS n_commands,
            count(DISTINCT (job_description, user_name)) AS n_jobs
        FROM job_runs
        GROUP BY ROLLUP (log_date)
        """,
        data,
    )
    exact = {row.pop("log_date"): row for row in counts.to_pylist()}
    estimates = reports.approx_category_counts(spread_spark, data).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.n_rows == exact[row.log_date]["n_rows"]
        for name, count in exact[row.log_date].items():
            assert row[name] == pytest.approx(count, rel=0.05, abs=2)
