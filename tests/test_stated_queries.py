"""Compare each exact query with its reference SQL on the sample, edge-case ("odd", "awkward") and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from runcast.plans.catalog import QUERIES
from runcast.plans.sql import standalone_sql, stated_queries
from tests.awkward import write_awkward_tables
from tests.building import write_tables
from tests.comparing import assert_same_table, run_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in stated_queries()]

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def results(request, spark, spread_spark, sample_data, odd_data, tmp_path_factory):
    """Yield futures for the Spark and SQL results of the selected cases. Running them concurrently saves minutes."""
    data_sets = {
        "sample": (spark, sample_data),
        "odd": (spark, odd_data),
        "awkward": (
            spread_spark,
            write_awkward_tables(tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def run_query_and_reference(data_set, name):
        session, data_dir = data_sets[data_set]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            standalone_sql(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data_set"], case["name"]): pool.submit(run_query_and_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data_set", ["sample", "odd", "awkward", "empty"])
def test_query_matches_reference_sql(results, odd_data, data_set, name):
    if data_set == "odd" and odd_data is None:
        pytest.skip("the odd tables are not supplied")
    actual, expected = results[data_set, name].result()
    assert expected.num_rows or data_set == "empty"
    assert_same_table(actual, expected)
