"""The model queries: accurate on the sample's held-out day, and well-formed when there is little to learn from."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from runcast import Settings
from runcast.plans.catalog import QUERIES, accepts_argument
from tests.building import run, write_tables
from tests.model_checks import CHECKS

FEW_TREES_SETTINGS = Settings().changed(boosting={"trees": 2}, dropout={"trees": 2})
MODEL_OUTPUT_COLUMNS = [
    *(
        "predicted_runtime",
        "predicted_wait",
        "runtime_limit",
        "base_value",
        "mean_effect",
    ),
    *("r2", "rmse", "mae", "log_rmse", "train_log_rmse", "test_log_rmse"),
]

# The number of rows when the log has one job in each segment, all on one day.
ROW_COUNTS_WITHOUT_TRAINING = {
    "model_report": 4,
    "pooled_model_comparison": 8,
    "model_feature_importance": 4 * 17,
    "boosting_learning_curve": FEW_TREES_SETTINGS.boosting.trees,
    "feature_group_ablation": 6,
    "tree_tuning": 9,
    "tree_shape_comparison": 2,
    "rolling_backtest": 1,
    "new_run_scoring": 0,
    "queue_model_trees": 0,
    "feature_effects": 3 * 17,
    "batch_queue_model": 1,
    "medium_queue_model": 1,
    "short_queue_model": 1,
}

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def results(request, spark, sample_data, odd_data, tmp_path_factory):
    """The results of the selected cases. They are computed several at a time, and share their stored trees."""
    store = str(tmp_path_factory.mktemp("store"))
    one_day = [run(queue_name=queue) for queue in ("shortq", "mediumq", "batchq")]
    inputs = {
        test_held_out_accuracy.__name__: (sample_data, Settings()),
        test_dropout_is_accurate_on_odd_tables.__name__: (odd_data, Settings()),
        test_nothing_is_predicted_without_training_jobs.__name__: (
            write_tables(tmp_path_factory.mktemp("one-day"), job_runs=one_day),
            FEW_TREES_SETTINGS,
        ),
    }

    def compute(item):
        name = item.callspec.params["name"]
        options = (
            {"store": store}
            if accepts_argument(name, "store") and not name.startswith("stream")
            else {}
        )
        return (
            QUERIES[name](spark, *inputs[item.originalname], **options)
            .toArrow()
            .to_pandas()
        )

    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compute, item)
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKS)
def test_held_out_accuracy(request, results, sample_data, name):
    CHECKS[name](results[request.node.name].result(), sample_data)


@pytest.mark.parametrize(
    "name", ["medium_queue_model", "short_queue_model", "prediction_explanations"]
)
def test_dropout_is_accurate_on_odd_tables(request, results, odd_data, name):
    if odd_data is None:
        pytest.skip("the odd tables are not supplied")
    CHECKS[name](results[request.node.name].result(), odd_data)


@pytest.mark.parametrize("name", CHECKS)
def test_nothing_is_predicted_without_training_jobs(request, results, name):
    result = results[request.node.name].result()
    assert len(result) == ROW_COUNTS_WITHOUT_TRAINING.get(name, 3)
    assert result.filter(MODEL_OUTPUT_COLUMNS).isna().all(axis=None)
