"""Tests for using the library's estimators as MLlib pipeline stages."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor

from runcast.models.inputs import Features, TargetTransform
from runcast.models.specs import unified_spec
from runcast.models.stages import BinaryCoding, RuntimeRegressor, ToolTagging
from runcast.plans.models import new_run_scoring
from runcast.settings import KeywordRules, Settings
from tests.building import make_df, run, collect_sorted, write_tables

FEATURES = Features(("tool_extracted",), ())
MLLIB_TREE_PARAMS = {"labelCol": "target_runtime", "predictionCol": "predicted_runtime"}
CUSTOM_TREE_SPEC = replace(
    unified_spec(Settings()), features=FEATURES, target=TargetTransform.SECONDS
)


@pytest.mark.parametrize("learner", ["stock", "own"])
def test_stages_save_and_load_as_one_pipeline_model(spark, tmp_path, learner):
    job_templates = [("run deck", ["sim"], 10.0), ("run rules", ["lint"], 500.0)]
    schema = (
        "row_sha2 string, job_cmd string, tool array<string>, target_runtime double"
    )
    train_df = make_df(
        spark, [(str(n), *job_templates[n % 2]) for n in range(100)], schema
    )
    learner_stages = {
        "stock": [BinaryCoding(FEATURES), DecisionTreeRegressor(**MLLIB_TREE_PARAMS)],
        "own": [RuntimeRegressor(CUSTOM_TREE_SPEC)],
    }
    Pipeline(
        stages=[ToolTagging(KeywordRules(min_jobs=1)), *learner_stages[learner]]
    ).fit(train_df).save(str(tmp_path / "model"))

    new_df = make_df(
        spark, [("a", "my deck"), ("b", "rules 2")], "row_sha2 string, job_cmd string"
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(new_df)
    assert collect_sorted(
        scored_df, "row_sha2", "tool_extracted", "predicted_runtime"
    ) == [("a", "sim", 10), ("b", "lint", 500)]


def test_new_run_has_features_but_no_prediction_without_training_jobs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, job_runs=[run(1, 30), run(5, job_exit_status=None)]
    )
    assert collect_sorted(
        new_run_scoring(spark, data_dir), "moving_average", "predicted_runtime"
    ) == [(30, None)]
