"""Tests for the per-queue model store: scoring from the node table alone and reusing models without retraining."""

import numpy as np
import pytest

from runcast import Settings
from runcast.models.inputs import FEATURES
from runcast.plans.models import prediction_explanations, queue_model_trees
from runcast.plans.sql import standalone_sql
from runcast.trees.training import Residuals
from tests.comparing import assert_same_table, run_sql

FEW_TREES_SETTINGS = Settings().changed(boosting={"trees": 3}, dropout={"trees": 3})

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def published(spark, small_data, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    explanations = (
        prediction_explanations(spark, small_data, FEW_TREES_SETTINGS, str(store_dir))
        .toArrow()
        .to_pandas()
    )
    (nodes_dir,) = store_dir.glob("*/forecaster/nodes.parquet")
    return (
        str(store_dir),
        f"'{nodes_dir}/*.parquet'",
        explanations.set_index("row_sha2")[list(FEATURES.names)],
    )


def test_explanations_match_sql_traversal_of_node_table(published, small_data):
    _, nodes_glob, explanations = published
    contributions = run_sql(
        f"CREATE VIEW nodes AS FROM {nodes_glob}; {standalone_sql('published_contributions')}",
        small_data,
    )
    expected = contributions.to_pandas().pivot(
        index="row_sha2", columns="feature", values="contribution"
    )
    assert len(expected) == len(explanations) > 100
    assert np.allclose(explanations, expected.reindex_like(explanations).fillna(0))


def test_rerun_reuses_stored_models_without_retraining(
    published, spread_spark, small_data, monkeypatch
):
    store_dir, nodes_glob, _ = published
    monkeypatch.setattr(Residuals, "tally", None)
    rerun_df = queue_model_trees(
        spread_spark, small_data, FEW_TREES_SETTINGS, store_dir
    )
    assert_same_table(
        rerun_df.toArrow(),
        run_sql(f"SELECT * EXCLUDE (digit, threshold) FROM {nodes_glob}", small_data),
    )
