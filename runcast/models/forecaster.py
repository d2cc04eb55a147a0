"""The scoring pipeline, saved and loaded as a single artifact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from runcast.features.split import segment
from runcast.keywords.mining import job_text
from runcast.keywords.tagger import KeywordTagger
from runcast.models.inputs import prepare_features
from runcast.models.runtime_model import (
    RuntimeModel,
    explain,
    load_models,
    predict,
    save_models,
)
from runcast.settings import KeywordRules
from runcast.sources.filesystem import read_json, write_json


@dataclass(frozen=True)
class Forecaster:
    """Bundles the keyword tagger, its mining rules, and one model per queue segment."""

    tagger: KeywordTagger
    rules: KeywordRules
    models: Sequence[RuntimeModel]

    def predict(self, feature_table: DataFrame) -> DataFrame:
        """Tag each job and add the ``predicted_runtime`` from its segment's model."""
        return predict(self.models, self._prepared(feature_table), name_column=None)

    def explain(self, feature_table: DataFrame) -> DataFrame:
        """Like `predict`, but also add the ``base_value`` and ``contributions`` that make up the prediction."""
        return explain(self.models, self._prepared(feature_table))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger, rules and models to a new folder."""
        self.tagger.save(f"{path}/keywords")
        write_json(spark, f"{path}/rules.json", asdict(self.rules))
        save_models(spark, self.models, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """Load a forecaster written by `save`."""
        models = load_models(spark, path)
        rules = KeywordRules(**read_json(spark, f"{path}/rules.json"))
        return cls(KeywordTagger.load(spark, f"{path}/keywords"), rules, models)

    def _prepared(self, feature_table: DataFrame) -> DataFrame:
        return prepare_features(
            self.tagger.tag(
                feature_table.withColumn("segment", segment()), job_text(self.rules)
            )
        )
