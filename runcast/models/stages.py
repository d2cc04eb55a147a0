"""``pyspark.ml`` stages for tool tagging, categorical encoding and runtime prediction.

They can be combined with each other or with built-in MLlib stages in a ``Pipeline``, and are saved and loaded with it.
Input must have a ``row_sha2`` column and no null features.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from runcast.keywords.mining import (
    KeywordMiner,
    invert_dictionary,
    job_text,
    select_labelled_jobs,
)
from runcast.keywords.tagger import KeywordTagger
from runcast.models.encoders import BinaryEncoder
from runcast.models.inputs import FEATURES, Features
from runcast.models.runtime_model import RuntimeModel
from runcast.models.specs import ModelSpec
from runcast.models.vectors import VectorLayout, repartition_deterministically
from runcast.settings import KeywordRules, Settings, TreeSettings
from runcast.sources.filesystem import read_json, write_json
from runcast.sources.scratch import stage

# Columns required to fit `unified_pipeline`.
PIPELINE_INPUT = (
    "row_sha2",
    "job_cmd",
    "job_name",
    "tool",
    *FEATURES.without("tool_extracted").names,
    "log_target",
)


def unified_pipeline(settings: Settings) -> Pipeline:
    """Build a pipeline that tags jobs, binary-encodes them and adds the unified tree's ``predicted_runtime``."""
    return Pipeline(
        stages=[
            ToolTagging(settings.keywords),
            BinaryCoding(FEATURES, settings.tree.max_bins),
            RegressionTree(settings.tree),
            SQLTransformer(
                statement="SELECT *, exp(prediction) AS predicted_runtime FROM __THIS__"
            ),
        ]
    )


class _PersistableModel(Model, MLWritable, MLReadable):
    """Base class for fitted stages that save their own files alongside the MLlib metadata."""

    @abstractmethod
    def save_contents(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state."""

    @classmethod
    @abstractmethod
    def load_contents(cls, spark: SparkSession, path: str) -> _PersistableModel:
        """Load a stage written by `save_contents`."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: _PersistableModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        self._model.save_contents(self.sparkSession, path)


class _ModelReader(MLReader):
    def __init__(self, kind: type[_PersistableModel]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> _PersistableModel:
        return self._kind.load_contents(self.sparkSession, path)


class ToolTagging(Estimator):
    """Mines the keyword dictionary from the jobs that have a logged ``tool``."""

    def __init__(self, rules: KeywordRules = KeywordRules()) -> None:
        super().__init__()
        self.rules = rules

    def _fit(self, dataset: DataFrame) -> ToolTaggingModel:
        miner = KeywordMiner(
            select_labelled_jobs(dataset).withColumn("text", job_text(self.rules)),
            self.rules,
        )
        return ToolTaggingModel(
            KeywordTagger(stage(invert_dictionary(miner.dictionary), "keywords")),
            self.rules,
        )


class ToolTaggingModel(_PersistableModel):
    """Adds ``inferred_tools`` and ``tool_extracted``."""

    def __init__(self, tagger: KeywordTagger, rules: KeywordRules) -> None:
        super().__init__()
        self.tagger, self.rules = tagger, rules

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tagger.tag(dataset, job_text(self.rules))

    def save_contents(self, spark: SparkSession, path: str) -> None:
        self.tagger.save(f"{path}/keywords")
        write_json(spark, f"{path}/rules.json", vars(self.rules))

    @classmethod
    def load_contents(cls, spark: SparkSession, path: str) -> ToolTaggingModel:
        rules = KeywordRules(**read_json(spark, f"{path}/rules.json"))
        return cls(KeywordTagger.load(spark, f"{path}/keywords"), rules)


class BinaryCoding(Estimator):
    """Indexes each categorical feature and computes edges for up to ``bins`` buckets per numeric feature."""

    def __init__(
        self, features: Features = FEATURES, bins: int = TreeSettings.max_bins
    ) -> None:
        super().__init__()
        self.features, self.bins = features, bins

    def _fit(self, dataset: DataFrame) -> BinaryCodingModel:
        features_df = stage(dataset.select(*self.features.names), "features")
        encoder = BinaryEncoder.fit(features_df, self.features.categorical)
        return BinaryCodingModel(
            VectorLayout.measure(encoder, self.features, features_df, self.bins)
        )


class BinaryCodingModel(_PersistableModel):
    """Adds category codes and a ``features`` vector of their binary digits and the bucketed numeric features."""

    def __init__(self, layout: VectorLayout) -> None:
        super().__init__()
        self.layout = layout

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.layout.assemble(self.layout.encoder.transform(dataset))

    def save_contents(self, spark: SparkSession, path: str) -> None:
        self.layout.save(spark, path)

    @classmethod
    def load_contents(cls, spark: SparkSession, path: str) -> BinaryCodingModel:
        return cls(VectorLayout.load(spark, path))


class RegressionTree(Estimator):
    """Fits an MLlib decision tree on ``features`` after materialising the rows in a deterministic order."""

    def __init__(
        self, settings: TreeSettings = TreeSettings(), label_col: str = "log_target"
    ) -> None:
        super().__init__()
        self.settings, self.label = settings, label_col

    def _fit(self, dataset: DataFrame) -> DecisionTreeRegressionModel:
        train_df, n_rows = repartition_deterministically(
            dataset.selectExpr("row_sha2", "features", f"{self.label} AS label")
        )
        if not n_rows:
            raise ValueError("a tree needs at least one training row")
        settings = self.settings
        params = {
            "maxDepth": settings.max_depth,
            "minInstancesPerNode": settings.min_leaf_rows,
            "maxBins": settings.max_bins,
        }
        return DecisionTreeRegressor(**params, seed=settings.seed).fit(train_df)


class RuntimeRegressor(Estimator):
    """Fits the encoder and trees of any `ModelSpec` in a single stage, as ordered target encoding requires."""

    def __init__(self, spec: ModelSpec) -> None:
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> RuntimeRegressionModel:
        return RuntimeRegressionModel(RuntimeModel.fit(self.spec, dataset))


class RuntimeRegressionModel(_PersistableModel):
    """Filters to the model's segment and adds ``predicted_runtime``."""

    def __init__(self, model: RuntimeModel) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.predict(dataset)

    def save_contents(self, spark: SparkSession, path: str) -> None:
        self.model.save(spark, path)

    @classmethod
    def load_contents(cls, spark: SparkSession, path: str) -> RuntimeRegressionModel:
        return cls(RuntimeModel.load(spark, path))
