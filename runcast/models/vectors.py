"""Assembly of encoded rows into MLlib feature vectors.

MLlib derives split thresholds from a per-partition sample, so a fitted tree would depend on how the data is
partitioned. To avoid this, each continuous input is first bucketed at exact quantiles of the full training set. Any
sample then yields the same thresholds: the bucket boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from runcast.models.encoders import ENCODERS, CategoryEncoder
from runcast.models.inputs import Features
from runcast.models.preparation import bounded
from runcast.operators.quantiles import bucket_edges
from runcast.sources.filesystem import read_json, write_json
from runcast.sources.scratch import checkpoint, stage_with_metrics

MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class VectorLayout:
    """The order of inputs in the feature vector and the bucket ``edges`` of each continuous feature."""

    encoder: CategoryEncoder
    features: Features
    edges: Mapping[str, Sequence[float]]

    @classmethod
    def measure(
        cls, encoder: CategoryEncoder, features: Features, df: DataFrame, max_bins: int
    ) -> Self:
        """Compute a layout with up to ``max_bins`` buckets for each continuous input of the encoded rows."""
        unbucketed = cls(encoder, features, {})
        continuous_df = df.selectExpr(
            *(
                f"double({sql}) AS {name}"
                for name, sql in unbucketed._continuous.items()
            )
        )
        return replace(unbucketed, edges=bucket_edges(continuous_df, max_bins))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the layout and its encoder to a new directory."""
        self.encoder.save(path)
        metadata = {
            "encoder": type(self.encoder).__name__,
            "features": vars(self.features),
            "edges": self.edges,
        }
        write_json(spark, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a layout written by `save`."""
        metadata = read_json(spark, f"{path}/layout.json")
        features = Features(
            **{
                feature_type: tuple(names)
                for feature_type, names in metadata["features"].items()
            }
        )
        return cls(
            ENCODERS[metadata["encoder"]].load(spark, path), features, metadata["edges"]
        )

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The source feature name and SQL expression for each vector element."""
        categorical_inputs = [
            (name, sql)
            for name in self.features.categorical
            for sql in self.encoder.inputs(name)
        ]
        return categorical_inputs + [
            (name, bounded(name)) for name in self.features.numeric
        ]

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        input_exprs, splits = {}, {}
        for i, (name, sql) in enumerate(self.inputs):
            edges = self.edges.get(name)
            input_exprs[f"_input_{i}"] = sql if edges is None or edges else "0"
            if edges:
                splits[f"_input_{i}"] = [-math.inf, *edges, math.inf]
        inputs_df = encoded_df.selectExpr(
            "*", *(f"double({sql}) AS {name}" for name, sql in input_exprs.items())
        )
        bucket_cols = {name: f"{name}_bucket" for name in splits}
        if splits:
            bucketizer = Bucketizer(
                splitsArray=[*splits.values()],
                inputCols=[*bucket_cols],
                outputCols=[*bucket_cols.values()],
            )
            inputs_df = bucketizer.transform(inputs_df)
        assembler = VectorAssembler(
            inputCols=[bucket_cols.get(name, name) for name in input_exprs],
            outputCol="features",
        )
        vectors_df = assembler.transform(inputs_df).drop(
            *input_exprs, *bucket_cols.values()
        )
        return vectors_df.withMetadata("features", self._attributes())

    @property
    def _continuous(self) -> dict[str, str]:
        binary_features = (
            self.features.categorical if self.encoder.gives_binary_inputs else ()
        )
        return {name: sql for name, sql in self.inputs if name not in binary_features}

    def _attributes(self) -> dict:
        """Build metadata marking digits as binary and buckets as numeric, so MLlib does not treat them as nominal."""
        continuous = self._continuous
        binary_attrs = [
            {"idx": i}
            for i, (name, _) in enumerate(self.inputs)
            if name not in continuous
        ]
        return (
            {
                "ml_attr": {
                    "attrs": {"binary": binary_attrs},
                    "num_attrs": len(self.inputs),
                }
            }
            if binary_attrs
            else {}
        )


def repartition_deterministically(vectors_df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``features`` and ``label``, partitioned and sorted by row hash for MLlib training, and the row count."""
    staged_df, (n_rows,) = stage_with_metrics(vectors_df, "vectors", [count("*")])
    sorted_df = staged_df.repartition(
        _task_count(n_rows), "row_sha2"
    ).sortWithinPartitions("row_sha2")
    if n_rows < 2:
        # MLlib rejects binary features if there are fewer rows than categories.
        sorted_df = sorted_df.withMetadata("features", {})
    return checkpoint(sorted_df.select("features", "label")), n_rows


def _task_count(n_rows: int) -> int:
    """Scale the task count with the square root of the row count until tasks reach `MAX_ROWS_PER_TASK`.

    Scaling is sublinear because every task adds a histogram at each tree level.
    """
    return max(1, math.isqrt(n_rows // 2000), math.ceil(n_rows / MAX_ROWS_PER_TASK))
