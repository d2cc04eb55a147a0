"""PCA whitening for embeddings: project onto the principal axes and scale each to unit variance.

The covariance matrix is never formed, because that would square the condition number and lose half the precision.
Each task reduces its centred rows, block by block, to the R factor of their QR decomposition. The R factors are
stacked and reduced again until one remains (TSQR; Demmel et al., "Communication-optimal parallel and sequential QR
and LU factorizations", 2012). The final factor has the same singular values and principal axes as the full matrix,
and `runcast.llm.bidiagonal` computes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    posexplode_outer,
    spark_partition_id,
    when,
)

from runcast.llm.bidiagonal import EPSILON, principal_axes
from runcast.llm.embeddings import as_matrix, as_vectors, is_finite, matrix_blocks

_R_FACTORS_PER_TASK = 32


@dataclass(frozen=True)
class ScatterStats:
    """Summary statistics of vectors: ``count``, per-dimension ``totals``, and the centred R factor ``triangle``.

    Sums of integers are exact below 2**53.
    """

    count: int
    totals: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> ScatterStats:
        """Summarise the finite vectors of a column in two passes. Only partial sums and R factors are shuffled."""
        vectors = df.select(col(column).alias("vector")).filter(is_finite("vector"))
        entries = vectors.select(
            spark_partition_id().alias("task"), posexplode_outer("vector")
        )
        summaries = entries.groupBy("pos").agg(
            F.count("*"), F.sum(col("col").cast("double")), F.max("task")
        )
        stats_by_dim = {dim: summary for dim, *summary in summaries.collect()}
        count = sum(stats_by_dim[dim][0] for dim in (None, 0) if dim in stats_by_dim)
        totals = np.array(
            [stats_by_dim[dim][1] for dim in sorted(stats_by_dim.keys() - {None})]
        )

        r_factor = np.zeros((len(totals), len(totals)))
        if len(totals):
            n_tasks = (
                max(
                    max_partition_id for _, _, max_partition_id in stats_by_dim.values()
                )
                + 1
            )
            reduced = _reduce_r_factors(vectors, totals / count, n_tasks)
            r_factor[: len(reduced)] = reduced
        return cls(count, totals, r_factor)

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.totals / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: the principal ``axes`` as columns, with their ``variances`` in descending order."""

    scatter: ScatterStats
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int, column: str = "embedding"
    ) -> Whitening:
        """Fit the top principal axes of the vectors in ``column``, using population variances.

        Vectors that are null, or have a null or non-finite entry, are excluded. Shorter vectors are zero-padded, and
        duplicates are retained. A zero-variance direction cannot be whitened, so there are fewer than ``n_components``
        axes if the data has lower rank, and none for fewer than two vectors. Tied variances get arbitrary orthogonal
        axes. The sign of each axis is chosen so that its largest-magnitude entry is positive.
        """
        scatter = ScatterStats.of(df, column)
        centring_error = EPSILON * np.linalg.norm(scatter.mean) * scatter.count
        eigenvalues, axes = principal_axes(
            scatter.triangle, n_components, noise=centring_error
        )
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
        return cls(
            scatter, axes * signs, eigenvalues[: len(signs)] / max(scatter.count, 1)
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return (
            self.variances * self.scatter.count / np.square(self.scatter.triangle).sum()
        )

    def transform(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Filter to rows with a finite vector and add the whitened vector as ``output_column``.

        Entries beyond the fitted dimensions are ignored.
        """
        mean = self.scatter.mean
        weights = self.axes / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            blocks = [
                (block - mean) @ weights for block in matrix_blocks(vectors, len(mean))
            ]
            return as_vectors(np.concatenate([weights[:0], *blocks]))

        # Spark may combine a downstream filter on the output with this filter, so guard the UDF against invalid rows.
        vector = when(is_finite(column), F.slice(column, 1, len(mean))).otherwise(
            array()
        )
        return df.filter(is_finite(column)).withColumn(
            output_column, arrow_udf(project, "array<double>")(vector)
        )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 with no vectors or dimensions."""
    scatter = ScatterStats.of(df, column)
    covariance = scatter.triangle.T @ scatter.triangle / max(scatter.count, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _reduce_r_factors(vectors: DataFrame, mean: np.ndarray, n_tasks: int) -> np.ndarray:
    """Tree-reduce the centred vectors to one R factor. Rows of partial factors are reduced without re-centring."""
    schema = "vector array<double>"
    r_factors = vectors.mapInArrow(partial(_compute_r_factor, centre=mean), schema)
    while True:
        n_tasks = math.ceil(n_tasks / _R_FACTORS_PER_TASK)
        stacked = r_factors.withColumn(
            "task", spark_partition_id() % n_tasks
        ).repartitionById(n_tasks, "task")
        r_factors = stacked.mapInArrow(
            partial(_compute_r_factor, centre=np.zeros_like(mean)), schema
        )
        if n_tasks == 1:
            return as_matrix(r_factors.toArrow()["vector"], len(mean))


def _compute_r_factor(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    r_factor = np.zeros((0, len(centre)))
    for batch in batches:
        for block in matrix_blocks(batch["vector"], len(centre)):
            r_factor = np.linalg.qr(
                np.concatenate([r_factor, block - centre]), mode="r"
            )
    yield pa.record_batch({"vector": as_vectors(r_factor)})
