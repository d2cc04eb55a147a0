"""Score document quality with regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over transformed document statistics. Its covariance is shrunk towards the pooled covariance
and towards the diagonal (Friedman, "Regularized discriminant analysis", 1989), which keeps it invertible when
there are few labels or a statistic is constant.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from runcast.llm.arrays import (
    flatten_text_bytes,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    split_text_batches,
)
from runcast.llm.corpus import deduplicate_labels, select_texts
from runcast.llm.shingles import hash_words, shingle_sets
from runcast.sources.scratch import stage

_PROSE_PUNCTUATION = ".,;:?!'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".?",
    "commas": ",;:",
    "exclamation_marks": "!",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
# The first two are log-transformed. The rest are proportions, arcsine-square-root transformed to stabilise variance.
STATISTICS = (
    *(
        "words",
        "word_length",
        "one_byte_words",
        "short_words",
        "long_words",
        "stuttered_words",
    ),
    *("repeated_words", "repeated_trigrams", *_BYTE_CLASSES),
)
# Variance floor, so that a statistic that is constant in the labelled rows cannot dominate the score.
_MIN_VARIANCE = 1e-4


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its `STATISTICS` in the ``statistics`` array; all zeros for null or empty text."""
    return select_texts(docs).mapInArrow(
        _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean, the lower Cholesky factor of its covariance, and its log prior."""

    mean: Sequence[float]
    factor: Sequence[Sequence[float]]
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        factor = np.asarray(self.factor)
        whitened = (features - self.mean).T.copy()
        for row in range(len(factor)):
            whitened[row] = (
                whitened[row] - factor[row, :row] @ whitened[:row]
            ) / factor[row, row]
        return (
            self.log_prior
            - np.log(factor.diagonal()).sum()
            - np.square(whitened).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: 0 (bad) and 1 (good)."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        ridge: float = 0.05,
    ) -> QualityModel:
        """Fit on all rows of `document_statistics` that have a match in ``labels`` (``doc_id``, ``label``).

        ``pooling`` and ``ridge`` are the shrinkage weights for the pooled covariance and the overall variances.
        Null labels are skipped, and conflicting labels for a document resolve to 1. If either class is empty, every
        document's score is the smoothed positive rate.
        """
        moments = _class_moments(statistics.join(deduplicate_labels(labels), "doc_id"))
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        overall_stats = _mean_and_covariance(moments.sum(axis=0))
        class_stats = [
            _mean_and_covariance(label_moments) if counts.all() else overall_stats
            for label_moments in moments
        ]
        pooled_cov = sum(
            prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
        )
        diagonal_cov = np.diag(np.maximum(overall_stats[1].diagonal(), _MIN_VARIANCE))
        gaussians = []
        for prior, (mean, covariance) in zip(priors, class_stats):
            shrunk_cov = (1 - ridge) * (
                (1 - pooling) * covariance + pooling * pooled_cov
            ) + ridge * diagonal_cov
            gaussians.append(
                Gaussian(
                    mean.tolist(),
                    np.linalg.cholesky(shrunk_cov).tolist(),
                    math.log(prior),
                )
            )
        return cls(*gaussians)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``log_odds`` and probability (``score``) of label 1 per `document_statistics` row."""
        bad, good = self.bad, self.good

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = _to_feature_matrix(batch)
                log_odds = good.log_density(features) - bad.log_density(features)
                yield pa.record_batch({"doc_id": batch["doc_id"], "log_odds": log_odds})

        scored = statistics.select("doc_id", "statistics").mapInArrow(
            score_batches, "doc_id long, log_odds double"
        )
        return scored.withColumn("score", 1 / (1 + exp(-col("log_odds"))))

    def to_json(self) -> str:
        """Serialise the model to JSON."""
        return json.dumps([vars(self.bad), vars(self.good)])

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialise a model written by `to_json`."""
        return cls(*(Gaussian(**fields) for fields in json.loads(text)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` on the labelled documents and score all documents, reading the texts once.

    Every row is scored from its text alone, including empty texts and null ids. Duplicate rows each count in the fit.
    """
    statistics = stage(document_statistics(docs), "statistics")
    return QualityModel.fit(statistics, labels).score(statistics)


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        values = _compute_text_statistics(batch["text"]).ravel()
        rows = list_array(np.arange(0, len(values) + 1, len(STATISTICS)), values)
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": rows})


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    byte_class_counts = [
        np.bincount(data[start:stop], minlength=256) @ _CLASS_OF_BYTE
        for start, stop in pairwise(offsets)
    ]
    byte_ratios = byte_class_counts / np.maximum(np.diff(offsets), 1)[:, None]

    words = hash_words(texts)
    n_words = np.diff(words.offsets)
    lengths = words.lengths
    repeats_previous = ~run_start_mask(words.hashes)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False
    word_features = (
        lengths,
        lengths == 1,
        (lengths == 2) | (lengths == 3),
        lengths > 20,
        repeats_previous,
    )
    totals = [
        np.diff(lengths_to_offsets(values)[words.offsets]) for values in word_features
    ]
    for width in (1, 3):
        n_distinct = [len(shingles) for shingles in shingle_sets(words, width)]
        totals.append(np.maximum(n_words - width + 1 - n_distinct, 0))
    mean_word_length, *word_ratios = totals / np.maximum(n_words, 1)
    ratios = np.column_stack([*word_ratios, byte_ratios])
    return np.column_stack(
        [np.log1p(n_words), np.log1p(mean_word_length), np.arcsin(np.sqrt(ratios))]
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum ``outer(x, x)`` per label, where ``x`` is a row's statistics with a 1 prepended."""
    dim = len(STATISTICS) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = np.insert(_to_feature_matrix(batch), 0, 1, axis=1)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = labelled.select("label", "statistics").mapInArrow(
        sum_partition, "cell long, sum double"
    )
    moments = np.zeros((2, dim, dim))
    for cell, total in partial_sums.groupBy("cell").sum("sum").collect():
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = moments / max(moments[0, 0], 1)
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
