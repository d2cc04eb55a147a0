"""Tests for document statistics against hand-computed values, and the discriminant against the textbook formula."""

import math

import numpy as np
import pytest

from runcast.llm.quality import (
    STATISTICS,
    QualityModel,
    document_statistics,
    score_quality,
)
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

LABEL_SCHEMA = "doc_id long, label int"
ROWS = [
    (
        n,
        (
            random_text(n, 30 + n)
            if n % 3
            else random_text(n, 30 + n).upper().replace(" ", "!! ")
        ),
    )
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def test_statistics_match_hand_computed_values(spark):
    actual = dict(
        document_statistics(
            make_documents_df(spark, [(1, "Go go go, a1 |\nnow!"), (2, None)])
        ).collect()
    )
    ratios = {
        name: math.sin(value) ** 2 for name, value in zip(STATISTICS[2:], actual[1][2:])
    }
    assert np.expm1(actual[1][:2]) == pytest.approx([6, 14 / 6])
    word_ratios = {
        "one_byte_words": 1 / 6,
        "short_words": 4 / 6,
        "stuttered_words": 1 / 6,
        "repeated_words": 1 / 6,
    }
    byte_ratios = dict.fromkeys(
        ["capitals", "digits", "commas", "exclamation_marks", "symbols", "line_breaks"],
        1 / 19,
    )
    assert ratios == pytest.approx(dict.fromkeys(ratios, 0) | word_ratios | byte_ratios)
    assert set(actual[2]) == {0}


def test_log_odds_equal_difference_of_regularized_gaussian_log_densities(spark):
    features = (
        np.random.default_rng(1).normal(size=(90, len(STATISTICS)))
        * (1 + np.arange(90) % 3)[:, None]
    )
    statistics_df = make_df(
        spark,
        list(enumerate(features.tolist())),
        "doc_id long, statistics array<double>",
    )
    model = QualityModel.fit(
        statistics_df, make_df(spark, LABELS, LABEL_SCHEMA), pooling=0.2, ridge=0.1
    )

    class_samples = [
        features[[n for n, label in LABELS if label == target_label]]
        for target_label in (0, 1)
    ]
    priors = [(len(samples) + 1) / 62 for samples in class_samples]
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    log_densities = []
    for samples, prior, covariance in zip(class_samples, priors, covariances):
        blended_cov = 0.8 * covariance + 0.2 * np.average(covariances, 0, priors)
        regularized_cov = 0.9 * blended_cov + 0.1 * np.diag(features[:60].var(0))
        centered = features - samples.mean(0)
        squared_distances = (centered @ np.linalg.inv(regularized_cov) * centered).sum(
            1
        )
        log_densities.append(
            math.log(prior)
            - (squared_distances + np.linalg.slogdet(regularized_cov)[1]) / 2
        )
    actual = dict(
        collect_sorted(
            QualityModel.from_json(model.to_json()).score(statistics_df),
            "doc_id",
            "log_odds",
        )
    )
    assert actual == pytest.approx(dict(enumerate(log_densities[1] - log_densities[0])))


def test_classifies_unlabeled_documents_and_scores_edge_case_rows(spark):
    labels_df = make_df(spark, [*LABELS, (1, 0), (2, None), (None, 1)], LABEL_SCHEMA)
    scored_rows = collect_sorted(
        score_quality(make_documents_df(spark, ROWS + edge_case_rows()), labels_df),
        "doc_id",
        "score",
    )
    assert sort_nulls_last(row[:1] for row in scored_rows) == sort_nulls_last(
        row[:1] for row in ROWS + edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert all((dict(scored_rows)[n] > 0.5) == (n % 3 > 0) for n in range(60, 90))


def test_handles_empty_labels_or_documents(spark):
    assert set(
        collect_sorted(
            score_quality(
                make_documents_df(spark, ROWS), make_df(spark, [], LABEL_SCHEMA)
            ),
            "score",
        )
    ) == {(0.5,)}
    assert (
        score_quality(
            make_documents_df(spark, []), make_df(spark, LABELS, LABEL_SCHEMA)
        ).collect()
        == []
    )
