"""Tests for the string kernel against its definition, and the SVM on held-out and obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from runcast.llm.sentence_svm import (
    SentenceSvm,
    TextScorer,
    _embed,
    _nystrom_projection,
    _solve_svm,
)
from runcast.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from runcast.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

INSULTS = ("nincompoop", "blockhead", "dimwit")
HARMLESS_WORDS = [*random_text(1, 300).split(), "block", "ahead", "dim", "witness"]
LABEL_SCHEMA = "doc_id long, label int"


def sentence(seed, *inserted_words):
    words = random.Random(seed).choices(HARMLESS_WORDS, k=9)
    return " ".join([*words[:4], *inserted_words, *words[4:]]) + "."


TRAINING_ROWS = [(n, sentence(n, *[INSULTS[n % 3]] * (n < 90))) for n in range(400)]


@pytest.fixture(scope="module")
def model():
    return SentenceSvm.fit(
        pa.array([text for _, text in TRAINING_ROWS]), np.arange(400) < 90
    )


def score_texts(model, texts):
    return TextScorer(model).probabilities(pa.array(texts))


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(length=4, max_gaps=3, decay=0.8)]
)
def test_kernel_sums_over_all_common_subsequences(kernel):
    words = ["dimwit", "dimxwit", "banana", "ananas", "né", "a", ""]

    def compute_subsequence_weights(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights[tuple(padded[i] for i in indices)] += kernel.decay**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    vectors = list(map(compute_subsequence_weights, words))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) ** kernel.degree for b in vectors]
        for a in vectors
    ]
    assert LandmarkIndex(kernel, words).matrix(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "DIMWIT!!",
        "dimxwit",
        "blockkhead",
        "nincmpoop",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
    ],
)
def test_detects_insults_with_inserted_or_missing_characters(model, insult):
    assert score_texts(model, [sentence(1000, insult)])[0] > 0.7


@pytest.mark.parametrize(
    "insult", ["nincom poop", "blockh ead", "d imwit", "nincomp oxop"]
)
def test_detects_insults_split_by_space(model, insult):
    assert score_texts(model, [sentence(1000, insult)])[0] > 0.7


def test_score_is_independent_of_other_texts_in_batch(model):
    nbsp_text = sentence(7, "dimwit").replace(" ", "\xa0")
    texts = [
        nbsp_text,
        "x" * 70,
        "blockh",
        "ead",
        "y" * 64,
        "d i m",
        "w i t",
        "é" * 128,
    ]
    assert score_texts(model, texts) == pytest.approx(
        [score_texts(model, [text])[0] for text in texts]
    )


def test_nystrom_svm_matches_exact_kernel_svm_when_all_words_are_landmarks():
    examples = [
        sentence(n, *[INSULTS[n % 3]] * (n < 20)).strip(".").split() for n in range(60)
    ]
    labels = np.where(np.arange(60) < 20, 1, -1)
    cost = 3.0
    vocabulary = sorted({word for example in examples for word in example})
    index = LandmarkIndex(SubsequenceKernel(), vocabulary)
    features = _embed(examples, index, _nystrom_projection(index.matrix(vocabulary)))

    word_counts = np.array(
        [[example.count(word) for word in vocabulary] for example in examples]
    )
    gram = word_counts @ index.matrix(vocabulary) @ word_counts.T + 1
    duals = np.zeros(60)
    for i in list(range(60)) * 300:
        gradient = labels[i] * (gram[i] @ (duals * labels)) + duals[i] / cost - 1
        duals[i] = max(0, duals[i] - gradient / (gram[i, i] + 1 / cost))
    assert features @ _solve_svm(features, labels, cost) == pytest.approx(
        gram @ (duals * labels), abs=1e-3
    )


def test_single_toxic_sentence_flags_long_text(model):
    clean_text = " ".join(sentence(seed) for seed in range(1000, 3000))
    clean_score, toxic_score, empty_score, long_word_score = score_texts(
        model, [clean_text, f"{clean_text} {sentence(5, 'dimwit')}", "", "x" * 100_000]
    )
    assert max(clean_score, empty_score, long_word_score) < 0.3 and toxic_score > 0.7


def test_model_round_trips_through_json(model):
    assert SentenceSvm.from_json(model.to_json()) == model


def test_scores_edge_case_rows_and_preserves_columns(spark):
    labels_df = make_df(
        spark,
        [
            *((n, int(n < 90)) for n in range(400)),
            (0, 0),
            (100, None),
            (None, 1),
            (9001, 0),
        ],
        LABEL_SCHEMA,
    )
    fitted_model = fit_toxicity(
        make_documents_df(spark, TRAINING_ROWS + edge_case_rows()),
        labels_df,
        sample_texts=200,
    )
    result_df = drop_toxic(
        make_documents_df(
            spark, [*edge_case_rows(), (None, sentence(999, "blockhead"))]
        ),
        fitted_model,
        0.7,
    )
    assert sort_nulls_last(map(tuple, result_df.collect())) == sort_nulls_last(
        map(tuple, make_documents_df(spark, edge_case_rows()).collect())
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(100, 0), (101, 0)], 0.25)]
)
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, expected):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    score_col = toxicity_score(
        fit_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    ).alias("score")
    assert [
        value for value, in collect_sorted(docs_df.select(score_col))
    ] == pytest.approx([expected] * len(TRAINING_ROWS))
    assert make_documents_df(spark, []).select(score_col).collect() == []
