"""A sentence-level support vector machine (SVM) with a Nystroem-approximated string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. Words are
projected onto the span of a set of landmark words (Williams and Seeger, 2001), where the SVM is linear.

Labels apply to whole texts. Every sentence of a clean text is clean, but a toxic text needs only one toxic
sentence. Each text is therefore represented by its highest-scoring sentence, reselected after each fit (Andrews,
Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", 2002).
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from runcast.llm.arrays import (
    concat_aranges,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
    sorted_unique,
    text_ranges,
)
from runcast.llm.sentences import SplitWordJoiner, Sentences, split_sentences
from runcast.llm.string_kernel import LandmarkIndex, SubsequenceKernel

_SCORING_BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1 << 19
_EMBEDDING_BATCH_SIZE = 200
_MAX_NEWTON_STEPS = 100
# A word seen only in toxic texts gets a prior of 0.5 when the probability of that happening by chance is exp(-this).
_TOXICITY_PRIOR_SMOOTHING = 6
_SUSPECT, _PLAINLY_TOXIC = 0.3, 0.6
_STEM_LENGTHS, _STEM_TRUST = (5, 7), 0.8
_SENTENCES_PER_WORD = 8
# Raising priors to this power makes one likely toxic word outweigh a whole sentence of ordinary words.
_TOXICITY_PRIOR_EXPONENT = 8


@dataclass(frozen=True)
class SvmSettings:
    """Hyperparameters for training the SVM.

    ``landmarks`` is the dimension of the approximation and ``cost`` is the penalty for margin violations. Each of
    the ``passes`` reselects the toxic sentences and adds the highest-scoring sentence of every clean text as a hard
    negative. ``disguises`` is the number of obfuscated variants generated per high-confidence toxic word, each with
    one or two random letters inserted.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 10.0
    passes: int = 3
    disguises: int = 24


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted SVM. A sentence's margin is ``bias`` plus ``weights`` times its kernel values against the ``landmarks``.

    A text's log-odds of being toxic are ``intercept`` plus ``slope`` times the ``tanh`` of its largest margin.
    The words in ``bridged`` are also detected when split across two tokens.
    """

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    weights: Sequence[float]
    bias: float
    slope: float
    intercept: float
    bridged: Sequence[str]

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        settings: SvmSettings = SvmSettings(),
    ) -> SentenceSvm:
        """Fit on sentences or longer texts. If either class is missing, the model predicts the smoothed toxic rate."""
        if is_toxic.all() or not is_toxic.any():
            odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
            return cls(settings.kernel, [], [], 0.0, 0.0, float(np.log(odds)), [])
        sentences = _split_sample(texts)
        word_priors, clean_counts = _estimate_word_toxicity(sentences, is_toxic)
        landmarks = _choose_landmarks(
            sentences.vocabulary, word_priors, clean_counts, settings
        )
        toxic_words = {
            sentences.vocabulary[word]
            for word in np.flatnonzero(word_priors > _PLAINLY_TOXIC)
        }
        toxic_landmarks = [
            word
            for word in dict.fromkeys(landmarks)
            if word in toxic_words and len(word) > 1
        ]
        obfuscated_words = list(
            _generate_obfuscated_words(
                toxic_landmarks, sorted({*"".join(landmarks)}), settings.disguises
            )
        )

        del sentences
        sentences = _split_sample(texts, SplitWordJoiner(toxic_landmarks))
        vocabulary = sentences.vocabulary
        word_priors = np.pad(word_priors, (0, len(vocabulary) - len(word_priors)))
        word_scores = word_priors**_TOXICITY_PRIOR_EXPONENT
        index = LandmarkIndex(settings.kernel, landmarks)
        projection = _nystrom_projection(index.matrix(landmarks))

        negative_ids = np.empty(0, np.int64)
        seed_positive_ids = _select_toxic_examples(sentences, word_priors, is_toxic)
        for _ in range(settings.passes):
            top_sentence_ids = _select_top_scoring_sentences(sentences, word_scores)
            negative_ids = np.union1d(negative_ids, top_sentence_ids[~is_toxic])
            positives = sentences.words_of(
                np.union1d(seed_positive_ids, top_sentence_ids[is_toxic])
            )
            examples = [
                [vocabulary[word] for word in word_ids]
                for word_ids in (*sentences.words_of(negative_ids), *positives)
            ]
            examples += [[word] for word in obfuscated_words]
            labels = np.where(np.arange(len(examples)) < len(negative_ids), -1, 1)
            solution = _solve_svm(
                _embed(examples, index, projection), labels, settings.cost
            )
            weights = projection @ solution[:-1]
            bias = float(solution[-1])
            word_scores = index.weighted_sums(vocabulary, weights)

        # Calibrating only on overtly toxic texts would put the decision threshold above every obfuscated word.
        obfuscated_margins = np.tanh(
            index.weighted_sums(obfuscated_words[: is_toxic.sum()], weights) + bias
        )
        obfuscated_margins = obfuscated_margins[obfuscated_margins > 0]
        margins = np.append(
            _tanh_max_margins(sentences, word_scores, bias), obfuscated_margins
        )
        calibration = _calibrate(
            margins, np.append(is_toxic, np.ones(len(obfuscated_margins), bool))
        )
        return cls(
            settings.kernel,
            landmarks,
            weights.tolist(),
            bias,
            *calibration,
            toxic_landmarks,
        )

    def to_json(self) -> str:
        """Serialise the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SentenceSvm:
        """Deserialise a model written by `to_json`."""
        fields = json.loads(text)
        return cls(**fields | {"kernel": SubsequenceKernel(**fields["kernel"])})


class TextScorer:
    """Scores texts with a fitted SVM, using a bounded cache to avoid rescoring common words."""

    def __init__(self, model: SentenceSvm) -> None:
        self._model = model
        self._index = LandmarkIndex(model.kernel, model.landmarks)
        self._bridge = SplitWordJoiner(model.bridged)
        self._known: dict[str, float] = {}

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        batch_margins = (
            self._margins(texts[rows])
            for rows in text_ranges(texts, _SCORING_BATCH_BYTES)
        )
        return _sigmoid(
            self._model.slope * np.concatenate([[], *batch_margins])
            + self._model.intercept
        )

    def _margins(self, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts, self._bridge)
        cache = self._known
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        uncached_words = [word for word in sentences.vocabulary if word not in cache]
        cache.update(
            zip(
                uncached_words,
                self._index.weighted_sums(
                    uncached_words, np.asarray(self._model.weights)
                ).tolist(),
            )
        )
        word_scores = np.fromiter(map(cache.__getitem__, sentences.vocabulary), float)
        return _tanh_max_margins(sentences, word_scores, self._model.bias)


def _split_sample(
    texts: pa.Array, joiner: SplitWordJoiner = SplitWordJoiner()
) -> Sentences:
    """Run `split_sentences`, releasing memory before and after so that Arrow and NumPy peak usage do not add up."""
    release_memory()
    sentences = split_sentences(texts, joiner)
    release_memory()
    return sentences


def _tanh_max_margins(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    """Return the ``tanh`` of each text's largest margin.

    Without ``tanh``, overtly toxic texts would raise the decision threshold for obfuscated ones.
    """
    return np.tanh(sentences.peaks(sentences.totals(word_scores)) + bias)


def _estimate_word_toxicity(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's toxicity prior, from 0 to 1, and the number of clean texts that contain it.

    A rare word that appears in no clean text backs off to the estimate for all words with the same prefix.
    """
    text_ids = sentences.text[sentences.sentence]

    def estimate_priors(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = sorted_unique(text_ids << 32 | group_ids[sentences.word])
        pair_groups = pairs.astype(np.int32)
        toxic_mask = is_toxic[pairs >> 32]
        toxic_counts, clean_counts = (
            np.bincount(pair_groups[mask], minlength=len(group_ids))[group_ids]
            for mask in (toxic_mask, ~toxic_mask)
        )
        return (
            toxic_counts
            / (
                toxic_counts
                + 2 * clean_counts
                + _TOXICITY_PRIOR_SMOOTHING / -np.log(is_toxic.mean())
            ),
            clean_counts,
        )

    word_priors, clean_counts = estimate_priors(np.arange(len(sentences.vocabulary)))
    for length in _STEM_LENGTHS:
        stem_ids = (
            pa.array([word[:length] for word in sentences.vocabulary])
            .dictionary_encode()
            .indices.to_numpy()
        )
        word_priors = np.maximum(
            word_priors,
            estimate_priors(stem_ids)[0] * (clean_counts == 0) * _STEM_TRUST,
        )
    return word_priors, clean_counts


def _select_toxic_examples(
    sentences: Sentences, word_priors: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Select a few sentences per high-confidence toxic word, so it is learned even if other words always score higher."""
    occurrences = np.flatnonzero((word_priors > _PLAINLY_TOXIC)[sentences.word])
    occurrences = occurrences[is_toxic[sentences.text[sentences.sentence[occurrences]]]]
    occurrences = occurrences[np.argsort(sentences.word[occurrences], kind="stable")]
    _, counts = np.unique(sentences.word[occurrences], return_counts=True)
    return sentences.sentence[occurrences[concat_aranges(counts) < _SENTENCES_PER_WORD]]


def _choose_landmarks(
    vocabulary: Sequence[str],
    word_priors: np.ndarray,
    clean_counts: np.ndarray,
    settings: SvmSettings,
) -> list[str]:
    """Select the most likely toxic words for up to two thirds of the landmarks, and similar clean words for the rest."""
    ranked_ids = np.argsort(-word_priors, kind="stable")
    toxic_ids, candidate_ids = np.split(
        ranked_ids, [min(settings.landmarks * 2 // 3, (word_priors > _SUSPECT).sum())]
    )
    candidate_ids = candidate_ids[clean_counts[candidate_ids] > 1]
    index = LandmarkIndex(settings.kernel, [vocabulary[word] for word in toxic_ids])
    similarity = index.weighted_sums(
        [vocabulary[word] for word in candidate_ids],
        word_priors[toxic_ids] ** _TOXICITY_PRIOR_EXPONENT,
    )
    hard_negative_ids = candidate_ids[
        np.argsort(-similarity * np.sqrt(clean_counts[candidate_ids]), kind="stable")[
            : np.count_nonzero(similarity)
        ]
    ]
    return [
        vocabulary[word]
        for word in np.concatenate([toxic_ids, hard_negative_ids])[: settings.landmarks]
    ]


def _nystrom_projection(gram: np.ndarray) -> np.ndarray:
    """Compute the Nystroem projection, which maps landmark kernel values to coordinates in the landmarks' span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    significant = eigenvalues > 1e-4
    return eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])


def _select_top_scoring_sentences(
    sentences: Sentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return the index of each text's highest-scoring sentence, taking the first on ties."""
    sentence_scores = sentences.totals(word_scores)
    top_sentence_ids = np.flatnonzero(
        sentence_scores == sentences.peaks(sentence_scores)[sentences.text]
    )
    return top_sentence_ids[run_start_mask(sentences.text[top_sentence_ids])]


def _generate_obfuscated_words(
    words: Sequence[str], alphabet: Sequence[str], n_variants: int
) -> Iterator[str]:
    """Yield variants of each word with random letters inserted, so the SVM learns how much variation to tolerate."""
    rng = random.Random(0)
    for variant, word in product(range(n_variants), words):
        letters = list(word)
        for _ in range(2 if variant % 4 == 3 else 1):
            letters.insert(rng.randrange(1, len(letters)), rng.choice(alphabet))
        yield "".join(letters)


def _embed(
    examples: Sequence[Sequence[str]], index: LandmarkIndex, projection: np.ndarray
) -> np.ndarray:
    """Return each sentence's Nystroem features, with a 1 appended for the bias term."""
    features = np.ones((len(examples), projection.shape[1] + 1), np.float32)
    for start in range(0, len(examples), _EMBEDDING_BATCH_SIZE):
        batch = examples[start : start + _EMBEDDING_BATCH_SIZE]
        kernels = index.matrix([word for example in batch for word in example])
        sums = np.array(
            [
                rows.sum(axis=0)
                for rows in np.split(
                    kernels, lengths_to_offsets(list(map(len, batch)))[1:-1]
                )
            ]
        )
        features[start : start + len(batch), :-1] = sums @ projection
    return features


def _solve_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise ``|w|^2 + cost * sum(hinge^2)`` by Newton steps on the margin violators (Keerthi and DeCoste, 2005)."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(features.dtype)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.square(slack(weights)).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        violates_margin = slack(weights) > 0
        previous_loss = loss(weights)
        active = features[violates_margin]
        targets = labels[violates_margin].astype(features.dtype)
        step = (
            np.linalg.solve(
                active.T @ active + np.eye(len(weights)) / cost, targets @ active
            )
            - weights
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if loss(weights) > previous_loss * (1 - 1e-6):
            return weights
    raise ArithmeticError("the support vector machine did not converge")


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: return the slope and intercept of a logistic regression on smoothed labels."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients, damping = np.zeros(2), 1e-3
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + damping * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - damping * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
