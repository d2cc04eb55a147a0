"""Split texts into sentences of normalised words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runcast.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    subdivide_bounds,
    text_ranges,
)

# Longer sentences and tokens are split into chunks of these sizes rather than truncated.
MAX_SENTENCE_TOKENS = 24
MAX_TOKEN_CHARS = 64
_MIN_SPELLED_LETTERS = 3


class Sentences(NamedTuple):
    """The sentences in a batch of texts, each stored as a set of words.

    ``sentence`` and ``word`` are parallel index arrays sorted by sentence; ``word`` indexes ``vocabulary``.
    ``text`` maps each sentence to its text index. Every text has at least one sentence, possibly just the empty word.
    """

    vocabulary: list[str]
    sentence: np.ndarray
    word: np.ndarray
    text: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values for each sentence."""
        return np.bincount(self.sentence, word_values[self.word])

    def peaks(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value for each text."""
        return np.maximum.reduceat(
            sentence_values, np.flatnonzero(run_start_mask(self.text))
        )

    def words_of(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Return the word ids of each given sentence."""
        starts, stops = np.searchsorted(self.sentence, [sentence_ids, sentence_ids + 1])
        return [self.word[start:stop] for start, stop in zip(starts, stops)]


class SplitWordJoiner:
    """Emits the concatenation of two adjacent words when they may be a split form of one of ``words``.

    A pair matches if one part is a prefix or suffix covering at least half of the target word, and the concatenation
    has the same first and last letters as the target and up to two extra letters. This is only a prefilter: the
    kernel determines the actual similarity, but would be too slow to run on all pairs.
    """

    def __init__(self, words: Iterable[str] = ()) -> None:
        self._heads: dict[str, set[tuple[str, str, int]]] = defaultdict(set)
        self._tails: dict[str, set[tuple[str, str, int]]] = defaultdict(set)
        for word in words:
            signatures = {
                (word[0], word[-1], len(word) + n_extra) for n_extra in range(3)
            }
            for size in range((len(word) + 1) // 2, len(word)):
                self._heads[word[:size]] |= signatures
                self._tails[word[-size:]] |= signatures

    def join(
        self, vocabulary: list[str], word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching pair's start position and joined word id, appending the joined words to ``vocabulary``."""
        is_prefix, is_suffix = (
            np.fromiter(map(affixes.__contains__, vocabulary), bool)
            for affixes in (self._heads, self._tails)
        )
        positions = np.flatnonzero(is_prefix[word_ids[:-1]] | is_suffix[word_ids[1:]])
        pairs, inverse = np.unique(
            word_ids[positions].astype(np.int64) << 32 | word_ids[positions + 1],
            return_inverse=True,
        )
        joined_ids = np.zeros(len(pairs), np.int64)
        for i, pair in enumerate(pairs.tolist()):
            first, second = (vocabulary[word_id] for word_id in divmod(pair, 1 << 32))
            signature = first[:1], second[-1:], len(first) + len(second)
            if signature in self._heads.get(first, ()) or signature in self._tails.get(
                second, ()
            ):
                joined_ids[i] = len(vocabulary)
                vocabulary.append(first + second)
        return (
            positions[joined_ids[inverse] > 0],
            joined_ids[inverse][joined_ids[inverse] > 0],
        )


def split_sentences(
    texts: pa.Array, joiner: SplitWordJoiner = SplitWordJoiner()
) -> Sentences:
    """Split non-null texts at line breaks and after tokens that end in ``.``, ``!`` or ``?``.

    Tokens are lowercased and stripped of non-letters, so ``I.d.i.o.t!`` becomes ``idiot``. A run of single letters
    also produces the word it spells. Words added by ``joiner`` come last in the vocabulary.
    """
    tokens, text_offsets = _tokenize(texts)
    token_ids = tokens.indices.to_numpy()

    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    vocabulary = normalised.dictionary.to_numpy(zero_copy_only=False).tolist()
    word_ids = normalised.indices.to_numpy()[token_ids]
    _join_spelled_words(
        vocabulary,
        word_ids,
        (pc.utf8_length(normalised.dictionary).to_numpy() == 1)[word_ids],
    )
    join_positions, joined_pairs = joiner.join(vocabulary, word_ids)

    ends_sentence = np.any(
        [
            pc.ends_with(tokens.dictionary, char).to_numpy(zero_copy_only=False)
            for char in ".!?"
        ],
        axis=0,
    )
    bounds = subdivide_bounds(
        np.append(0, np.flatnonzero(ends_sentence[token_ids]) + 1), MAX_SENTENCE_TOKENS
    )
    packed_pairs = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
    joined_pairs |= packed_pairs[join_positions]
    packed_pairs |= word_ids
    packed_pairs = np.append(packed_pairs, joined_pairs)
    packed_pairs.sort()
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    text_ids = np.searchsorted(text_offsets, bounds[:-1], "right") - 1
    return Sentences(
        vocabulary,
        (packed_pairs >> 32).astype(np.int32),
        packed_pairs.astype(np.int32),
        text_ids,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded tokens and per-text offsets. A ``.`` token is appended to each line."""
    batches = [_slice_tokens(texts[rows]) for rows in text_ranges(texts)] or [
        _slice_tokens(texts)
    ]
    counts = np.concatenate([np.diff(offsets) for _, offsets in batches])
    return pa.concat_arrays([tokens for tokens, _ in batches]), lengths_to_offsets(
        counts
    )


def _slice_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    terminated_texts = pc.binary_join_element_wise(
        pc.replace_substring(texts.cast(pa.string()), "\n", " . "), ".", " "
    )
    token_lists = pc.utf8_split_whitespace(terminated_texts)
    tokens = token_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    is_long = pc.greater(pc.utf8_length(tokens.dictionary), MAX_TOKEN_CHARS)
    if not pc.any(is_long).as_py():
        return tokens, offsets
    delimited = pc.replace_substring_regex(
        tokens.dictionary.filter(is_long), f"(.{{{MAX_TOKEN_CHARS}}})", r"\1 "
    )
    chunks = pc.split_pattern(
        pc.replace_with_mask(tokens.dictionary, is_long, delimited), " "
    ).take(tokens.indices)
    return (
        chunks.flatten().dictionary_encode(),
        lengths_to_offsets(chunks.value_lengths().to_numpy())[offsets],
    )


def _join_spelled_words(
    vocabulary: list[str], word_ids: np.ndarray, is_letter: np.ndarray
) -> None:
    """Replace the first id in each run of single letters with the word the run spells, appending it to ``vocabulary``."""
    runs = np.flatnonzero(np.diff(is_letter, prepend=False, append=False)).reshape(
        -1, 2
    )
    for start, stop in runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_LETTERS].tolist():
        for chunk_start in range(start, stop, MAX_TOKEN_CHARS):
            vocabulary.append(
                "".join(
                    vocabulary[letter]
                    for letter in word_ids[
                        chunk_start : min(chunk_start + MAX_TOKEN_CHARS, stop)
                    ]
                )
            )
            word_ids[chunk_start] = len(vocabulary) - 1
