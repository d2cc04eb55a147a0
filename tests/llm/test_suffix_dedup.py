"""Tests for the suffix sorter against a naive sort, and substring deduplication against brute-force window counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runcast.llm.queries import repeated_strings
from runcast.llm.suffix_dedup import remove_repeated_strings
from runcast.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.building import sort_nulls_last
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
)


def brute_force_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = True
        n_spans = int((np.diff(removed_mask, prepend=False) & removed_mask).sum())
        yield doc_id, len(text), int(removed_mask.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def collect_summary(result_df):
    return sort_nulls_last(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in result_df.collect()
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 23, b"ab" * 9, b"\x00", b"\xff", b"b"]), max_size=40
    ),
    st.integers(32, 90),
)
def test_suffix_ranks_match_naive_sort(chunks, depth):
    data = b"".join(chunks) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = SuffixSorter(np.frombuffer(data, np.uint8), depth).ranks(starts, starts % 2)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def test_removes_only_repeats_of_at_least_min_length(spark):
    passage = random_text(1, 200).replace("é", "e").replace("ß", "s")
    rows = [
        *[
            (1, f"<{passage[:400]}>"),
            (2, f"[{passage[:400]}]"),
            (3, f"({passage[500:899]})"),
            (4, passage[500:899]),
        ],
        *[
            (5, "x" * 400),
            (6, "y" * 401),
            (7, "ab" * 40_000),
            (8, random_text(2, 25) * 5),
            (9, random_text(3, 80) * 2),
        ],
        *((10 + n, replace_words(random_text(4, 600), n, n)) for n in range(8)),
        *[(20, "é" + passage[900:]), (21, "©" + passage[900:])],
        *edge_case_rows(),
    ]
    assert collect_summary(
        remove_repeated_strings(make_documents_df(spark, rows))
    ) == sort_nulls_last(brute_force_dedup(rows, 400))


def test_splitting_large_buckets_preserves_result(spark):
    rows = [
        (
            n,
            f"{random_text(n % 50, 9)} {random_text(99, 14)} {random_text(100 + n % 40, 9)}",
        )
        for n in range(120)
    ]
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), length=60, bucket_segments=3, block_bytes=2000
    )
    assert collect_summary(result_df) == sort_nulls_last(brute_force_dedup(rows, 60))


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeated_strings(make_documents_df(spark, []), length=31)


def test_query_returns_spans_and_decoded_text_when_multibyte_character_is_split(
    spark, tmp_path
):
    # The two accented letters share their first UTF-8 byte, so it is removed with the repeated passage.
    passage = random_text(7, 200)
    rows = [(1, f"a{passage}é!"), (2, f"bc{passage}è?"), (3, None), (4, "short")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: (row.spans, row.text)
        for row in repeated_strings(spark, str(tmp_path)).collect()
    }
    span_length = len(passage.encode()) + 1
    assert actual == {
        1: ([(1, 1 + span_length)], "a\ufffd!"),
        2: ([(2, 2 + span_length)], "bc\ufffd?"),
        3: ([], ""),
        4: ([], "short"),
    }
