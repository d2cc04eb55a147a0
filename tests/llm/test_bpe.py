"""Tests for BPE encoding against tiktoken, and for decoding back to bytes."""

import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from runcast.llm.arrays import lengths_to_offsets
from runcast.llm.bpe import SPLIT_PATTERN, Tokenizer, merge_bytes, stitch_pretokens
from runcast.llm.queries import VOCABULARY_FILE
from tests.building import make_df, sort_nulls_last
from tests.llm.corpora import make_documents_df, edge_case_rows

FRAGMENTS = [
    *"' \n\t!1sélr語🙂\x1c\x85",
    "'ll",
    "'re",
    "   ",
    "word",
    "aaaaaaaaaaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks.value,
        special_tokens={},
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_merge_bytes_matches_tiktoken(tokenizer, library, text):
    pretokens = regex.findall(SPLIT_PATTERN, text)
    ids = [
        token
        for pretoken in pretokens
        for token in merge_bytes(pretoken.encode(), tokenizer.ranks.value)
    ]
    assert ids == library.encode_ordinary(text)


@settings(max_examples=600, deadline=None)
@given(TEXTS, st.integers(1, 30), st.integers(0, 12))
def test_stitched_chunks_match_full_text_pretokenization(text, chunk_size, overlap):
    chunk_texts = {
        start: text[start : start + chunk_size + overlap]
        for start in range(0, len(text), chunk_size)
    }
    pretoken_lengths = {
        start: list(map(len, regex.findall(SPLIT_PATTERN, chunk)))
        for start, chunk in chunk_texts.items()
    }
    chunks = [
        (start, start + sum(lengths), lengths_to_offsets(lengths))
        for start, lengths in pretoken_lengths.items()
    ]
    assert [
        pretoken for batch in stitch_pretokens(text, chunks) for pretoken in batch
    ] == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("round_trip", [False, True])
@pytest.mark.parametrize("chunking", [(), (50, 8)])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, tokenizer, library, chunking, round_trip
):
    rows = [
        (1, "ab" * 20_000 + " they'll"),
        (2, " " * 300 + "x\n\n"),
        *edge_case_rows(),
    ]
    encoded_df = Tokenizer(tokenizer.ranks, *chunking).encode(
        make_documents_df(spark, rows), round_trip
    )
    actual = encoded_df.select(
        "doc_id", "ids", "decoded" if round_trip else tokenizer.decode("ids")
    ).collect()
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_nulls_last(
        (doc_id, ids, bytes(decoded)) for doc_id, ids, decoded in actual
    ) == sort_nulls_last(expected)


def test_classification_of_every_code_point_matches_tiktoken(spark, tokenizer, library):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        (offset, "".join(f"{char}'s" for char in characters[offset : offset + 500]))
        for offset in range(0, len(characters), 500)
    ]
    rows.append(
        (-1, "x" * tokenizer.chunk_chars + " \u088f's \U00011de01 \U000323b0's")
    )
    actual = (
        tokenizer.encode(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .toArrow()["ids"]
    )
    assert all(
        ids.as_py() == library.encode_ordinary(text)
        for ids, (_, text) in zip(actual, sorted(rows), strict=True)
    )


def test_invalid_ids_decode_to_null_and_empty_input_returns_no_rows(spark, tokenizer):
    ids_df = make_df(
        spark, [(None,), ([-1],), ([5, 10**6],), ([None],)], "ids array<int>"
    )
    assert [
        decoded for decoded, in ids_df.select(tokenizer.decode("ids")).collect()
    ] == [None] * 4
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []
