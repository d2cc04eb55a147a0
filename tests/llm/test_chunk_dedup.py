"""Tests for Gear chunking against a byte-by-byte reference, and for deduplication against a set of seen chunks."""

from itertools import pairwise

import numpy as np

from runcast.llm.chunk_dedup import GearChunker, gear_hashes, remove_duplicate_chunks
from runcast.llm.spans import merge_ranges
from tests.building import sort_nulls_last, collect_sorted
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

GEAR = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def reference_chunk_bounds(data):
    """Compute (start, stop) chunk offsets one byte at a time, using the default chunking parameters."""

    def is_continuation_byte(offset):
        return offset < len(data) and data[offset] & 0xC0 == 0x80

    rolling_hash = 0
    last_match = 0
    content_boundaries = [0]
    for offset, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**16
        if rolling_hash < 2**12 and offset >= 16 and not is_continuation_byte(offset):
            content_boundaries += [offset] * (offset - last_match >= 16)
            last_match = offset
    boundaries = {len(data)}
    for start, stop in pairwise([*content_boundaries, len(data)]):
        for offset in range(start, stop, 256):
            boundaries.add(
                next(
                    candidate
                    for candidate in range(offset, -1, -1)
                    if not is_continuation_byte(candidate)
                )
            )
    return list(pairwise(sorted(boundaries)))


def reference_chunks(text):
    return [
        text.encode()[start:stop]
        for start, stop in reference_chunk_bounds(text.encode())
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(random_text(1, 50).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for offset in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[offset : offset + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunk_boundaries_match_reference():
    data = f"{random_text(2, 2000)}{'語' * 900}{'a' * 900}{'🙂' * 900}".encode()
    boundaries = GearChunker().cuts(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    assert list(pairwise(boundaries.tolist())) == reference_chunk_bounds(data)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(2, 2000)
    assert (
        len(
            set(reference_chunks(text))
            - set(reference_chunks(f"{text[:5000]}+{text[5000:]}"))
        )
        <= 3
    )


def test_chunks_have_bounded_size_and_are_valid_utf8():
    assert all(
        len(chunk) < 260 and chunk.decode()
        for chunk in reference_chunks("語" * 900 + "a" * 900 + "🙂" * 900)
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    rows = [
        (
            n,
            f"{random_text(n, 40 + n)} {random_text(100 + n % 10, 51)} {random_text(200 + n, 30)}",
        )
        for n in range(40)
    ]
    rows += [(50, random_text(50, 60) * 3), (51, "z" * 5000), *edge_case_rows()]
    seen, expected = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data, duplicate_ranges = (text or "").encode(), []
        for start, stop in reference_chunk_bounds(data):
            duplicate_ranges += [(start, stop)] * (data[start:stop] in seen)
            seen.add(data[start:stop])
        for start, stop in reversed(merge_ranges(duplicate_ranges)):
            data = data[:start] + data[stop:] if stop - start >= 64 else data
        expected[doc_id, text] = (
            doc_id,
            len((text or "").encode()) - len(data),
            data.decode(),
        )

    actual = collect_sorted(
        remove_duplicate_chunks(make_documents_df(spark, rows[::-1])),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual == sort_nulls_last(expected[row] for row in rows)
    assert {doc_id for doc_id, n_removed, _ in actual if n_removed} == {
        *range(10, 40),
        50,
        51,
    }


def test_handles_empty_table_and_null_text(spark):
    assert remove_duplicate_chunks(make_documents_df(spark, [])).collect() == []
    assert collect_sorted(
        remove_duplicate_chunks(make_documents_df(spark, [(1, None)])), "doc_id", "text"
    ) == [(1, "")]
