"""Tests for streaming exact deduplication against a pure-Python group-by."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from runcast.llm.exact_dedup import deduplicate_stream
from tests.building import sort_nulls_last, collect_sorted
from tests.llm.corpora import make_documents_df, edge_case_rows

ROWS = [
    (1, "Hello É"),
    (7, "hELLO É"),
    (3, "hello é"),
    (4, "ABC"),
    (5, "abc"),
    (6, "abc "),
    *edge_case_rows(),
]


def assert_exact_dedup_report(report_df, rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    expected = [
        (
            doc_id,
            max(
                (member_id for member_id in ids if member_id is not None), default=None
            ),
            len(ids),
            digest,
        )
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    actual = collect_sorted(
        report_df, "doc_id", "keep_id", "group_size", "text_sha256", "kept"
    )
    assert sort_nulls_last(row[:4] for row in actual) == sort_nulls_last(expected)
    assert Counter(row[3] for row in actual if row[4]) == dict.fromkeys(
        ids_by_digest, 1
    )
    assert all(doc_id == keep_id for doc_id, keep_id, *_, is_kept in actual if is_kept)


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_merges_new_files_into_existing_groups_despite_hash_collisions(
    spark, tmp_path, digest_bytes
):
    source_dir = str(tmp_path / "docs")
    store_dir = str(tmp_path / "store")
    first_batch = ROWS + [(100 + n, f"text {n % 70}") for n in range(90)]
    second_batch = [
        (2, "HELLO É"),
        (8, "Abc"),
        *((300 + n, f"TEXT {n + 40}") for n in range(60)),
    ]
    make_documents_df(spark, first_batch).write.parquet(source_dir)
    assert_exact_dedup_report(
        deduplicate_stream(spark, source_dir, store_dir, digest_bytes), first_batch
    )
    make_documents_df(spark, second_batch).write.mode("append").parquet(source_dir)
    assert_exact_dedup_report(
        deduplicate_stream(spark, source_dir, store_dir, digest_bytes),
        first_batch + second_batch,
    )
    assert list((tmp_path / "store/state/checkpoint/state").rglob("2.changelog"))


def test_empty_table_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "docs"))
    assert deduplicate_stream(spark, str(tmp_path / "docs")).collect() == []
