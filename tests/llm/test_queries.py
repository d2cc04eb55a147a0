"""End-to-end tests for the queries and the pipeline on complete dataset directories."""

import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from runcast.llm import queries
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
)


def write_dataset(spark, data_dir, rows, labels, benchmark_items):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder", "recall"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.75),
        (queries.quality_scores, "quality", 5, 0, 0.95),
    ],
)
def test_predicts_held_out_labels(
    spark, sample_data, query, label, folds, remainder, recall
):
    true_labels = dict(
        collect_sorted(
            queries.read_table(spark, sample_data, "labels"), "doc_id", label
        )
    )
    scored_rows = query(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == remainder)
        for row in scored_rows
    )
    for target_label, min_recall in ((1, recall), (0, 0.9)):
        is_correct = [
            row.predicted == target_label
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == target_label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_pii_spans_are_ordered_by_type_and_digest_covers_only_base_types(
    spark, tmp_path
):
    data_dir = write_dataset(
        spark, tmp_path, [(1, "pwd=abcd12345 1.2.3.4 a@b.c"), (2, None)], [], []
    )
    base_spans = "email:22:27,ip:14:21"
    assert collect_sorted(queries.personal_data(spark, data_dir)) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},secret:4:13",
        ),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


@pytest.mark.slow
def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [
        (n, f"{random_text(n, 15)}.\n{random_text(100 + n, 45)}.") for n in range(40)
    ]
    toxic_docs = [
        (n, f"{random_text(n, 20)} blockhead {random_text(200 + n, 5)}.")
        for n in range(40, 70)
    ]
    duplicate_line_doc = (80, f"{random_text(80, 30)}\n{random_text(3, 15)}!")
    rewrapped_copy = (
        81,
        replace_words(clean_docs[5][1], 1, 1).replace("\n", " ").replace(" ", "\n", 40),
    )
    contaminated_doc = (
        82,
        f"{random_text(82, 50)} {random_text(300, 20)} {random_text(83, 50)}",
    )
    lines = [random_text(400 + n, 20) for n in range(12)]
    original = (84, "\n".join(lines[:-1]))
    copy_with_one_new_line = (85, "\n".join(lines))
    rows = [
        *clean_docs,
        *toxic_docs,
        duplicate_line_doc,
        rewrapped_copy,
        contaminated_doc,
        original,
        copy_with_one_new_line,
        *edge_case_rows(),
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 40)) for n in range(65)],
        [(1, random_text(300, 20))],
    )

    expected = [
        *clean_docs,
        (80, random_text(80, 30)),
        original,
        (85, lines[-1]),
        *set(edge_case_rows()),
    ]
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in expected
    ]
    assert collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    ) == sort_nulls_last(digests)


@pytest.mark.slow
def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [], [])).collect()
        == []
    )
