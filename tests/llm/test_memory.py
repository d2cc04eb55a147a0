"""Tests for memory usage outside the JVM heap in stages that run Python. All texts are synthetic."""

from base64 import b64encode

import pyarrow as pa
import pytest

import corpus_pipeline
from runcast.llm import arrays, sentences
from runcast.llm.corpus import TEXT_BATCH_BYTES, limit_text_batches
from runcast.llm.queries import VOCABULARY_FILE
from tests.building import collect_sorted
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_arrow_batch_size_is_limited_without_truncating_texts(spark, own_limit):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    limit_text_batches(session)
    docs_df = session.range(1000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = [
        row.size
        for row in docs_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert (
        sum(batch_sizes) == 10**7
        and max(batch_sizes) <= (own_limit or TEXT_BATCH_BYTES) + 10_000
    )


def test_batch_limit_remains_set_when_stage_result_is_evaluated(
    spark, tmp_path, monkeypatch
):
    (tmp_path / VOCABULARY_FILE).write_bytes(
        b"".join(b"%s %d\n" % (b64encode(bytes([n])), n) for n in range(256))
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    session = spark.newSession()
    encoded_df = corpus_pipeline.tokenise(
        session, make_documents_df(session, [(1, "ab")]), str(tmp_path)
    )
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        TEXT_BATCH_BYTES
    )
    assert collect_sorted(encoded_df, "doc_id", "ids") == [(1, [97, 98])]


def test_memory_is_released_after_task_frees_its_buffers(monkeypatch):
    def task():
        buffer = pa.allocate_buffer(32 << 20)
        yield buffer.size

    allocated_at_release = []
    monkeypatch.setattr(
        arrays,
        "release_memory",
        lambda: allocated_at_release.append(pa.total_allocated_bytes()),
    )
    allocated_before = pa.total_allocated_bytes()
    assert list(arrays.iter_then_release_memory(task())) == [32 << 20]
    assert (
        len(allocated_at_release) == 1 and allocated_at_release[0] <= allocated_before
    )


def test_sliced_tokenization_matches_single_pass(monkeypatch):
    lines = [f"{random_text(n, 400)}.\n{'x' * n}" for n in range(100)]
    texts = pa.array(
        [*(line * 10 for line in lines), *(text or "" for _, text in edge_case_rows())]
    )
    slice_sizes = []
    tokenize_slice = sentences._slice_tokens
    monkeypatch.setattr(
        sentences,
        "_slice_tokens",
        lambda text_slice: slice_sizes.append(text_slice.nbytes)
        or tokenize_slice(text_slice),
    )
    (tokens, offsets), (expected_tokens, expected_offsets) = sentences._tokenize(
        texts
    ), tokenize_slice(texts)
    assert len(slice_sizes) > 2 and max(slice_sizes) < 1.2 * arrays.SLICE_BYTES
    assert (
        tokens.dictionary == expected_tokens.dictionary
        and tokens.indices == expected_tokens.indices
    )
    assert offsets.tolist() == expected_offsets.tolist()
