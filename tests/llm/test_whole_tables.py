"""Compare document queries with plain Python references on a full sample with edge cases and a huge synthetic text."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from runcast.llm import queries
from runcast.llm.bpe import SPLIT_PATTERN, Tokenizer
from tests.building import sort_nulls_last, collect_sorted
from tests.llm import (
    test_chunk_dedup,
    test_decontamination,
    test_line_dedup,
    test_near_dedup,
    test_suffix_dedup,
)
from tests.llm.corpora import random_text, meets_jaccard_threshold

EXPECTED_TYPES = {
    queries.exact_duplicates: "bigint bigint bigint boolean string",
    queries.benchmark_contamination: "bigint boolean bigint double bigint",
    queries.toxicity_scores: "bigint boolean double int",
    queries.quality_scores: "bigint boolean double int",
    queries.repeated_strings: "bigint bigint bigint bigint string array<struct<start:bigint,stop:bigint>> string",
    queries.near_duplicates: "bigint bigint bigint boolean",
    queries.repeated_chunks: "bigint bigint bigint bigint string",
    queries.personal_data: "bigint bigint bigint bigint bigint string string",
    queries.duplicate_lines: "bigint bigint bigint string",
    queries.token_counts: "bigint bigint string string",
}
THRESHOLDS = {queries.toxicity_scores: 0.7, queries.quality_scores: 0.3}

pytestmark = pytest.mark.slow


def digest(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(sample_data, odd_data):
    data_dir = odd_data or sample_data
    sources = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    copied_texts = [
        next(filter(None, sources[name]["text"].to_pylist()))
        for name in ("documents", "benchmark")
    ]
    large_doc = {
        "doc_id": 10**6,
        "text": "\n".join(
            [random_text(1, 300_000), *copied_texts, "write to a@b.example"]
        ),
    }
    documents = pa.concat_tables(
        [
            sources["documents"],
            pa.Table.from_pylist([large_doc], sources["documents"].schema),
        ]
    )
    return sources | {"documents": documents}


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in tables["documents"].to_pylist()
        )
    )


@pytest.fixture(scope="module")
def result(spark, tables, tmp_path_factory):
    """Run the queries concurrently, check their column types, and yield a lookup of rows by query and input variant."""
    flipped_labels = tables["labels"].to_pylist()
    for row in flipped_labels:
        for label, n_folds, holdout_fold in (("toxic", 3, 1), ("quality", 5, 0)):
            if zlib.crc32(str(row["doc_id"]).encode()) % n_folds == holdout_fold:
                row[label] = int(not row[label])
    variants = {
        "whole": (tables, EXPECTED_TYPES),
        "empty": ({name: table[:0] for name, table in tables.items()}, EXPECTED_TYPES),
        "flipped": (
            tables | {"labels": pa.Table.from_pylist(flipped_labels)},
            THRESHOLDS,
        ),
    }

    def run_query(query, data_dir):
        df = query(spark, str(data_dir))
        assert [dtype for _, dtype in df.dtypes] == EXPECTED_TYPES[query].split()
        return collect_sorted(df)

    pool, futures = ThreadPoolExecutor(4), {}
    for variant, (variant_tables, variant_queries) in variants.items():
        data_dir = tmp_path_factory.mktemp(variant)
        for name, table in variant_tables.items():
            pq.write_table(table, data_dir / f"{name}.parquet")
        futures |= {
            (query, variant): pool.submit(run_query, query, data_dir)
            for query in variant_queries
        }
    yield lambda query, variant="whole": futures[query, variant].result()
    pool.shutdown(cancel_futures=True)


def find_component_representatives(sets, threshold_pct):
    """Map each key to the first key of its connected component in the Jaccard similarity graph.

    Uses prefix filtering: similar sets must share an element that is among the rarest few of each.
    """
    counts = Counter(item for items in sets.values() for item in items)
    inverted_index = defaultdict(list)
    components = {key: [(position, key)] for position, key in enumerate(sets)}
    for key, items in sets.items():
        rarest_first = sorted(items, key=lambda item: (counts[item], item))
        shared_prefix = [
            item
            for item in rarest_first[
                : len(items) - math.ceil(len(items) * threshold_pct / 100) + 1
            ]
            if counts[item] > 1
        ]
        for candidate in {
            candidate for item in shared_prefix for candidate in inverted_index[item]
        }:
            if components[key] is not components[candidate] and meets_jaccard_threshold(
                items, sets[candidate], threshold_pct
            ):
                merged = components[key] + components[candidate]
                components.update((member, merged) for _, member in merged)
        for item in shared_prefix:
            inverted_index[item].append(key)
    return {key: min(component)[1] for key, component in components.items()}


def test_exact_duplicates(result, texts):
    ids_by_hash = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_hash[digest(text.encode().lower())].append(doc_id)
    expected = (
        (doc_id, max(ids), len(ids), doc_id == max(ids), text_hash)
        for text_hash, ids in ids_by_hash.items()
        for doc_id in ids
    )
    assert result(queries.exact_duplicates) == sort_nulls_last(expected)


def test_benchmark_contamination(result, texts, tables):
    def extract_shingles(text):
        return test_decontamination.shingles(test_decontamination.words_of(text), 5)

    benchmark_items = list(
        filter(
            None, map(extract_shingles, set(tables["benchmark"]["text"].to_pylist()))
        )
    )
    rows = result(queries.benchmark_contamination)
    for (_, *actual, _), doc_shingles in zip(
        rows, map(extract_shingles, texts.values()), strict=True
    ):
        overlaps = [
            overlap
            for item in benchmark_items
            if (overlap := len(item & doc_shingles) / len(item)) >= 0.75
        ]
        assert actual == [bool(overlaps), len(overlaps), max(overlaps, default=None)]
    assert overlaps


@pytest.mark.parametrize(("query", "threshold"), THRESHOLDS.items())
def test_held_out_labels_do_not_affect_scores(result, texts, query, threshold):
    ids, _, scores, predicted = zip(*result(query))
    assert list(ids) == list(texts) and all(0 <= score <= 1 for score in scores)
    assert list(predicted) == [score >= threshold for score in scores]
    assert [score for _, _, score, _ in result(query, "flipped")] == pytest.approx(
        scores
    )


def test_repeated_strings(result, texts):
    expected = test_suffix_dedup.brute_force_dedup(list(texts.items()), 400)
    actual = [row[:5] for row in result(queries.repeated_strings)]
    assert actual == [
        (*counts, digest(deduplicated)) for *counts, deduplicated in expected
    ]


def test_near_duplicates(result, texts):
    shingle_sets = {
        doc_id: test_near_dedup.shingles(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_component_representatives(
            shingle_sets, 75
        ).items()
    ]
    assert result(queries.near_duplicates) == expected


def test_repeated_chunks(result, texts):
    seen = set()
    for actual, (doc_id, text) in zip(
        result(queries.repeated_chunks), texts.items(), strict=True
    ):
        repeat_mask = []
        for chunk in test_chunk_dedup.reference_chunks(text):
            repeat_mask.append("nr"[chunk in seen] * len(chunk))
            seen.add(chunk)
        spans = [match.span() for match in re.finditer("r{64,}", "".join(repeat_mask))]
        deduplicated = bytearray(text.encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        assert actual == (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            deduplicated.decode(),
        )


def test_duplicate_lines(result, texts):
    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text in texts.items()
    }
    distinct_lines = {
        line.strip(" \t\r") for lines in lines_by_doc.values() for line in lines
    } - {""}
    representatives = find_component_representatives(
        {line: test_line_dedup.shingles(line) for line in distinct_lines}, 80
    )
    seen = set()
    for actual, (doc_id, lines) in zip(
        result(queries.duplicate_lines), lines_by_doc.items(), strict=True
    ):
        deduplicated = []
        for line in lines:
            if (
                representative := representatives.get(line.strip(" \t\r"))
            ) is None or representative not in seen:
                deduplicated.append(line)
                seen.add(representative)
        assert actual == (
            doc_id,
            len(lines),
            len(lines) - len(deduplicated),
            "\n".join(deduplicated),
        )


def test_token_counts(spark, result, texts):
    ranks = Tokenizer.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    ).ranks.value
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for actual, (doc_id, text) in zip(
        result(queries.token_counts), texts.items(), strict=True
    ):
        token_ids = reference_encoding.encode_ordinary(text)
        assert actual == (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids)).encode()),
            digest(text.encode()),
        )


@pytest.mark.parametrize("query", EXPECTED_TYPES)
def test_empty_input_returns_no_rows(result, query):
    assert result(query, "empty") == []
