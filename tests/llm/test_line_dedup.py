"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import re

import numpy as np
import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    encode,
    expr,
    length,
    lit,
    xxhash64,
)

from runcast.llm.line_dedup import (
    FuzzyLineMatcher,
    remove_duplicate_lines,
    apply_line_dedup,
)
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
    meets_jaccard_threshold,
)

FOOTER = random_text(1, 40)
ROWS = [
    *(
        (n, f"{random_text(100 + n, 12)}\n\n{replace_words(FOOTER, n, n % 4)}\n")
        for n in range(90)
    ),
    (100, "ok\n  ok\r\nOK\n\tok"),
    (
        101,
        f"{'語彙 🙂 ' * 3}{random_text(2, 20)}\n{'語彙 🙂 ' * 3}{random_text(2, 20)}!",
    ),
    (102, "ok"),
    *((n, "," + ("0" * 1000 + ",") * 3) for n in range(110, 115)),
    *((n, ";" + (str(n % 3) * (900 + n) + ";") * 3) for n in range(120, 132)),
    *edge_case_rows(),
]


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def brute_force_dedup(rows):
    lines_by_row = {row: row[1].split("\n") if row[1] else [] for row in rows}
    shingle_sets = {
        stripped: shingles(stripped)
        for lines in lines_by_row.values()
        for line in lines
        if (stripped := line.strip(" \t\r"))
    }
    components = brute_force_components(
        list(shingle_sets),
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80),
    )
    seen, results = set(), {}
    for row, lines in lines_by_row.items():
        retained_lines = []
        for line in lines:
            if (stripped := line.strip(" \t\r")) not in seen:
                retained_lines.append(line)
                seen |= components.get(stripped, set())
        results[row] = (
            row[0],
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return sort_nulls_last(results[row] for row in rows)


def test_keeps_first_line_per_component_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, *args):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    result_df = remove_duplicate_lines(make_documents_df(spark, ROWS[::-1]))
    assert collect_sorted(
        result_df, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force_dedup(ROWS)
    assert len(plans) > 10 and not re.findall("Python|Pandas|Arrow", "".join(plans))


def test_sliced_and_large_buckets_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr("runcast.llm.linking._SLICE_MEMBERS", 8)
    result_df = remove_duplicate_lines(
        make_documents_df(spark, ROWS), FuzzyLineMatcher(small_bucket=2)
    )
    assert collect_sorted(
        result_df, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force_dedup(ROWS)


def candidate_recall(spark, pairs):
    lines = [
        (2 * pair_id + side, line)
        for pair_id, pair in enumerate(pairs)
        for side, line in enumerate(pair)
    ]
    buckets_df = FuzzyLineMatcher().buckets(
        make_df(spark, lines, "node long, text string")
    )
    collisions_df = (
        buckets_df.groupBy("bucket", expr("node div 2").alias("pair"))
        .count()
        .where("count = 2")
    )
    return collisions_df.select("pair").distinct().count() / len(pairs)


def test_banding_has_high_recall_at_threshold(spark):
    lines = [random_text(n, 200)[: 7 + 10 * (1 + n % 90)] for n in range(3000)]
    assert (
        candidate_recall(
            spark, [(line, line[: 7 + (len(line) - 7) * 8 // 10]) for line in lines]
        )
        >= 0.99
    )


def test_banding_has_high_recall_for_short_lines_at_threshold(spark):
    lines = list({random_text(n, 9)[: 7 + 5 * (1 + n % 3)] for n in range(3000)})
    assert (
        candidate_recall(
            spark, [(line, line[: 7 + (len(line) - 7) * 4 // 5]) for line in lines]
        )
        >= 0.99
    )


def test_signatures_are_min_over_all_shingles_for_any_last_block_size(spark):
    matcher = FuzzyLineMatcher(bands=11)
    texts = [(n, f"é🙂 {random_text(n, 30)}"[:n]) for n in range(1, 100)]
    lines_df = make_df(spark, [*texts, texts[70]], "node long, text string")
    shingles_df = make_df(
        spark,
        [(n, shingle) for n, text in texts for shingle in shingles(text)],
        "node long, piece string",
    )
    utf32_shingle = encode("piece", "UTF-32")
    hashes_df = shingles_df.groupBy("node").agg(
        collect_list(xxhash64(utf32_shingle)),
        collect_list(xxhash64(utf32_shingle, lit(1))),
    )
    expected = [
        (
            node,
            node == 71,
            *(
                int((np.array(node_hashes[i // 40]) << i % 40).min() >> 32)
                for i in range(44)
            ),
        )
        for node, *node_hashes in hashes_df.collect()
    ]
    assert collect_sorted(matcher._signatures(lines_df)) == sort_nulls_last(expected)


def test_matching_uses_distinct_shingles_and_inclusive_threshold(spark):
    lines = [random_text(n, 40)[:107] for n in range(12)]
    variants = [
        (line[:87], line[:86], line + "=" * 300, line[:70] * 3)[n % 4]
        for n, line in enumerate(lines)
    ]
    rows = list(enumerate([*lines, *variants]))
    expected = brute_force_dedup(rows)
    assert [n_removed for _, _, n_removed, _ in expected[12:]] == [1, 0, 1, 0] * 3
    assert (
        collect_sorted(
            remove_duplicate_lines(make_documents_df(spark, rows)),
            "doc_id",
            "n_lines",
            "n_removed",
            "text",
        )
        == expected
    )


def test_banding_matches_repetitive_lines_of_different_lengths(spark):
    assert (
        candidate_recall(
            spark,
            [
                (random_text(n, 1 + n % 5) * 9, random_text(n, 1 + n % 5) * 400)
                for n in range(100)
            ],
        )
        == 1
    )


def test_banding_has_high_recall_for_edited_lines_at_threshold(spark):
    pairs = [
        (line := random_text(n, 15 * (1 + n % 6)), replace_words(line, n, 1 + n % 6))
        for n in range(6000)
    ]
    borderline_pairs = [
        pair
        for pair in pairs
        if meets_jaccard_threshold(*map(shingles, pair), 80)
        and not meets_jaccard_threshold(*map(shingles, pair), 83)
    ]
    assert (
        len(borderline_pairs) > 500
        and candidate_recall(spark, borderline_pairs) >= 0.99
    )


def test_identical_shingle_sets_share_buckets_in_every_band(spark):
    variants = [
        (
            3 * n + i,
            f"{random_text(n, n % 40)} " + ("0" * (20 + 30 * copies) + ",") * copies,
        )
        for n in range(120)
        for i, copies in enumerate((2, 3, 12))
    ]
    buckets_df = FuzzyLineMatcher().buckets(
        make_df(
            spark, [*variants, (900, "x"), (901, "y" * 5000)], "node long, text string"
        )
    )
    assert {
        count
        for _, count in buckets_df.groupBy("node")
        .agg(count_distinct("bucket"))
        .collect()
    } == {10}
    assert buckets_df.count() == 10 * (len(variants) + 2)
    collision_counts_df = (
        buckets_df.where("node < 900").groupBy("bucket", expr("node div 3")).count()
    )
    assert set(collect_sorted(collision_counts_df, "count")) == {(3,)}


def test_apply_line_dedup_preserves_schema_and_drops_emptied_documents(spark):
    def make_docs_with_lengths(rows):
        return make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )

    rows = [
        (1, "menu\nfirst"),
        (2, "menu\nsécond"),
        (3, "menu\n"),
        (4, " \t\nmenu\n\r"),
        *edge_case_rows(),
    ]
    result_df = apply_line_dedup(make_docs_with_lengths(rows))
    expected_df = make_docs_with_lengths(
        [(1, "menu\nfirst"), (2, "sécond"), *edge_case_rows()]
    )
    assert result_df.dtypes == expected_df.dtypes
    assert sort_nulls_last(map(tuple, result_df.collect())) == sort_nulls_last(
        map(tuple, expected_df.collect())
    )


def test_fingerprint_writes_disable_dictionary_encoding_and_preserve_session_conf(
    spark, monkeypatch
):
    encodings = set()
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def record_encodings(writer, path):
        original_write(writer, path)
        for fragment in ds.dataset(path).get_fragments():
            for row_group in fragment.metadata.to_dict()["row_groups"]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_encodings)
    result_df = remove_duplicate_lines(make_documents_df(spark, ROWS[:12]))
    assert collect_sorted(
        result_df, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force_dedup(ROWS[:12])
    assert "PLAIN" in encodings and not any("DICTIONARY" in name for name in encodings)
    assert spark.conf.getAll == original_conf
