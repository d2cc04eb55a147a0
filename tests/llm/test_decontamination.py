"""Tests for containment search against a brute-force comparison of every benchmark item with every document."""

import re

from runcast.llm.corpus import with_doc_key
from runcast.llm.decontamination import (
    ContainmentRule,
    candidate_pairs,
    drop_contaminated,
    find_contamination,
    item_sets,
)
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
LENGTHS = (5, 6, 8, 12, 20, 40, 60, 300)
ITEMS = [
    *((length, random_text(length, length)) for length in LENGTHS),
    *[
        (400, random_text(40, 40)),
        (None, random_text(7, 30)),
        (500, None),
        (501, ""),
        (502, "two words"),
    ],
    (503, "Who wrote this novel?"),
]
ROWS = [
    *(
        (
            length,
            f"{random_text(1, 5000)}\n{random_text(length, length)}. {random_text(2, 50)}",
        )
        for length in LENGTHS
    ),
    *(
        (
            1000 + n_edits,
            f"{random_text(3, 80)} {replace_words(random_text(60, 60), n_edits, n_edits)}",
        )
        for n_edits in range(1, 9)
    ),
    (2000, f"{random_text(7, 30)} and {random_text(12, 12).replace(' ', ' | ')}"),
    (2001, "these two words are quoted here"),
    (2002, f"{random_text(4, 3000)} who wrote this novel, {random_text(9, 3000)}"),
    (2003, "who wrote this long novel in two more words?"),
    *[(None, random_text(20, 20))] * 2,
    *edge_case_rows(),
]


def words_of(text):
    return re.findall(rb"[^\s!-/:-@\[-`{-~]+", (text or "").encode().lower())


def shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def reference_containment_scores(text):
    doc_words, scores = words_of(text), []
    for item_words in filter(None, map(words_of, set(dict(ITEMS).values()))):
        item_shingles, doc_shingles = (
            shingles(words, min(len(item_words), 5))
            for words in (item_words, doc_words)
        )
        scores.append(len(item_shingles & doc_shingles) / len(item_shingles))
    return [score for score in scores if score >= 0.75]


def test_short_items_in_long_documents_match_brute_force(spark):
    report_df = find_contamination(
        make_documents_df(spark, ROWS), make_df(spark, ITEMS, ITEM_SCHEMA)
    )
    actual = collect_sorted(
        report_df, "doc_id", "contaminated", "n_items", "containment", "item_id"
    )
    doc_scores = [(doc_id, reference_containment_scores(text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=None))
        for doc_id, scores in doc_scores
    ]
    assert sort_nulls_last(row[:4] for row in actual) == sort_nulls_last(expected)
    assert {(length, True, 1, 1.0, length) for length in LENGTHS} <= set(actual)
    assert {row[1] for row in actual if row[0] in range(1001, 1009)} == {True, False}
    assert {(2002, True, 1, 1.0, 503), (2003, False, 0, None, None)} <= set(actual)


def test_benchmark_too_large_to_prefilter_or_broadcast_matches_brute_force(
    spread_spark, monkeypatch
):
    monkeypatch.setattr("runcast.llm.decontamination._MAX_SCREEN_WORDS", 1)
    monkeypatch.setattr("runcast.llm.decontamination._ITEMS_PER_ROW", 1)
    report_df = find_contamination(
        make_documents_df(spread_spark, ROWS), make_df(spread_spark, ITEMS, ITEM_SCHEMA)
    )
    assert collect_sorted(report_df, "doc_id", "n_items") == sort_nulls_last(
        (doc_id, len(reference_containment_scores(text))) for doc_id, text in ROWS
    )


def test_shared_template_causes_no_extra_candidates_or_missed_matches(spark):
    template = f"Which of the following is true of {random_text(0, 8)}"
    items_df = make_df(
        spark,
        [(n, f"{template} {random_text(n, 12)}") for n in range(1, 10_001)],
        ITEM_SCHEMA,
    )
    partial_match = f"{template} {' '.join(random_text(77, 12).split()[:7])}"
    docs_df = make_documents_df(
        spark,
        [
            *((n, f"{random_text(-n - 20_000, 50)} {template}") for n in range(100)),
            (100, partial_match),
        ],
    )
    texts_df = with_doc_key(docs_df).select("doc", "tag", "text")
    assert (
        candidate_pairs(
            texts_df, item_sets(items_df, ContainmentRule()), ContainmentRule()
        ).count()
        == 1
    )
    assert collect_sorted(
        find_contamination(docs_df, items_df).filter("contaminated")
    ) == [(100, True, 1, 18 / 23, 77)]


def test_min_words_filters_out_short_items(spark):
    item_sets_df = item_sets(
        make_df(spark, ITEMS[-4:], ITEM_SCHEMA), ContainmentRule(min_words=3)
    )
    assert collect_sorted(item_sets_df, "item_id", "width") == [(503, 4)]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    expected_df = make_documents_df(
        spark, [row for row in ROWS if not reference_containment_scores(row[1])]
    )
    actual_df = drop_contaminated(
        make_documents_df(spark, ROWS), make_df(spark, ITEMS, ITEM_SCHEMA)
    )
    assert actual_df.columns == expected_df.columns
    assert sort_nulls_last(map(tuple, actual_df.collect())) == sort_nulls_last(
        map(tuple, expected_df.collect())
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted(
        find_contamination(
            make_documents_df(spark, ROWS[:1]), make_df(spark, [], ITEM_SCHEMA)
        ),
        "n_items",
    ) == [(0,)]
