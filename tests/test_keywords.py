"""Tests for keyword mining and tagging, with hand-computed expected values."""

import pytest
from pyspark.sql.functions import col

from runcast.functions.text import extract_words
from runcast.keywords import mining
from runcast.keywords import tagger as tagging
from runcast.keywords.mining import (
    KeywordMiner,
    invert_dictionary,
    select_labelled_jobs,
)
from runcast.keywords.tagger import KeywordTagger
from runcast.settings import KeywordRules
from tests.building import make_df, collect_sorted


def miner(spark, rows, **rules):
    labelled_df = make_df(spark, rows, "text string, tools array<string>")
    return KeywordMiner(labelled_df, KeywordRules(**{"min_jobs": 0, **rules}))


def test_extract_words_matches_unicode_letter_sequences(spark):
    df = make_df(spark, [("run_simé2 -x a1bc /opt/量子 m²x cafés",)], "text string")
    assert df.select(extract_words("text")).first()[0] == [
        "run",
        "simé",
        "bc",
        "opt",
        "量子",
        "m²x",
        "cafe",
    ]


def test_long_word_is_not_truncated(spark):
    long_word = "a𝒳" * 20_000 + "sim"
    precision_df = miner(
        spark, [(long_word, ["lint"]), ("sim", ["spice"])], match="member"
    ).precision
    assert collect_sorted(precision_df, "word", "n_jobs") == [
        (long_word, 1),
        ("sim", 2),
    ]


def test_search_deduplicates_commands_per_label_set_and_preserves_job_counts(
    spark, monkeypatch
):
    join_inputs = []
    original_join = mining.substring_join
    monkeypatch.setattr(
        mining,
        "substring_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    rows = [
        *[("deck deck", ["sim"])] * 90,
        *[("deck deck", ["lint"])] * 9,
        ("decks", ["sim"]),
    ]
    keyword_miner = miner(spark, rows, match="member")
    assert collect_sorted(keyword_miner.candidates, "tool", "word", "n_occurrences")[
        :2
    ] == [("lint", "deck", 18), ("sim", "deck", 180)]
    precision_df = keyword_miner.precision.filter("word = 'deck'")
    assert collect_sorted(precision_df, "tool", "n_jobs", "n_with_tool") == [
        ("lint", 100, 9),
        ("sim", 100, 91),
    ]
    assert [df.count() for df in join_inputs] == [3]


def test_labels_are_stripped_deduplicated_and_sorted(spark):
    jobs_df = make_df(spark, [(["b", " a", "a"],), (None,)], "tool array<string>")
    assert collect_sorted(select_labelled_jobs(jobs_df), "tools") == [(["a", "b"],)]


def test_frequent_tools_must_exceed_min_jobs(spark):
    rows = [("x", ["enough", "just_short"])] * 200 + [(None, ["enough"])]
    assert collect_sorted(miner(spark, rows, min_jobs=200).frequent_tools) == [
        ("enough", 201)
    ]


@pytest.mark.parametrize(
    ("match", "expected"),
    [("characters", ["corners", "rules"]), ("member", ["corners"])],
)
def test_match_rule_selects_jobs_for_tool(spark, match, expected):
    candidates_df = miner(
        spark, [("rules", ["lint"]), ("corners", ["tin"])], match=match
    ).candidates
    assert (
        sorted(row.word for row in candidates_df.filter("tool = 'tin'").collect())
        == expected
    )


def test_candidates_rank_by_occurrences_and_then_by_word(spark):
    candidates_df = miner(
        spark, [("zz zz zz bb", ["t"]), ("aa Bb", ["t"])], top_words=3
    ).candidates
    assert collect_sorted(candidates_df, "word_rank", "word", "n_occurrences") == [
        (1, "zz", 3),
        (2, "Bb", 1),
        (3, "aa", 1),
    ]


def test_precision_counts_substrings_and_must_exceed_threshold(either_spark):
    rows = [("sim deck", ["spice"])] * 17 + [("deck", ["spice"])]
    rows += [("simulate", ["lint"])] + [("simulate decks", ["lint"])] * 2
    keyword_miner = miner(either_spark, rows, min_jobs=3, match="member")
    assert collect_sorted(
        keyword_miner.precision, "word", "n_jobs", "n_with_tool", "accepted"
    ) == [
        ("deck", 20, 18, True),
        ("sim", 20, 17, False),
    ]
    assert collect_sorted(keyword_miner.dictionary, "keyword", "mined") == [
        ("deck", True),
        ("spice", False),
    ]


def test_ambiguous_keyword_maps_to_last_tool_alphabetically(spark):
    dictionary_df = make_df(
        spark, [("spice", "deck"), ("lint", "deck")], "tool string, keyword string"
    )
    assert collect_sorted(invert_dictionary(dictionary_df)) == [
        ("deck", "spice", ["lint", "spice"])
    ]


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_tagger_matches_whole_words_with_inline_lookup_or_join(
    spark, tmp_path, monkeypatch, inline_limit
):
    monkeypatch.setattr(tagging, "MAX_INLINE_KEYWORDS", inline_limit)
    keyword_rows = [
        ("sim", "spice"),
        ("deck", "spice"),
        ("rules", 'li"nt'),
        ("blank", ""),
        ("", "never"),
    ]
    KeywordTagger(make_df(spark, keyword_rows, "keyword string, tool string")).save(
        str(tmp_path / "keywords")
    )
    cases = [
        ("0", "sim2 deck", "spice"),
        ("1", "simulate Sim", "None"),
        ("2", None, "None"),
        ("3", "sim rules sim", 'li"nt@spice'),
        ("4", "blank", ""),
        ("4", "blank", ""),
    ]
    df = make_df(spark, cases, "row_sha2 string, text string, expected string")
    tagged_df = KeywordTagger.load(spark, str(tmp_path / "keywords")).tag(
        df, col("text")
    )
    assert collect_sorted(tagged_df, "row_sha2", "text", "tool_extracted") == cases


def test_large_inlined_dictionary_uses_small_hash_buckets(spark, tmp_path):
    letters = "abcdefgé量子"
    tool_by_keyword = {
        a + b + c: f"tool {c}{b}{a}" for a in letters for b in letters for c in letters
    }
    assert max(map(len, tagging._build_hash_buckets(tool_by_keyword))) <= 10
    KeywordTagger(
        make_df(spark, list(tool_by_keyword.items()), "keyword string, tool string")
    ).save(str(tmp_path / "keywords"))
    tagger = KeywordTagger.load(spark, str(tmp_path / "keywords"))
    tagged_df = tagger.tag(
        make_df(
            spark, [(word,) for word in [*tool_by_keyword, "other"]], "text string"
        ),
        col("text"),
    )
    assert dict(
        collect_sorted(tagged_df, "text", "tool_extracted")
    ) == tool_by_keyword | {"other": "None"}
