"""Tests for the prefix trie against a brute-force reference keyed by full prefixes. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from runcast.llm.prefix_trie import PrefixTrie
from runcast.llm.queries import describe_prefixes
from tests.building import make_df, sort_nulls_last, collect_sorted
from tests.llm.corpora import conversations


def digest(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_prefixes(turns_by_conv):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        counts = (
            len(ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_chars,
        )
        end_digest = digest(
            conv_id for conv_id in ids if len(turns_by_conv[conv_id]) == len(prefix)
        )
        rows.append(
            (
                min(ids),
                len(prefix),
                min(ids_by_prefix[prefix[:-1]]) if prefix else None,
                *counts,
                end_digest,
            )
        )
    return sort_nulls_last(rows)


def to_turn_rows(turns_by_conv):
    return [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]


def test_small_trie_matches_hand_computed_values(spark):
    greeting = ("user", "hi🙂")
    short_reply = ("bot", "yes")
    long_reply = ("bot", "indeed")
    turns_by_conv = {
        4: [greeting, short_reply],
        10: [greeting, short_reply],
        2: [greeting],
        3: [greeting, long_reply],
        7: [("bot", "hi🙂")],
    }
    assert collect_sorted(
        describe_prefixes(conversations(spark, to_turn_rows(turns_by_conv)))
    ) == [
        (2, 0, None, 5, 2, 3, 12, digest([])),
        (2, 1, 2, 4, 2, 2, 12, digest([2])),
        (3, 2, 2, 1, 0, 1, 0, digest([3])),
        (4, 2, 2, 2, 0, 1, 3, digest([4, 10])),
        (7, 1, 2, 1, 0, 1, 0, digest([7])),
    ]


def test_splitting_long_and_frequent_conversations_preserves_result(
    spread_spark, monkeypatch
):
    monkeypatch.setattr("runcast.llm.conversations._STRETCH_BITS", 2)
    monkeypatch.setattr("runcast.llm.prefix_trie._PIECE_BITS", 3)
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "bé"), ("bot", "a"), ("use", "ra")]
    turns_by_conv = {
        n: rng.choices(turns, k=rng.randint(1, 5)) for n in range(-60, 240)
    }
    turns_by_conv |= {n: turns[:3] for n in range(-60, 240, 3)}
    turns_by_conv |= {
        300: turns * 20,
        301: turns * 20 + turns[:1],
        302: turns * 12 + turns[::-1],
    }
    rows = to_turn_rows(turns_by_conv)
    rng.shuffle(rows)
    assert collect_sorted(
        describe_prefixes(conversations(spread_spark, rows))
    ) == brute_force_prefixes(turns_by_conv)


def test_handles_edge_case_rows(spark):
    large_text = "long " * 600_000
    rows = [
        *[(1, 0, "user", "again")] * 2,
        *[
            (2, 5, "user", "again"),
            (2, None, None, None),
            (3, 0, "", ""),
            (3, 1, "user", "again"),
        ],
        *[
            (4, 1, "user", "x"),
            (4, 1, "bot", "y"),
            (5, 1, "bot", "y"),
            (5, 1, "user", "x"),
        ],
        *[
            (6, 0, "user", large_text),
            (7, 0, "user", large_text),
            (8, 0, "user", f"{large_text}!"),
        ],
        (None, 0, "user", "of nobody"),
    ]
    turns_by_conv = {
        1: [("user", "again")] * 2,
        **dict.fromkeys((2, 3), [("", ""), ("user", "again")]),
        **dict.fromkeys((4, 5), [("bot", "y"), ("user", "x")]),
        **dict.fromkeys((6, 7), [("user", large_text)]),
        8: [("user", f"{large_text}!")],
        0: [],
    }
    extra_ids_df = make_df(spark, [(0,), (0,), (1,), (None,)], "conv_id int")
    assert collect_sorted(
        describe_prefixes(conversations(spark, rows), extra_ids_df)
    ) == brute_force_prefixes(turns_by_conv)


def test_empty_input_has_no_root_node(spark):
    trie = PrefixTrie.build(conversations(spark, []))
    assert (
        trie.nodes.collect()
        == trie.ends.collect()
        == trie.end_digests().collect()
        == []
    )
