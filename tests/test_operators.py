"""Tests comparing the generic operators with plain Python references, using groups that span many partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, udf

from runcast.operators import containment
from runcast.operators.asof import asof_join, daily_asof_join
from runcast.operators.components import connected_components
from runcast.operators.containment import character_subset_join, substring_join
from runcast.operators.hierarchy import subtree_totals
from runcast.operators.lookup import lookup_join
from runcast.operators.quantiles import exact_quantiles
from runcast.operators.ranking import top_per_group
from runcast.operators.running import (
    BLOCK,
    assign_range_blocks,
    running_last,
    running_last_two,
    running_sum,
    with_running_aggregates,
)
from runcast.operators.sizes import fits_broadcast, fits_broadcast_on_disk
from runcast.sources.scratch import stage
from tests.building import make_df, sort_nulls_last, collect_sorted


def skewed_keys(rng, count):
    return rng.choices(["hot", "warm", "cold", None], weights=[12, 3, 1, 4], k=count)


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_left_join(either_spark, match_nulls):
    rows = list(enumerate(skewed_keys(random.Random(1), 300)))
    dim_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)]
    joined_df = lookup_join(
        make_df(either_spark, rows, "id int, key string"),
        make_df(either_spark, dim_rows, "key string, extra int"),
        ["key"],
        spread_by="id",
        match_nulls=match_nulls,
    )
    expected = [
        (row_id, key, extra)
        for row_id, key in rows
        for extra in [
            value
            for dim_key, value in dim_rows
            if dim_key == key and (key or match_nulls)
        ]
        or [None]
    ]
    assert collect_sorted(joined_df, "id", "key", "extra") == sort_nulls_last(expected)


def test_lookup_join_salts_hot_key_when_not_broadcast(spread_spark):
    fact_df = spread_spark.range(4000).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    dim_df = spread_spark.range(-1, 4000).selectExpr("id AS key", "id AS extra")
    assert not fits_broadcast(dim_df)
    joined_df = lookup_join(fact_df, dim_df, ["key"], spread_by="id").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy("task").agg(F.count("extra")).collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2200


def test_top_per_group_returns_top_n_with_rank(spark):
    df = make_df(
        spark, [("a", 3), ("a", 1), ("a", 2), (None, 9)], "key string, value int"
    )
    top_df = top_per_group(df, ["key"], [desc("value")], 2, "rank")
    assert collect_sorted(top_df) == [("a", 2, 2), ("a", 3, 1), (None, 9, 1)]


def test_range_blocks_split_single_group_evenly_and_in_order(spread_spark):
    blocks_df = assign_range_blocks(
        spread_spark.range(4000).withColumn("key", lit("hot")), ["key", "id"]
    )
    block_ids = [block_id for _, block_id in collect_sorted(blocks_df, "id", BLOCK)]
    assert block_ids == sorted(block_ids)
    assert max(np.bincount(block_ids)) < 1500


def test_running_aggregates_continue_across_blocks(either_spark):
    rng = random.Random(2)
    rows = [
        (
            key,
            position,
            rng.randrange(100) if position < 40 or rng.random() < 0.01 else None,
        )
        for position, key in enumerate(skewed_keys(rng, 600))
    ]
    value_col = col("value")
    aggregates = {
        "n": running_sum(lit(1)),
        "last": running_last(value_col),
        "two": running_last_two(value_col),
    }
    running_df = with_running_aggregates(
        make_df(either_spark, rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        aggregates,
    )

    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        values_by_key[key].append(value)
        non_null = [
            entry for entry in reversed(values_by_key[key]) if entry is not None
        ]
        expected.append(
            (
                position,
                len(values_by_key[key]),
                non_null[0] if non_null else None,
                non_null[:2] or None,
            )
        )
    assert collect_sorted(running_df, "at", "n", "last", "two") == expected


@pytest.mark.parametrize("in_blocks", [True, False])
def test_asof_join_takes_all_columns_from_latest_version(spread_spark, in_blocks):
    rng = random.Random(3)
    times = [None, *range(30)]
    rows = [
        (row_id, key, rng.choice(times))
        for row_id, key in enumerate(skewed_keys(rng, 300))
    ]
    versions = [
        (key, valid_from, rng.choice([None, "x", "y"]))
        for key in ("hot", "cold", None)
        for valid_from in (None, 5, 6, 20)
    ]
    left_df = make_df(spread_spark, rows, "id int, key string, at int")
    right_df = make_df(spread_spark, versions, "key string, since int, note string")
    join_args = (left_df, right_df, "key", "at", "since")
    joined_df = (
        asof_join(*join_args, row_id="id") if in_blocks else daily_asof_join(*join_args)
    )

    def find_latest_version(key, as_of):
        candidates = [
            v[1:]
            for v in versions
            if None not in (key, as_of, v[1]) and v[0] == key and v[1] <= as_of
        ]
        return candidates[-1] if candidates else (None, None)

    assert collect_sorted(joined_df, "id", "since", "note") == [
        (row_id, *find_latest_version(key, as_of)) for row_id, key, as_of in rows
    ]


def test_exact_quantiles_interpolate_like_numpy(either_spark):
    rng = random.Random(4)
    rows = [(key, float(rng.randrange(150))) for key in skewed_keys(rng, 500)] + [
        ("one", 7.0),
        ("one", None),
    ]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    result = exact_quantiles(
        make_df(either_spark, rows, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    ).collect()
    assert len(result) == 5
    for key, *actual in result:
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        assert actual == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_containment_joins_equal_nested_loops(either_spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("ab𝒳\n.", k=rng.randrange(9))) for _ in range(120)}
    )
    patterns = sorted(
        {"".join(rng.choices("ab𝒳.", k=rng.randrange(4))) for _ in range(60)}
    )
    multi_char_patterns = [pattern for pattern in patterns if len(pattern) > 1]
    texts_df = make_df(either_spark, zip([*texts, None]), "text string")

    matches_df = substring_join(
        texts_df,
        "text",
        make_df(either_spark, zip(multi_char_patterns), "word string"),
        "word",
    )
    assert collect_sorted(matches_df, "text", "word") == [
        (text, word) for text in texts for word in multi_char_patterns if word in text
    ]
    matches_df = character_subset_join(
        texts_df, "text", make_df(either_spark, zip(patterns), "word string"), "word"
    )
    assert collect_sorted(matches_df, "text", "word") == [
        (t, word) for t in texts for word in patterns if set(word) <= set(t)
    ]


def test_connected_components_of_chain_star_and_cycle(either_spark):
    nodes = [f"n{i:03}" for i in range(200)]
    random.Random(6).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [edges[0], ("alone", "alone"), ("loose", None)]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(either_spark, edges, "a string, b string")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(cycle), set(star), set(chain)]


@pytest.mark.parametrize("shape", ["deep tree", "long ring with a tail", "random"])
def test_subtree_totals_count_every_node_once(spark, shape):
    rng = random.Random(7)
    node_ids = rng.sample(range(90), 90)
    parents = {
        "deep tree": dict(
            zip(node_ids, [999, *node_ids[:40], *[node_ids[5]] * 48, None])
        ),
        "long ring with a tail": {
            **dict(zip(node_ids[1:], node_ids)),
            node_ids[0]: node_ids[70],
        },
        "random": {
            **{node: rng.choice([*node_ids, None, 999]) for node in node_ids},
            node_ids[0]: node_ids[0],
        },
    }[shape]
    expected = defaultdict(int)
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += start + 1
            node = parents[node]
    nodes_df = make_df(
        spark,
        [(node, parent, node + 1) for node, parent in parents.items()],
        "node int, parent int, weight long",
    )
    assert collect_sorted(subtree_totals(nodes_df, ["weight"])) == sorted(
        expected.items()
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    narrow_df = stage(session.range(5000, numPartitions=1), "narrow")
    wide_df = stage(narrow_df.withColumn("padding", repeat(lit("x"), 500)), "wide")
    assert fits_broadcast(narrow_df)
    assert fits_broadcast_on_disk(wide_df) and not fits_broadcast(wide_df)


def test_substring_join_slices_patterns_too_large_for_one_broadcast(spark, monkeypatch):
    monkeypatch.setattr(containment, "SLICE_BYTES", 30)
    patterns_df = make_df(spark, zip(["ab", "bc", "abc", "cd", "xy"]), "word string")
    matches_df = substring_join(
        make_df(spark, [("abcd",)], "text string"), "text", patterns_df, "word"
    )
    assert collect_sorted(matches_df, "word") == [("ab",), ("abc",), ("bc",), ("cd",)]


def test_substring_join_prunes_candidates_that_only_share_a_prefix(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def contains_spy(text, word):
        call_count.add(1)
        return word in text

    monkeypatch.setattr(containment.F, "contains", contains_spy)
    patterns_df = make_df(spark, [(f"sim{i:03}",) for i in range(300)], "word string")
    matches_df = substring_join(
        make_df(spark, [("run sim007 sim007",)], "text string"),
        "text",
        patterns_df,
        "word",
    )
    assert [row.word for row in matches_df.collect()] == [
        "sim007"
    ] and call_count.value == 1


def test_substring_join_matches_long_patterns_and_distant_repeats_once(spark):
    stem = "é" * 16
    patterns = ["ab", "abc", stem[1:], stem, f"{stem}x", f"{stem}y", f"a{stem}"]
    texts = [f"a{stem}xab{'.' * gap}a{stem}zab" for gap in range(940, 1030)]
    texts_df = make_df(spark, zip(texts), "text string")
    patterns_df = make_df(spark, zip(patterns), "word string")
    matches_df = substring_join(texts_df, "text", patterns_df, "word")
    assert collect_sorted(matches_df, "text", "word") == sort_nulls_last(
        (t, word) for t in texts for word in patterns if word in t
    )
