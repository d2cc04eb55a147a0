"""The trie of conversations' shared beginnings, which shows what caching or packing their prefixes would save.

Identical conversations are first collapsed into one weighted *sequence* with the list of those that end there, so a
conversation is cut into prefixes only once, however often it occurs. A sequence that no prefix goes on from is a
leaf. Every figure of a node is then an aggregate over the weighted prefixes that equal it. No step walks down the
trie, so the number of jobs does not grow with its depth.

Texts are read once and never shuffled. A prefix is known by the exclusive or of 128-bit hashes of its turns, each
taken together with its depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from runcast.llm.conversations import SUM, XOR, accumulate, clean_turns, with_turn_depth
from runcast.llm.corpus import staged
from runcast.operators.lookup import lookup_join
from runcast.sources.scratch import stage

_DIGEST_FIELDS = ("high", "low")
_NODE_SCHEMA = "struct<high: long, low: long>"
# One row of an end list holds the ids that differ only in this many low bits.
_PIECE_BITS = 12
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """Two stored tables.

    ``nodes`` has a row for each distinct sequence of first turns. Its members are the conversations that begin so.

    - ``node``, ``depth``, and the ``role`` and ``n_chars`` of its last turn
    - ``conv_id`` and ``parent_conv_id``: its smallest member, and that of its parent
    - ``n_convs``, ``n_children``, and ``n_leaves`` in its subtree, which includes itself
    - ``saved_tokens``: the code points saved in its subtree if each node's text is stored once

    ``ends`` lists the ``conv_ids`` that end at a ``node``. They ascend within a row and from one ``piece`` to the next.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> PrefixTrie:
        """The trie of rows ``(conv_id, turn, role, text)``. ``conversations`` may name further ids without turns.

        Turns are equal if their roles and whole texts are, with null as empty. They are ordered by ``turn`` with
        nulls first, and on a tie by role and a hash of the text. A repeated row is one more turn. Rows without a
        ``conv_id`` belong to no conversation. The root has depth 0 and no text; without conversations there is none.
        """
        steps = _steps(turns, turns if conversations is None else conversations)
        wholes = steps.groupBy("conv_id").agg(
            struct(*(bit_xor(own).alias(own) for own in _DIGEST_FIELDS)).alias("node")
        )
        pieces = wholes.groupBy(
            "node", shiftright("conv_id", _PIECE_BITS).alias("piece")
        )
        ends = stage(
            pieces.agg(sort_array(collect_list("conv_id")).alias("conv_ids")), "ends"
        )
        return cls(_nodes(steps, ends), ends)

    def end_digests(self) -> DataFrame:
        """For each ``node`` at which conversations end, the SHA-256 of their comma-joined ids as ``ends_sha256``.

        That hash cannot be split, so a node's pieces stream through one task, a few at a time.
        """
        pieces = self.ends.selectExpr(
            "node",
            "piece",
            "array_join(cast(conv_ids AS array<string>), ',') AS listed",
        )
        in_order = pieces.repartition("node").sortWithinPartitions("node", "piece")
        return in_order.mapInArrow(
            _compute_digest_lists, f"node {_NODE_SCHEMA}, ends_sha256 string"
        )


@staged
def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each turn as its ``depth``, ``role``, ``n_chars`` and hash, and a step of depth 0 for each conversation."""
    hashes = (
        xxhash64(lit(half), "role", "text").alias(half) for half in _DIGEST_FIELDS
    )
    brief = clean_turns(turns).select(
        "conv_id", "turn", "role", length("text").alias("n_chars"), *hashes
    )
    brief = stage(brief, "turns")
    placed = (xxhash64("depth", half).alias(half) for half in _DIGEST_FIELDS)
    steps = with_turn_depth(brief, ["role", *_DIGEST_FIELDS]).select(
        "conv_id", "depth", "role", "n_chars", *placed
    )
    ids = (
        brief.select("conv_id")
        .union(conversations.select(col("conv_id").cast("long")))
        .dropna()
        .distinct()
    )
    return steps.union(ids.selectExpr("conv_id", "0L", "string(NULL)", "0", "0L", "0L"))


@staged
def _nodes(steps: DataFrame, ends: DataFrame) -> DataFrame:
    sequences = ends.groupBy("node").agg(
        expr("min(conv_ids[0]) AS conv_id"), expr("sum(size(conv_ids)) AS weight")
    )
    sequences = stage(sequences, "sequences")
    prefixes = _weighted_prefixes(steps, sequences)
    proper = prefixes.select(col("parent").alias("node")).distinct()
    leaves = stage(
        sequences.join(proper, "node", "anti").selectExpr("conv_id", "true AS is_leaf"),
        "leaves",
    )

    marked = lookup_join(prefixes, leaves, ["conv_id"], spread_by="depth")
    nodes = marked.groupBy("node", "parent", "depth", "role", "n_chars").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        count("is_leaf").alias("n_leaves"),
    )
    nodes = stage(nodes, "nodes")

    # A parent with a single member has the same smallest one as its child.
    shared = stage(nodes.filter("n_convs > 1"), "shared")
    parents = shared.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    placed = lookup_join(nodes, parents, ["parent"], spread_by="conv_id")
    return placed.join(_subtree_totals(prefixes, nodes, shared), "node").selectExpr(
        "node",
        "conv_id",
        "depth",
        "role",
        "n_chars",
        "if(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )


def _weighted_prefixes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """Each prefix of each sequence: its ``node`` and ``parent``, with the sequence's ``conv_id`` and ``weight``."""
    own = lookup_join(
        steps, sequences.drop("node"), ["conv_id"], how="inner", spread_by="depth"
    )
    running = accumulate(
        own, col("depth"), {f"all_{half}": col(half) for half in _DIGEST_FIELDS}, XOR
    )
    prefixes = running.selectExpr(
        *own.drop(*_DIGEST_FIELDS).columns,
        "struct(all_high AS high, all_low AS low) AS node",
        "if(depth > 0, struct(all_high ^ high AS high, all_low ^ low AS low), NULL) AS parent",
    )
    return stage(prefixes, "prefixes")


def _subtree_totals(
    prefixes: DataFrame, nodes: DataFrame, shared: DataFrame
) -> DataFrame:
    """Each node's ``n_children`` and ``saved_tokens``.

    A node's own saving is booked on its smallest member alone, which carries it up to all nodes above.
    """
    savings = shared.selectExpr("conv_id", "depth", "(n_convs - 1) * n_chars AS saving")
    booked = prefixes.select("conv_id", "depth", "node").join(
        savings, ["conv_id", "depth"], "left"
    )
    carried = accumulate(booked, -col("depth"), {"saved": zeroifnull("saving")}, SUM)
    children = nodes.filter("depth > 0").selectExpr("parent", "0L", "1")
    totals = (
        carried.selectExpr("node", "saved", "0 AS children")
        .union(children)
        .groupBy("node")
    )
    return totals.agg(
        F.sum("children").alias("n_children"), F.sum("saved").alias("saved_tokens")
    )


def _compute_digest_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["listed"])
        )
        for node, pieces in groupby(rows, itemgetter(0)):
            digest = sha256()
            for number, (_, listed) in enumerate(pieces):
                digest.update(b"," if number else b"")
                digest.update(listed.as_buffer())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    results = digests()
    while some := list(islice(results, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(some)
