"""String containment joins implemented as equi-joins instead of nested loop joins.

A text can contain a pattern only if it contains the pattern's prefix, called the *anchor*. Joining on the anchor
produces candidate pairs, which are then filtered with the full containment predicate.

Texts are never shuffled, because common anchors would be hot keys and each text is replicated once per anchor.
The patterns are broadcast instead, in multiple chunks if their estimated size is too large for one broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    broadcast,
    col,
    contains,
    explode,
    expr,
    forall,
    lit,
    pmod,
    split,
    xxhash64,
)

from runcast.operators.frames import union_all
from runcast.operators.sizes import estimate_memory_bytes
from runcast.sources.scratch import stage

SLICE_BYTES = 32 << 20
_ANCHOR = "_anchor"
# Long enough to cover most words in full. Each text position needs one lookup per distinct anchor length.
_ANCHOR_BYTES = 32
# Search this far ahead for a repeated anchor first, which usually avoids copying the rest of a long text.
_NEARBY_BYTES = 1024


def substring_join(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Join rows where ``text`` contains ``pattern``, returning each matching pair once.

    Patterns must have at least two characters. The two-byte prefix at each text position determines the candidate
    anchor lengths, and only substrings of those lengths are looked up, so the cost per text does not grow with the
    number of patterns. Matches are deduplicated by keeping the last occurrence of each anchor.
    """
    positions = texts.withColumn("_bytes", col(text).cast("binary")).withColumn(
        "_at", expr("explode(sequence(1, greatest(length(_bytes) - 1, 1)))")
    )
    prefix_matches = expr(
        "xxhash64(substring(_bytes, _at, 2)) = _start AND _at + _length - 1 <= length(_bytes)"
    )
    substring = expr("substring(_bytes, _at, _length)")
    occurs_later = expr(
        f"contains(substring(_bytes, _at + 1, {_NEARBY_BYTES}), {_ANCHOR})"
        f" OR contains(substring(_bytes, _at + {_NEARBY_BYTES - _ANCHOR_BYTES}), {_ANCHOR})"
    )

    def find_candidates(chunk: DataFrame) -> DataFrame:
        lengths = chunk.selectExpr(
            f"xxhash64(substring({_ANCHOR}, 1, 2)) AS _start",
            f"length({_ANCHOR}) AS _length",
        )
        substrings = positions.join(broadcast(lengths.distinct()), prefix_matches)
        return substrings.join(
            broadcast(chunk), xxhash64(substring) == xxhash64(_ANCHOR)
        )

    chunks = _anchored_slices(
        patterns, pattern, F.substring(col(pattern).cast("binary"), 1, _ANCHOR_BYTES)
    )
    is_match = ~occurs_later & contains(text, pattern)
    return (
        union_all(map(find_candidates, chunks))
        .filter(is_match)
        .drop("_bytes", "_at", "_start", "_length", _ANCHOR)
    )


def character_subset_join(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Join rows where ``text`` contains every character of ``pattern``, returning each matching pair once.

    An empty pattern matches every text.
    """
    anchored = texts.withColumn(
        _ANCHOR, explode(array_append(_distinct_characters(text), ""))
    )
    chunks = _anchored_slices(patterns, pattern, F.substring(pattern, 1, 1))
    joined = union_all(
        anchored.join(broadcast(chunk), _ANCHOR) for chunk in chunks
    ).drop(_ANCHOR)
    return joined.filter(
        forall(
            _distinct_characters(pattern), lambda character: contains(text, character)
        )
    )


def _anchored_slices(
    patterns: DataFrame, pattern: str, anchor: Column
) -> list[DataFrame]:
    """Add the ``anchor`` column and split the patterns into chunks small enough to broadcast."""
    staged = stage(patterns.withColumn(_ANCHOR, anchor), "patterns")
    n_chunks = estimate_memory_bytes(staged) // SLICE_BYTES + 1
    return [
        staged.filter(pmod(F.hash(pattern), lit(n_chunks)) == chunk_id)
        for chunk_id in range(n_chunks)
    ]


def _distinct_characters(column: str) -> Column:
    return array_remove(array_distinct(split(column, "")), "")
