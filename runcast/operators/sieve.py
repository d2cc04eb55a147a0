"""Bloom filtering to drop unmatched rows before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr


class BloomFilter:
    """A Bloom filter over a materialised table's join keys, used to avoid shuffling most unmatched rows.

    The filter is capped at `MAX_WORDS` 64-bit words, so it can always be broadcast. Exceeding its capacity
    raises the false positive rate but never causes false negatives.
    """

    MAX_WORDS = 1 << 21
    KEYS_PER_WORD = 6

    def __init__(self, build_df: DataFrame, keys: Sequence[str]) -> None:
        key_hash = f"xxhash64({', '.join(keys)})"
        n_words = min(build_df.count() // self.KEYS_PER_WORD + 1, self.MAX_WORDS)
        self._word = expr(f"shiftrightunsigned({key_hash}, 18) % {n_words}")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {pos}) & 63))"
                for pos in (0, 6, 12)
            )
        )
        self._words = build_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sift(df, "semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (self._word == col("_word")) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
        return df.join(broadcast(self._words), might_contain, how)
