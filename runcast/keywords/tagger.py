"""Tool inference by whole-word keyword matching on job text."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    expr,
    from_json,
    lit,
    size,
    transform,
    when,
)

from runcast.functions.aggregates import sorted_set
from runcast.functions.text import as_category, sorted_distinct, extract_words
from runcast.operators.lookup import lookup_join
from runcast.operators.sizes import fits_broadcast

UNTAGGED = "None"

# An inlined dictionary is serialised into every query plan and task, so larger dictionaries use a join instead.
MAX_INLINE_KEYWORDS = 2000


class KeywordTagger:
    """Tags rows using a materialised ``(keyword, tool)`` lookup table with one row per keyword."""

    def __init__(self, lookup: DataFrame) -> None:
        self.owners = lookup.select("keyword", "tool")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordTagger:
        """Load a tagger written by `save`."""
        return cls(spark.read.schema("keyword string, tool string").parquet(path))

    def save(self, path: str) -> None:
        """Write the lookup table to a new Parquet directory."""
        self.owners.write.parquet(path)

    def tag(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the sorted ``inferred_tools`` array and its categorical form, ``tool_extracted``.

        A small dictionary is inlined into the expression to avoid a shuffle. A large one is joined
        to the exploded words, and the matches are aggregated by ``row_sha2``.
        """
        tagged = (
            self._join_keywords(rows, text)
            if self._inline is None
            else self._match_inline(rows, text)
        )
        tools = coalesce("inferred_tools", array())
        category = when(size(tools) > 0, as_category(tools)).otherwise(UNTAGGED)
        return tagged.withColumns({"inferred_tools": tools, "tool_extracted": category})

    @cached_property
    def _inline(self) -> dict[str, str] | None:
        if not fits_broadcast(self.owners):
            return None
        entries = self.owners.take(MAX_INLINE_KEYWORDS + 1)
        return dict(entries) if len(entries) <= MAX_INLINE_KEYWORDS else None

    def _match_inline(self, rows: DataFrame, text: Column) -> DataFrame:
        buckets = _build_hash_buckets(self._inline)
        lookup = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
        # Build the IN list in SQL because `Column.isin` makes several JVM calls per value.
        in_list = (
            ", ".join(
                f"string(X'{keyword.encode().hex()}')" for keyword in self._inline
            )
            or "NULL"
        )
        keywords = expr(
            f"array_distinct(filter(inferred_tools, word -> word IN ({in_list})))"
        )
        tools = sorted_distinct(
            transform(
                keywords,
                lambda word: lookup[(F.crc32(word) % len(buckets)).cast("int")][word],
            )
        )
        return rows.withColumn("inferred_tools", extract_words(text)).withColumn(
            "inferred_tools", tools
        )

    def _join_keywords(self, rows: DataFrame, text: Column) -> DataFrame:
        words = rows.select(
            "row_sha2", explode(array_distinct(extract_words(text))).alias("keyword")
        )
        matched = lookup_join(words, self.owners, ["keyword"]).filter(
            "tool IS NOT NULL"
        )
        tools = matched.groupBy("row_sha2").agg(
            sorted_set("tool").alias("inferred_tools")
        )
        return rows.join(tools, "row_sha2", "left")


def _build_hash_buckets(tool_by_keyword: Mapping[str, str]) -> list[dict[str, str]]:
    """Bucket the entries into small maps by keyword CRC-32, because Spark map lookups are linear scans."""
    buckets: list[dict[str, str]] = [{} for _ in range(len(tool_by_keyword) // 2 + 1)]
    for keyword, tool in tool_by_keyword.items():
        buckets[crc32(keyword.encode()) % len(buckets)][keyword] = tool
    return buckets
