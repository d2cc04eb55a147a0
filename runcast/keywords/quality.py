"""Metrics for evaluating inferred tools against logged tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_union,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from runcast.functions.aggregates import sorted_set
from runcast.functions.text import extract_words
from runcast.keywords.mining import KeywordMiner
from runcast.operators.frames import fill_missing_groups
from runcast.operators.lookup import lookup_join
from runcast.operators.ranking import top_per_group
from runcast.sources.scratch import stage

THRESHOLD_PERCENTS = (50, 70, 80, 85, 90, 95)


def score_tags(tagged: DataFrame) -> DataFrame:
    """Compute precision and recall per tool by comparing ``inferred_tools`` with the logged ``tools``."""
    is_logged = array_contains("tools", col("tool"))
    is_inferred = array_contains("inferred_tools", col("tool"))
    counts = (
        tagged.select(
            "tools",
            "inferred_tools",
            explode(array_union("tools", "inferred_tools")).alias("tool"),
        )
        .groupBy("tool")
        .agg(
            count_if(is_logged).alias("n_logged"),
            count_if(is_inferred).alias("n_inferred"),
            count_if(is_logged & is_inferred).alias("n_both"),
        )
    )
    return counts.withColumns(
        {
            "tag_precision": try_divide("n_both", "n_inferred"),
            "tag_recall": try_divide("n_both", "n_logged"),
        }
    )


def find_missed_words(tagged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most common words in the ``text`` of each tool's false negatives (logged but not inferred)."""
    # Avoid filtering on the missed tools: predicate pushdown would duplicate and re-evaluate the tagging expression.
    false_negatives = tagged.select(
        explode(array_except("tools", "inferred_tools")).alias("tool"), "text"
    )
    counts = (
        false_negatives.select(
            "tool", explode(array_distinct(extract_words("text"))).alias("word")
        )
        .groupBy("tool", "word")
        .agg(count("*").alias("n_missed_jobs"))
    )
    return top_per_group(
        counts, ["tool"], [desc("n_missed_jobs"), "word"], top_n, "word_rank"
    )


def sweep_thresholds(
    miner: KeywordMiner,
    held_out: DataFrame,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the keywords, tagged held-out texts and exact matches at each precision threshold.

    Precision is computed once, and the held-out texts are matched against all dictionaries in a single join.
    """
    threshold_col = "threshold_percent"
    thresholds = explode(lit(list(percents))).alias(threshold_col)
    mined = miner.precision.select("*", thresholds).filter(
        f"100 * n_with_tool > {threshold_col} * n_jobs"
    )
    name_keywords = miner.frequent_tools.select(
        thresholds, col("tool").alias("word"), "tool"
    )
    keywords = mined.select(threshold_col, "word", "tool").unionByName(name_keywords)
    lookup = stage(
        keywords.groupBy(threshold_col, "word").agg(F.max("tool").alias("tool")),
        "owners-by-threshold",
    )

    words = held_out.select(
        "row_sha2",
        "tools",
        explode(array_distinct(extract_words("text"))).alias("word"),
    )
    metrics = (
        lookup_join(words, lookup, ["word"])
        .filter("tool IS NOT NULL")
        .groupBy("row_sha2", threshold_col, "tools")
        .agg(sorted_set("tool").alias("inferred"))
        .groupBy(threshold_col)
        .agg(
            count("*").alias("n_tagged"),
            count_if(col("inferred") == col("tools")).alias("n_exact"),
        )
    )
    summary = (
        lookup.groupBy(threshold_col)
        .agg(count("*").alias("n_keywords"))
        .join(metrics, threshold_col, "left")
    )
    n_test = held_out.select(count("*")).scalar().alias("n_test")
    return fill_missing_groups(
        summary, threshold_col, percents, ["n_keywords", "n_tagged", "n_exact"]
    ).select(threshold_col, "n_keywords", n_test, "n_tagged", "n_exact")
