"""Word frequencies across all logged command lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    inline,
    posexplode,
    size,
)

from runcast.features.runs import deduplicate_runs
from runcast.functions.text import extract_words
from runcast.operators.frequent import approx_most_frequent


def count_words(runs: DataFrame) -> DataFrame:
    """Count each word's total occurrences and the number of runs containing it.

    Each command's distinct words are prepended to its full word list, so one aggregation computes both counts.
    """
    commands = deduplicate_runs(runs).select(extract_words("job_cmd").alias("words"))
    exploded = commands.withColumn("once", array_distinct("words")).select(
        size("once").alias("n_distinct"),
        posexplode(concat("once", "words")).alias("position", "word"),
    )
    in_distinct_prefix = col("position") < col("n_distinct")
    return exploded.groupBy("word").agg(
        count_if(~in_distinct_prefix).alias("n_occurrences"),
        count_if(in_distinct_prefix).alias("n_runs"),
    )


def sketch_frequent_words(runs: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every word with a relative frequency of at least ``support``, and none below ``support / 2``.

    Each partition builds a fixed-size frequent-items sketch, so the vocabulary is never shuffled. With
    ``16 / support`` counters, counts are never underestimated and are overestimated by less than ``support / 4``
    of the total, so a threshold of ``0.75 * support`` satisfies both guarantees.
    """
    words = deduplicate_runs(runs).select(
        explode(extract_words("job_cmd")).alias("word")
    )
    sketch = approx_most_frequent(
        words, col("word"), k=math.ceil(2 / support), counters=math.ceil(16 / support)
    )
    frequent = sketch.select("total", inline("top")).filter(
        col("count") >= col("total") * (0.75 * support)
    )
    return frequent.selectExpr("item AS word", "count AS n_occurrences")
