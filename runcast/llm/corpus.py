"""Identifying documents, and bringing what was found out about a few of them back to their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from runcast.operators.sieve import BloomFilter
from runcast.sources.scratch import ScratchFolder, scratch_scope, stage

# A document is known by its id and a hash of its text, so null and repeated ids do not mix texts up.
DOC_KEY = ("doc", "tag")
_MIN_DOC_ID = -(2**63)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """The column ``text``, with null as empty."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and a ``text`` that is never null."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """`DOC_KEY`, the columns of `texts_of`, and the whole input row as the struct ``row``."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        coalesce(doc_id, lit(_MIN_DOC_ID)).alias("doc"),
        xxhash64(text_or_empty()).alias("tag"),
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """One ``label`` of 0 or 1 per ``doc_id``. Nulls are skipped, and 1 wins where labels disagree."""
    known = labels.select(
        "doc_id", (col("label").cast("double") != 0).cast("int").alias("label")
    ).dropna()
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set SQL options for the time of a block."""
    before = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_text_batches(spark: SparkSession) -> None:
    """From now on, send Python about `TEXT_BATCH_BYTES` at a time, unless the session has a limit of its own.

    By default a batch of documents has tens of megabytes, and each task holds several copies of it outside the heap.
    A longer text still arrives whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, TEXT_BATCH_BYTES)


def staged(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stage the result of a function of a DataFrame, and free the tables and shuffle files that led to it."""

    @wraps(compute)
    def run(rows: DataFrame, *arguments: Any, **options: Any) -> DataFrame:
        spark = rows.sparkSession
        lasting = ScratchFolder(spark)
        with session_options(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
            result = compute(rows, *arguments, **options)
            with lasting.in_use():
                return stage(result, compute.__name__.strip("_"))

    return run


def left_join_on_doc_key(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join a stored table on `DOC_KEY` to `keyed` documents, shuffling few but the texts that it names."""
    sieve = BloomFilter(findings, DOC_KEY)
    named = sieve.passed(docs).join(findings.hint("merge"), list(DOC_KEY), "left")
    return named.unionByName(sieve.held_back(docs), allowMissingColumns=True)


def with_texts(
    requests: DataFrame, docs: DataFrame, keys: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Add to a stored table the ``text`` of the rows of ``docs`` with the same ``keys``."""
    return (
        BloomFilter(requests, keys)
        .passed(docs.select(*keys, "text"))
        .join(requests.hint("merge"), list(keys))
    )
