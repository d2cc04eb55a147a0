"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
schema. Null and empty texts are never treated as duplicates and produce no tokens, null ids are passed through, the
third stage keeps one of each set of duplicate rows that contain words, and empty input produces empty output.
Ties are broken by the smallest id, and texts are never truncated.

Lines are deduplicated before documents, so a near-duplicate with the same line breaks loses its duplicate lines in the
second stage and keeps only its unique ones. The third stage catches duplicates with different line wrapping.

Stages that run Python call `limit_text_batches`. Their results are evaluated lazily, so the limit is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.llm.corpus import limit_text_batches
from runcast.llm.decontamination import drop_contaminated
from runcast.llm.line_dedup import apply_line_dedup
from runcast.llm.near_dedup import drop_near_duplicates
from runcast.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_and_decode,
    read_table,
    fit_toxicity_model,
)
from runcast.llm.toxicity import drop_toxic
from runcast.sources.scratch import ScratchFolder, stage


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    limit_text_batches(spark)
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each duplicate line, and drop documents that lose all their lines."""
    return apply_line_dedup(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    limit_text_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    limit_text_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, then decode it to produce a digest for round-trip validation."""
    limit_text_batches(spark)
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory.

    A stage's intermediate tables are deleted once the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for stage_name, transform in STAGES:
        scratch = ScratchFolder(spark)
        with scratch.in_use():
            docs = stage(transform(spark, docs, sf_dir), stage_name)
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs
