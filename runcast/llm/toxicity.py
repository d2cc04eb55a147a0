"""Score documents for toxicity with the string-kernel SVM from `runcast.llm.sentence_svm`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from runcast.llm.arrays import text_ranges, iter_then_release_memory
from runcast.llm.corpus import DOC_KEY, with_doc_key, deduplicate_labels, text_or_empty
from runcast.llm.sentence_svm import SentenceSvm, SvmSettings, TextScorer
from runcast.llm.shingles import hash_words, shingle_sets
from runcast.operators.frames import union_all
from runcast.sources.scratch import scratch_scope, stage

# Size of the bottom-k sketch of five-word shingle hashes. A text is a near-duplicate if k/2 or more were already seen.
_SKETCH_SIZE = 16


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SvmSettings = SvmSettings(),
    sample_texts: int = 3000,
    sample_bytes: int = 6 << 20,
    skip_variants: bool = True,
) -> SentenceSvm:
    """Fit an SVM on the documents, or single sentences, that have a row in ``labels`` (``doc_id``, ``label``).

    Training uses distinct, untruncated texts sampled in hash order. Sampling stops for each class once it reaches
    ``sample_texts`` texts or ``sample_bytes`` bytes. Null labels are ignored, and a text is toxic if any of its
    labels is positive. ``skip_variants`` drops near-duplicates of earlier sampled texts in the same class, because
    many copies of one toxic text would make all of its words look toxic.
    """
    with scratch_scope(docs.sparkSession):
        sample = (
            _sample_labelled_texts(docs, labels, sample_texts, sample_bytes)
            .repartition(1)
            .sortWithinPartitions("tag")
        )
        models = sample.mapInArrow(
            lambda batches: iter_then_release_memory(
                _fit_sample(settings, skip_variants, batches)
            ),
            "model string",
        )
        model_rows = models.collect()
    if not model_rows:
        return SentenceSvm.fit(pa.array([], pa.string()), np.zeros(0, bool), settings)
    return SentenceSvm.from_json(model_rows[0].model)


def toxicity_score(model: SentenceSvm) -> Column:
    """Return the probability that the ``text`` column is toxic, based on its highest-scoring sentence.

    Each row is scored independently. Null or empty text is scored as a sentence with no words.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_then_release_memory(_score_batches(model, batches))

    return arrow_udf(score, "double")(text_or_empty())


def drop_toxic(docs: DataFrame, model: SentenceSvm, threshold: float) -> DataFrame:
    """Filter ``docs`` to rows whose `toxicity_score` is below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def _score_batches(
    model: SentenceSvm, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    scorer = TextScorer(model)
    for texts in batches:
        yield pa.array(scorer.probabilities(texts))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    sizes = with_doc_key(docs).select(
        *DOC_KEY, "doc_id", octet_length("text").alias("size")
    )
    labelled = sizes.join(deduplicate_labels(labels), "doc_id")
    distinct = labelled.groupBy("tag", "size").agg(
        F.min("doc").alias("doc"), F.max("label").alias("label")
    )
    distinct = stage(distinct, "labelled")
    candidates = union_all(
        distinct.filter(col("label") == label).orderBy("tag").limit(max_texts)
        for label in (0, 1)
    )
    bytes_before = F.sum("size").over(Window.partitionBy("label").orderBy("tag")) - col(
        "size"
    )
    sampled = candidates.withColumn("before", bytes_before).filter(
        col("before") < max_bytes
    )
    return (
        with_doc_key(docs)
        .join(broadcast(sampled), list(DOC_KEY))
        .select("tag", "label", "text")
        .distinct()
    )


def _fit_sample(
    settings: SvmSettings, skip_variants: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    texts = pa.array([row.pop("text") for row in rows], pa.string())
    is_toxic = np.array([row["label"] for row in rows], bool)
    keep_mask = (
        _non_variant_mask(texts, is_toxic)
        if skip_variants
        else np.ones(len(is_toxic), bool)
    )
    yield pa.record_batch(
        {
            "model": [
                SentenceSvm.fit(
                    texts.filter(keep_mask), is_toxic[keep_mask], settings
                ).to_json()
            ]
        }
    )


def _non_variant_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates of earlier texts in the same class."""
    seen_by_class: tuple[set[int], set[int]] = (set(), set())
    keep_mask = np.zeros(len(texts), bool)
    for rows in text_ranges(texts):
        for row, shingles in enumerate(
            shingle_sets(hash_words(texts[rows]), 5), rows.start
        ):
            sketch = set(shingles[:_SKETCH_SIZE].tolist())
            seen_hashes = seen_by_class[int(is_toxic[row])]
            keep_mask[row] = len(sketch & seen_hashes) < _SKETCH_SIZE // 2
            seen_hashes.update(sketch)
    return keep_mask
