"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from runcast.llm.arrays import split_text_batches
from runcast.llm.corpus import DOC_KEY, with_doc_key, left_join_on_doc_key

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Group by `DOC_KEY` and collect the distinct ``(start, stop)`` pairs into a ``ranges`` array."""
    return ranges.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )


def remove_ranges(docs: DataFrame, ranges: DataFrame, min_span: int = 1) -> DataFrame:
    """Remove the bytes covered by ``ranges``, the materialised output of `collect_ranges_by_document`.

    Overlapping or adjacent ranges are merged into spans, and spans shorter than ``min_span`` bytes are not removed.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the remaining bytes as ``kept``.
    """
    joined = left_join_on_doc_key(with_doc_key(docs), ranges).select(
        "doc_id", col("text").cast("binary"), "ranges"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    cleaned = joined.mapInArrow(partial(_remove_spans, min_span=min_span), schema)
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed", "spans", "kept"
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    batches: Iterable[pa.RecordBatch], min_span: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans, cleaned_texts = [], []
        for text, ranges in zip(texts, batch["ranges"]):
            pairs = (
                zip(*(field.to_pylist() for field in ranges.values.flatten()))
                if ranges.is_valid
                else ()
            )
            spans = [
                (start, stop)
                for start, stop in merge_ranges(pairs)
                if stop - start >= min_span
            ]
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            removed_spans.append(spans)
            cleaned_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
