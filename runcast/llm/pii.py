"""Detect and mask personally identifiable information (PII) in documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from runcast.llm.arrays import split_text_batches
from runcast.llm.corpus import select_texts
from runcast.llm.pii_parsers import Scanner

# PII kinds with simple, fixed formats. The others rely on URL schemes, keywords and surrounding context.
BASE_KINDS = ("email", "ip", "card", "phone")
_FINDINGS_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``: kind, start and exclusive end in code points.

    Detects email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the Luhn check,
    international phone numbers of 8 to 15 digits, IPv6 addresses, URLs that identify a person or contain credentials,
    account numbers, and passwords or keys. Spans are sorted in that order, then by start. Within a kind, matches are
    leftmost and non-overlapping; a candidate that fits the format but fails validation is skipped entirely.

    A null or empty text has no spans. Rows are scanned independently, so ids may be null or duplicated.
    """
    return select_texts(docs).mapInArrow(partial(_scan, mask=False), _FINDINGS_SCHEMA)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return the output of `find_personal_data` plus ``text`` with each span replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and labelled with the kind of the first.
    """
    return select_texts(docs).mapInArrow(
        partial(_scan, mask=True), f"{_FINDINGS_SCHEMA}, text string"
    )


def _scan(batches: Iterable[pa.RecordBatch], mask: bool) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [scanner.spans(text) for text in texts]
        columns = {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        }
        if mask:
            columns["text"] = pa.array(map(_mask_spans, texts, spans), pa.string())
        yield pa.record_batch(columns)


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
