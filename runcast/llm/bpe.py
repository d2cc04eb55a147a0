"""Byte-level BPE encoding and decoding with a given vocabulary.

Long texts are split into overlapping chunks and pre-tokenised in parallel. A chunk may start inside a pre-token,
so its boundaries are only reliable from the first one it shares with the preceding text. Chunks are stitched at
that boundary, and the resulting pre-tokens are encoded. Short texts are processed as a single chunk.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    collect_list,
    count,
    length,
    sha2,
    struct,
)

from runcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    split_text_batches,
    iter_then_release_memory,
)
from runcast.llm.corpus import select_texts

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.0. tiktoken treats them as unassigned, so they match neither class.
_POST_UNICODE_16_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_UNICODE_16_SPLIT_PATTERN = re.sub(
    r"\\p\{[LN]\}",
    lambda match: f"[{match[0]}--[{_POST_UNICODE_16_CHARACTERS}]]",
    f"(?V1){SPLIT_PATTERN}",
)
_PLAIN_SPLITTER = regex.compile(SPLIT_PATTERN)
_PINNED_SPLITTER = regex.compile(_UNICODE_16_SPLIT_PATTERN)
_POST_UNICODE_16_REGEX = re.compile(
    rf"[\u0558-\U0003FFFF](?<=[{_POST_UNICODE_16_CHARACTERS}])"
)
MAX_VOCABULARY_BYTES = 64 << 20
# Upper bound on the pattern's lookahead. Boundaries at least this far from the end of a chunk are stable.
_LOOKAHEAD = 4
_MAX_CACHED_PRETOKENS = 1 << 19
_MAX_CACHED_PRETOKEN_LENGTH = 64
_TOKEN_ID_DTYPE = np.dtype("<i4")
_ENCODED_SCHEMA = "doc_id long, ids array<int>"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokeniser. Each token's rank is both its id and its merge priority."""

    ranks: Broadcast
    chunk_chars: int = 1 << 15
    overlap_chars: int = 256

    @classmethod
    def load(cls, spark: SparkSession, path: str, **chunk_options: int) -> Tokenizer:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(spark.sparkContext.broadcast(ranks), **chunk_options)

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return each document's ``doc_id`` and token ``ids``, without special tokens.

        With ``round_trip``, add the result of `decode` as ``decoded``, without needing a second Python worker.

        Null or empty text produces no tokens. Each input row produces one output row, including duplicates and rows
        with null ids. Chunk and overlap sizes do not affect the result. Only texts longer than a chunk are shuffled.
        """
        texts = select_texts(docs)
        is_long = length("text") > self.chunk_chars

        def apply_encoder(
            df: DataFrame, encode_fn: Callable[..., Iterator[pa.RecordBatch]]
        ) -> DataFrame:
            ranks = self.ranks
            if not round_trip:
                return df.mapInArrow(
                    lambda batches: iter_then_release_memory(encode_fn(batches, ranks)),
                    _ENCODED_SCHEMA,
                )
            schema = f"{_ENCODED_SCHEMA}, decoded binary"
            return df.mapInArrow(
                lambda batches: iter_then_release_memory(
                    _with_decoded(encode_fn(batches, ranks), ranks)
                ),
                schema,
            )

        chunk_schema = "doc_id long, digest string, start long, text string"
        chunk_fn = partial(
            _split_into_chunks, size=self.chunk_chars, overlap=self.overlap_chars
        )
        chunks = (
            texts.filter(is_long)
            .withColumn("digest", sha2("text", 256))
            .mapInArrow(chunk_fn, chunk_schema)
        )
        chunk_counts = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
        pretokenised = chunk_counts.mapInArrow(
            _find_boundaries, f"{chunk_schema}, copies long, boundaries array<int>"
        )
        sorted_chunks = array_sort(collect_list(struct("start", "text", "boundaries")))
        chunks_by_doc = pretokenised.groupBy("doc_id", "digest", "copies").agg(
            sorted_chunks.alias("chunks")
        )
        encoded_long_docs = apply_encoder(
            chunks_by_doc, partial(_encode_chunked, size=self.chunk_chars)
        )
        return apply_encoder(texts.filter(~is_long), _encode_unchunked).unionByName(
            encoded_long_docs
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, or null if the array is null or contains a null or unknown id."""
        ranks = self.ranks

        def concatenate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _tokens_by_id(ranks.value)
            for id_lists in batches:
                decoded = (
                    _decode(id_lists[start : start + 256], tokens)
                    for start in range(0, len(id_lists), 256)
                )
                yield pa.concat_arrays([tokens[:0], *decoded])

        return arrow_udf(concatenate, "binary")(ids)


def get_pretokenizer(text: str) -> regex.Pattern:
    """Return the pattern pinned to Unicode 16.0, or the faster plain equivalent if ``text`` has no newer characters."""
    return (
        _PINNED_SPLITTER
        if not text.isascii() and _POST_UNICODE_16_REGEX.search(text)
        else _PLAIN_SPLITTER
    )


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token to ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    # Linked list of parts, indexed by start offset: each part's end (0 once absorbed) and its predecessor's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]


def stitch_pretokens(
    text: str, chunks: Sequence[tuple[int, int, np.ndarray]]
) -> Iterator[list[str]]:
    """Yield the pre-tokens of ``text`` per chunk, given each chunk's start, end and chunk-relative boundaries.

    If an overlap has no shared boundary (e.g. inside a very long word), the full text is pre-tokenised
    sequentially until the boundaries align again.
    """
    splitter, position = get_pretokenizer(text), 0
    for start, end, local_boundaries in chunks:
        boundaries = start + local_boundaries.astype(np.int64)
        stable = (
            boundaries
            if end == len(text)
            else boundaries[boundaries <= end - _LOOKAHEAD]
        )
        confirmed = [position]
        while (index := np.searchsorted(stable, confirmed[-1])) < len(stable):
            if stable[index] == confirmed[-1]:
                confirmed += stable[index + 1 :].tolist()
                break
            confirmed.append(splitter.match(text, confirmed[-1]).end())
        position = confirmed[-1]
        yield [
            text[token_start:token_end]
            for token_start, token_end in pairwise(confirmed)
        ]


class _PretokenEncoder(dict):
    """Maps pre-tokens to packed token ids, with a bounded cache for short pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks

    def __missing__(self, pretoken: str) -> bytes:
        ids = np.array(
            merge_bytes(pretoken.encode(), self._ranks), _TOKEN_ID_DTYPE
        ).tobytes()
        if len(self) >= _MAX_CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = ids
        return ids

    def pack(self, pretokens: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pretokens))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary())


def _with_decoded(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokens = _tokens_by_id(ranks.value)
    return (
        batch.append_column("decoded", _decode(batch["ids"], tokens))
        for batch in batches
    )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    token_lists = list_array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        tokens.take(valid_ids),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def _build_encoded_batch(doc_ids: pa.Array, packed: Sequence[bytes]) -> pa.RecordBatch:
    offsets = lengths_to_offsets(
        [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in packed]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ids": list_array(
                offsets, np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE)
            ),
        }
    )


def _encode_unchunked(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = _PretokenEncoder(ranks.value)
    for batch in split_text_batches(batches):
        pretoken_lists = (
            get_pretokenizer(text).findall(text, concurrent=False)
            for text in batch["text"].to_pylist()
        )
        yield _build_encoded_batch(
            batch["doc_id"], list(map(encoder.pack, pretoken_lists))
        )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], size: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        rows, starts = zip(
            *(
                (row, start)
                for row, text in enumerate(texts)
                for start in range(0, len(text), size)
            )
        )
        chunks = [
            texts[row][start : start + size + overlap]
            for row, start in zip(rows, starts)
        ]
        doc_keys = {name: batch[name].take(list(rows)) for name in ("doc_id", "digest")}
        yield pa.record_batch({**doc_keys, "start": list(starts), "text": chunks})


def _find_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        pretoken_lists = (
            get_pretokenizer(text).findall(text) for text in batch["text"].to_pylist()
        )
        boundaries = [
            lengths_to_offsets(list(map(len, pretokens)))
            for pretokens in pretoken_lists
        ]
        yield batch.append_column(
            "boundaries", pa.array(boundaries).cast(pa.list_(pa.int32()))
        )


def _encode_chunked(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    encoder = _PretokenEncoder(ranks.value)
    for batch in batches:
        for row, n_copies in enumerate(batch["copies"].to_pylist()):
            starts, texts, boundaries = batch["chunks"][row].values.flatten()
            starts, texts = starts.to_pylist(), texts.to_pylist()
            chunks = [
                (start, start + len(text), bounds.values.to_numpy())
                for start, text, bounds in zip(starts, texts, boundaries)
            ]
            pretoken_lists = stitch_pretokens(
                "".join(text[:size] for text in texts), chunks
            )
            encoded = _build_encoded_batch(
                batch["doc_id"][row : row + 1],
                [b"".join(map(encoder.pack, pretoken_lists))],
            )
            yield from (encoded for _ in range(n_copies))
