"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Result = TypeVar("Result")

# The arrays made from a slice of text are many times its size, so a task works on this much at a time.
SLICE_BYTES = 1 << 20
# 2⁶⁴ divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """The numbers from 0 to below each of ``lengths``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def subdivide_bounds(bounds: np.ndarray, longest: int) -> np.ndarray:
    """Strictly ascending ``bounds``, with further ones put in wherever two are more than ``longest`` apart."""
    n_pieces = (np.diff(bounds) - 1) // longest + 1
    return np.append(
        np.repeat(bounds[:-1], n_pieces) + concat_aranges(n_pieces) * longest,
        bounds[-1],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. For integers this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of ``data``, the eight bytes from there as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of non-null texts, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive pieces of ``values`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into ranges whose ``sizes`` exceed ``limit`` by at most their last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of whole non-null texts, of about ``limit`` bytes each."""
    return bounded_ranges(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in their column ``text``."""
    for batch in batches:
        for rows in text_ranges(batch["text"], limit):
            yield batch[rows]


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library each keep theirs, and cannot use the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_then_release_memory(results: Iterable[Result]) -> Iterator[Result]:
    """A task's results, and then `release_memory`. Its worker lives on, and would stay at its largest size."""
    yield from results
    release_memory()
