"""NumPy and Arrow helpers for processing a batch of texts within a task.

Ragged lists are stored as a flat array of values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that arrays with one element per byte of text fit in the CPU cache.
CHUNK_BYTES = 2**18

# Per-row overhead added to the text size, to cap the row count in a chunk of very short texts.
ROW_BYTES = 128


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def batch_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into batches whose total size, excluding the last item, is below ``limit``."""
    batch_starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return starmap(slice, pairwise([*batch_starts, len(sizes)]))


def batch_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice texts into batches of about ``limit`` bytes, without splitting any text."""
    return batch_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, limit
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits."""
    keys = hashes & np.uint64(2**64 - 2**32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size += step
    keys &= np.uint64(2**32 - 1)
    return keys.view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat code points and offsets of the texts, with a newline appended to each text."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def translate(code_points: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Map code points to uint8 values, calling ``map_char`` once per distinct character."""
    alphabet = np.concatenate(
        [np.arange(128), np.flatnonzero(np.bincount(code_points[code_points > 127]))]
    )
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint8)
    lookup_table[alphabet] = [
        map_char(chr(code_point)) for code_point in alphabet.tolist()
    ]
    return lookup_table.take(code_points)
