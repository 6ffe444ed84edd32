"""Build Burrows-Wheeler transforms (BWTs) of text shards and merge them by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014).
Computing the longest common prefix (LCP) array and skipping resolved blocks follow Egidi and
Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017).
"""

from collections.abc import Sequence
from math import ceil

import numpy as np

from epistats.llm.arrays import sizes_to_offsets, mark_run_starts, concat_ranges

# Each byte is encoded as its value plus one. The terminator ends a string and never matches.
TERMINATOR = 0
SYMBOL_BITS = 9

# Small enough to sort a shard in the CPU cache and pack three ranks into each sort key.
SHARD_SYMBOLS = 28_000


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of fewer than 2**21 symbols, re-sorting ties on longer prefixes."""
    index_bits = len(symbols).bit_length()
    if 3 * index_bits > 63:
        raise ValueError(f"A shard of {len(symbols)} symbols is too large")
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    suffix_array = np.arange(len(symbols))
    tied_indices = np.arange(len(symbols))
    prefix_length, rank_bits = 1, SYMBOL_BITS
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        ranks_per_key = (63 - index_bits) // rank_bits
        keys = rank[suffixes]
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | rank.take(
                suffixes + step * prefix_length, mode="clip"
            )
        keys = np.sort(keys << index_bits | suffixes)
        suffix_array[tied_indices] = suffixes = keys & (2**index_bits - 1)
        is_run_start = mark_run_starts(keys >> index_bits)
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start) + 1
        tied_indices = tied_indices.compress(
            ~(is_run_start & np.roll(is_run_start, -1))
        )
        prefix_length = prefix_length * ranks_per_key
        rank_bits = index_bits
    return suffix_array


def _compute_lf_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row, in the same shard, of the suffix that starts one symbol earlier."""
    offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    lf_mapping = np.empty(offsets[-1], np.int32)
    for bwt, start, end in zip(bwts, offsets, offsets[1:]):
        lf_mapping[start + np.argsort(bwt, kind="stable")] = np.arange(start, end)
    return lf_mapping


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs, ordering them by their first ``depth`` symbols.

    Rows are indexed consecutively across all BWTs. Returns the row indices in merged order and
    the LCP array: each row's common prefix length with the previous row, capped at ``depth``.

    A block is a run of rows whose prefixes are equal so far. Each pass buckets rows by their BWT
    symbol, extending the sorted prefix by one symbol; a block boundary that first appears in pass
    ``n`` has an LCP of ``n``. Only blocks split in the previous pass can split others, so only
    their rows are processed again.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = _compute_lf_mapping(bwts)
    order = np.argsort(symbols, kind="stable")
    rows = lf_mapping[order]
    first_symbols = symbols[order]
    is_boundary = mark_run_starts(first_symbols) | (first_symbols == TERMINATOR)
    interleave = rows.copy()
    lcp = np.where(is_boundary, np.int32(0), np.int32(depth))
    block_start_by_row = np.empty_like(rows)
    block_start_by_row[rows] = block_ids = np.maximum.accumulate(
        np.arange(len(rows), dtype=np.int32) * is_boundary
    )
    for prefix_length in range(1, depth):
        prev_symbols = symbols.take(rows)
        order = np.argsort(prev_symbols, kind="stable")[
            np.count_nonzero(prev_symbols == TERMINATOR) :
        ]
        rows = lf_mapping.take(rows).take(order)
        block_starts = block_start_by_row.take(rows)
        is_boundary = mark_run_starts(block_starts)
        is_new_boundary = mark_run_starts(block_ids.take(order)) & ~is_boundary
        if not is_new_boundary.any():
            break
        run_starts = np.flatnonzero(is_boundary)
        is_split = np.logical_or.reduceat(is_new_boundary, run_starts)
        run_starts, sizes = (
            run_starts[is_split],
            np.diff(run_starts, append=len(rows))[is_split],
        )
        active_indices = concat_ranges(run_starts, sizes)
        target_indices = active_indices + np.repeat(
            block_starts[run_starts] - run_starts, sizes
        )
        interleave[target_indices] = rows = rows.take(active_indices)
        lcp[target_indices.compress(is_new_boundary.take(active_indices))] = (
            prefix_length
        )
        block_ids = np.maximum.accumulate(
            target_indices * (is_boundary | is_new_boundary).take(active_indices)
        ).astype(np.int32)
        block_start_by_row.put(rows, block_ids)
    return interleave, lcp


def _shard_round_robin(
    strings: Sequence[bytes], shard_symbols: int
) -> list[np.ndarray]:
    """Assign the indices of distinct strings to shards round-robin, in order of string length.

    This tends to separate similar strings, since long repeats slow down sorting but not merging.
    """
    first_index: dict[bytes, int] = {}
    for index, string in enumerate(strings):
        first_index.setdefault(string, index)
    sorted_indices = np.array(
        [first_index[string] for string in sorted(first_index, key=len)]
    )
    num_shards = min(
        ceil(sum(len(string) + 1 for string in first_index) / shard_symbols),
        len(first_index),
    )
    return [sorted_indices[shard::num_shards] for shard in range(num_shards)]


def mark_repeat_starts(
    strings: Sequence[bytes], length: int, shard_symbols: int = SHARD_SYMBOLS
) -> np.ndarray:
    """Mark the start of each ``length``-byte substring already seen in the same or an earlier string.

    Positions index the concatenated strings, each followed by a terminator. Rows of the merged BWT
    that share a prefix of ``length`` symbols form an interval. Its smallest position is the first
    occurrence, and the rest are repeats.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    offsets = sizes_to_offsets(sizes)
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[offsets[1:] - 1] = TERMINATOR
    bwts, suffix_positions = [], []
    for string_indices in _shard_round_robin(strings, shard_symbols):
        positions = concat_ranges(offsets[string_indices], sizes[string_indices])
        symbols = text[positions]
        suffix_array = build_suffix_array(symbols)
        bwts.append(symbols[suffix_array - 1])
        suffix_positions.append(positions[suffix_array].astype(np.int32))
    interleave, lcp = merge(bwts, length)
    interval_starts = np.flatnonzero(lcp < length)
    is_repeat = np.zeros(len(text), dtype=bool)
    is_repeat[concat_ranges(offsets[:-1], np.maximum(sizes - length, 0))] = True
    is_repeat[
        np.minimum.reduceat(
            np.concatenate(suffix_positions)[interleave], interval_starts
        )
    ] = False
    return is_repeat
