"""Vectorized 64-bit hashing of byte spans, words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epistats.llm.arrays import sizes_to_offsets, to_utf8_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Sentinel that replaces every separator byte; it can't occur in a lowercased word.
SEPARATOR_BYTE = ord("A")


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of any length, eight bytes at a time."""
    view = sliding_uint64_view(data)
    sizes = ends - starts

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = view[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(
            blocks * FIRST_MULTIPLIER + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    tail_hashes = hash_blocks(starts[span_idx] + offsets, sizes[span_idx] - offsets)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(extra_blocks)[:-1]
    )
    return hashes


def split_words(texts: pa.Array, separators: bytes) -> HashedWords:
    """Lowercase ASCII, split on ``separators`` (which must include space) and hash each word."""
    translation = bytes(
        SEPARATOR_BYTE if byte in separators else byte
        for byte in bytes(range(256)).lower()
    )
    encoded_texts = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b""]).translate(translation)
    in_word = np.frombuffer(data, np.uint8) != SEPARATOR_BYTE
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_bounds[::2].copy()
    ends = word_bounds[1::2]
    text_bounds = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
    return HashedWords(
        hash_spans(data, starts, ends), np.searchsorted(starts, text_bounds)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)
