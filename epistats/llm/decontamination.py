"""Detect benchmark contamination in training text using winnowing.

In each sliding window of word k-grams, only the smallest hash is kept as a fingerprint. Two texts
that share a long enough passage are therefore guaranteed to share a fingerprint within it
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Document fingerprints are joined with benchmark
fingerprints, and each hit is extended word by word in both directions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
    batch_texts,
    sliding_argmin,
    merge_spans,
    find_parent_indices,
    batch_by_size,
    concat_ranges,
)
from epistats.llm.frames import annotate, checkpoint, total, unique_column_name
from epistats.llm.hashing import HashedWords, hash_ngrams, split_words
from epistats.operators.joins import lookup

WINDOW = 13
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 2**24

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

HIT_BATCH_SIZE = 2**15

COVERAGE_COLUMNS = (
    "n_words long, n_hit long, hit_spans array<struct<start long, end long>>"
)

# Batches of 64-bit integer columns. The first column is the index of each row's source text.
Entries = Iterator[tuple[np.ndarray, ...]]


class BenchmarkIndex(NamedTuple):
    """Item words and IDs, plus sorted fingerprints and their positions per guarantee threshold."""

    words: HashedWords
    ids: pa.Array
    fingerprints: dict[int, tuple[np.ndarray, np.ndarray]]


def winnow(words: HashedWords, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints and their positions, at least one in any span of ``threshold`` words."""
    ngram_size = (threshold + 1) // 2
    hashes = hash_ngrams(words.hashes, ngram_size)
    min_positions = sliding_argmin(hashes, threshold - ngram_size + 1)
    selected = min_positions.compress(
        words.remaining()[: len(min_positions)] >= threshold
    )
    positions = selected.compress(mark_run_starts(selected))
    return hashes[positions], positions


def _guarantee_thresholds(items: HashedWords, window: int) -> np.ndarray:
    """Return each item's winnowing threshold. Short items are bucketed by powers of two."""
    sizes = np.diff(items.bounds)
    return np.where(
        sizes >= window, window, (1 << np.frexp(sizes)[1].astype(np.int64)) // 2
    )


def _winnow_items(
    items: HashedWords, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(threshold, fingerprints, positions)`` for the items at each guarantee threshold."""
    thresholds = _guarantee_thresholds(items, window)
    for threshold in np.unique(thresholds[thresholds > 0]).tolist():
        hashes, positions = winnow(items, threshold)
        mask = thresholds[find_parent_indices(items.bounds, positions)] == threshold
        yield threshold, hashes[mask], positions[mask]


def _build_index(items: pa.Table, window: int) -> BenchmarkIndex:
    items = items.group_by(["item_id", "text"]).aggregate([]).sort_by("item_id")
    words = split_words(items["text"].combine_chunks(), SEPARATORS)
    fingerprints = {}
    for threshold, hashes, positions in _winnow_items(words, window):
        order = np.argsort(hashes)
        fingerprints[threshold] = hashes[order], positions[order]
    return BenchmarkIndex(words, items["item_id"].combine_chunks(), fingerprints)


def _match_fingerprints(
    words: HashedWords, benchmark: BenchmarkIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of paired document and item positions whose fingerprints match."""
    for threshold, (item_hashes, item_positions) in benchmark.fingerprints.items():
        hashes, positions = winnow(words, threshold)
        starts = np.searchsorted(item_hashes, hashes)
        hit_indices = np.flatnonzero(item_hashes.take(starts, mode="clip") == hashes)
        starts = starts[hit_indices]
        positions = positions[hit_indices]
        counts = (
            np.searchsorted(item_hashes, hashes[hit_indices], side="right") - starts
        )
        for batch in batch_by_size(counts, HIT_BATCH_SIZE):
            matches = concat_ranges(starts[batch], counts[batch])
            yield np.repeat(positions[batch], counts[batch]), item_positions[matches]


def _get_context_words(
    words: HashedWords, positions: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each position's text index, context word hashes, and a mask of those in that text."""
    text_idx = find_parent_indices(words.bounds, positions)
    context = positions[:, None] + np.arange(-window, window)
    in_bounds = (context >= words.bounds[text_idx, None]) & (
        context < words.bounds[text_idx + 1, None]
    )
    return text_idx, words.hashes.take(context, mode="clip"), in_bounds


def _compute_coverage(
    words: HashedWords, starts: np.ndarray, ends: np.ndarray
) -> dict[str, object]:
    """Compute per-text coverage from merged word spans, each offset by its text's index."""
    offsets = words.bounds + np.arange(len(words.bounds))
    span_bounds = np.searchsorted(starts, offsets)
    text_offsets = offsets[find_parent_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.diff(sizes_to_offsets(ends - starts)[span_bounds]),
        "hit_spans": to_list_array(span_bounds, spans),
    }


def _find_overlaps(
    texts: pa.Array, benchmark: BenchmarkIndex, window: int
) -> dict[str, object]:
    """Extend each hit and keep matches that cover a full window or an entire shorter item."""
    words = split_words(texts, SEPARATORS)
    item_sizes = np.diff(benchmark.words.bounds)
    starts = ends = pairs = np.zeros(0, np.int64)
    for doc_positions, item_positions in _match_fingerprints(words, benchmark):
        doc_idx, doc_words, in_doc = _get_context_words(words, doc_positions, window)
        item_idx, item_words, in_item = _get_context_words(
            benchmark.words, item_positions, window
        )
        equal = (doc_words == item_words) & in_doc & in_item
        left_len = equal[:, window - 1 :: -1].cumprod(axis=1).sum(axis=1)
        right_len = equal[:, window:].cumprod(axis=1).sum(axis=1)
        is_full_match = left_len + right_len >= np.minimum(item_sizes[item_idx], window)
        # Offset by the document index so that spans from adjacent documents are never merged.
        starts, ends = merge_spans(
            np.append(starts, (doc_positions + doc_idx - left_len)[is_full_match]),
            np.append(ends, (doc_positions + doc_idx + right_len)[is_full_match]),
        )
        pairs = np.union1d(pairs, (doc_idx << 32 | item_idx)[is_full_match])
    id_bounds = np.searchsorted(pairs >> 32, np.arange(len(words.bounds)))
    item_ids = to_list_array(id_bounds, benchmark.ids.take(pairs & (2**32 - 1)))
    return _compute_coverage(words, starts, ends) | {"item_ids": item_ids}


def _extract_entries(
    df: DataFrame, extract_fn: Callable[..., Entries], *names: str
) -> DataFrame:
    """Apply ``extract_fn`` to the hashed words and any extra columns, keyed by the first column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_texts(batch["text"]):
                keys, texts, *extra_cols = batch[chunk].columns
                for text_idx, *values in extract_fn(
                    split_words(texts, SEPARATORS), *extra_cols
                ):
                    signed = (column.view(np.int64) for column in values)
                    yield pa.record_batch(
                        [keys.take(text_idx), *signed], ["key", *names]
                    )

    columns_ddl = ", ".join(f"{name} long" for name in names)
    return df.mapInArrow(process_batches, f"key {df.dtypes[0][1]}, {columns_ddl}")


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return [row_indices, *(field.to_numpy() for field in lists.flatten().flatten())]


def _hash_windows(
    words: HashedWords, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and hash of each window that fits within a single text."""
    starts = np.intersect1d(starts, np.flatnonzero(words.remaining() >= length))
    text_idx = find_parent_indices(words.bounds, starts)
    local_starts = starts - words.bounds[text_idx]
    return (
        text_idx,
        local_starts,
        local_starts + length,
        hash_ngrams(words.hashes, length)[starts],
    )


def _hash_item_windows(items: HashedWords, window: int) -> Entries:
    sizes = np.diff(items.bounds)
    lengths = np.repeat(np.minimum(sizes, window), sizes)
    for length in np.unique(lengths).tolist():
        yield _hash_windows(items, np.flatnonzero(lengths == length), length)


def _hash_hit_windows(words: HashedWords, hits: pa.Array) -> Entries:
    text_idx, positions, lengths = _flatten_struct_lists(hits)
    for length in np.unique(lengths).tolist():
        hit_positions = (words.bounds[text_idx] + positions)[lengths == length]
        yield _hash_windows(words, hit_positions[:, None] - np.arange(length), length)


def _find_hits_by_join(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Collect, per ``key``, the position and required window length of each fingerprint hit.

    Items that share a fingerprint are deduplicated to one hit per window length.
    """

    def fingerprint_items(words: HashedWords) -> Entries:
        for threshold, hashes, positions in _winnow_items(words, window):
            item_idx = find_parent_indices(words.bounds, positions)
            length = np.minimum(np.diff(words.bounds)[item_idx], window)
            yield item_idx, hashes, np.full_like(item_idx, threshold), length

    def fingerprint_texts(words: HashedWords) -> Entries:
        for threshold in thresholds:
            hashes, positions = winnow(words, threshold)
            text_idx = find_parent_indices(words.bounds, positions)
            yield text_idx, hashes, positions - words.bounds[text_idx]

    item_fingerprints = _extract_entries(
        items, fingerprint_items, "fingerprint", "guarantee", "length"
    ).drop("key")
    item_fingerprints = checkpoint(item_fingerprints.distinct())
    thresholds = item_fingerprints.agg(F.collect_set("guarantee")).first()[0]
    text_fingerprints = _extract_entries(
        texts, fingerprint_texts, "fingerprint", "position"
    )
    hits = lookup(
        text_fingerprints, item_fingerprints.hint("merge"), ["fingerprint"], "inner"
    ).groupBy("key")
    return checkpoint(
        hits.agg(F.collect_set(F.struct("position", "length")).alias("hits"))
    )


def _find_overlaps_by_join(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Expand hits to their surrounding windows and join those with the item windows.

    A text joins to an item only if they share a full window, so common phrases cause no fan-out.
    """

    def compute_batch_coverage(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
        words, (text_idx, starts, ends) = split_words(
            texts, SEPARATORS
        ), _flatten_struct_lists(spans)
        offsets = words.bounds[text_idx] + text_idx
        return _compute_coverage(words, *merge_spans(starts + offsets, ends + offsets))

    # A 64-bit hash collision only adds candidate hits to verify; final results need SHA-256 keys.
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    digest = F.unhex(F.sha2("text", 256))
    fields = ("start", "end", "window")
    candidates = lookup(
        texts, _find_hits_by_join(texts, items, window), ["key"], "inner"
    )
    doc_windows = _extract_entries(
        candidates.withColumn("key", digest), _hash_hit_windows, *fields
    )
    item_windows = _extract_entries(
        items, partial(_hash_item_windows, window=window), *fields
    )
    item_windows = checkpoint(
        item_windows.selectExpr("window", "key AS item_id").distinct()
    )
    window_hashes = item_windows.select("window").distinct()
    matched = checkpoint(
        lookup(doc_windows, window_hashes, ["window"], "left_semi").distinct()
    )
    spans = F.collect_set(F.struct("start", "end"))
    ids = F.collect_set(F.struct("item_id"))
    join_key = unique_column_name(docs, "digest")
    matches_col = unique_column_name(docs, "found")
    matches_per_text = (
        lookup(matched, item_windows, ["window"], "inner")
        .groupBy(F.col("key").alias(join_key))
        .agg(
            F.struct(
                spans.alias("spans"), F.array_sort(ids.item_id).alias("ids")
            ).alias(matches_col)
        )
    )
    joined = lookup(
        docs.withColumn(join_key, digest), checkpoint(matches_per_text), [join_key]
    )
    annotated = annotate(
        joined,
        compute_batch_coverage,
        COVERAGE_COLUMNS,
        F.col("text"),
        F.col(matches_col).spans,
    )
    return annotated.withColumn(
        "item_ids", F.coalesce(F.col(matches_col).ids, F.array())
    ).drop(join_key, matches_col)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    words_per_hit: int = WORDS_PER_HIT,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find all matches of ``window`` consecutive benchmark words, or of an entire shorter item.

    ``benchmark`` has the columns ``item_id`` and ``text``. ASCII letters are lowercased, and
    non-alphanumeric ASCII characters act only as word separators. Adds ``n_words``; ``n_hit``, the
    number of matched words; ``hit_spans``, their spans by word index; the sorted matching
    ``item_ids``; and ``contaminated``, true if at least one word in ``words_per_hit`` is matched.

    Null text has no words, and an item without words never matches. Item IDs are deduplicated,
    including null IDs. Duplicate documents get the same result. Existing columns with any of the
    five output names are overwritten; all others are preserved.

    A benchmark of up to ``max_shipped_bytes`` is indexed once and broadcast to avoid a shuffle.
    A larger one uses a shuffle join on fingerprints, with the same result.
    """
    items = benchmark.select("item_id", "text")
    if (
        total(items, F.octet_length(F.concat_ws(" ", *items.columns)) + 1)
        <= max_shipped_bytes
    ):
        search = partial(
            _find_overlaps,
            benchmark=_build_index(items.toArrow(), window),
            window=window,
        )
        output_ddl = (
            f"{COVERAGE_COLUMNS}, item_ids array<{dict(items.dtypes)['item_id']}>"
        )
        annotated = annotate(docs, search, output_ddl, F.col("text"))
    else:
        annotated = _find_overlaps_by_join(docs, items, window)
    contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * words_per_hit >= F.col("n_words")
    )
    with_distinct_ids = annotated.withColumn("item_ids", F.array_distinct("item_ids"))
    return with_distinct_ids.withColumn("contaminated", contaminated)
