"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A *window* is any ``min_length`` consecutive bytes of a document. A single BWT of the whole corpus
would shuffle every byte on each merge pass. Instead, windows are first partitioned into groups
small enough for one task to index, with identical windows always in the same group:

1. Each window selects a long substring, its *anchor*, based only on its own bytes (Groot Koerkamp
   and Pibiri, "The mod-minimizer", 2024). Adjacent windows usually share one and form a *run*.
2. An anchor that occurs once in the corpus has no repeated window. Every other anchor is assigned
   a *bucket* (the ``home`` column), derived from the position of its first occurrence. Adjacent
   runs in the same bucket are extracted as one *excerpt*.
3. Each task shards the excerpts of several buckets, builds a BWT per shard, merges the BWTs and
   finds repeats from the common prefixes: see :mod:`epistats.llm.bwt`.

A very frequent (*hot*) anchor would overflow its bucket. Excerpts of hot anchors are deduplicated,
keeping the first occurrence, and the distinct ones are partitioned again using longer anchors.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epistats.llm import bwt
from epistats.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    sliding_argmin,
    merge_spans,
    find_parent_indices,
    batch_by_size,
)
from epistats.llm.frames import (
    annotate,
    bind,
    checkpoint,
    hash_bucket,
    deduplicate_by_id,
)
from epistats.llm.hashing import GOLDEN_GAMMA, hash_spans, sliding_uint64_view
from epistats.operators.joins import lookup

MIN_LENGTH = 100
MAX_OCCURRENCES = 512

SEED_BYTES = 7
SCAN_BYTES = 2**16
RUNS_PER_BUCKET = 32
BUCKETS_PER_DOCUMENT = 1_000_003
GROUP_BYTES = 2**17
STRIDE_DIVISOR = 7

# A piece is a whole document or an excerpt, with ``content`` starting at byte ``offset``.
PIECE_KEYS = ("doc_id", "offset")
SEGMENT_COLUMNS = "doc_id long, offset int, start int, windows int, home long"
RUN_COLUMNS = f"{SEGMENT_COLUMNS}, anchor long, occurrences int"
SPAN_COLUMNS = "doc_id long, start long, end long"


def _find_anchor_runs(
    chunks: list[bytes], window_size: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return each run's chunk index, first window, window count, anchor hash and anchor count.

    An anchor starts within the first ``stride`` bytes of its window, at the position of the
    window's smallest seed hash modulo ``stride``.
    """
    data = b"".join(chunks)
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    seed_size = min(SEED_BYTES, window_size)
    n_windows = len(data) - window_size + 1
    seeds_per_window = (window_size - seed_size + 1) // stride * stride
    window_start = np.arange(n_windows)
    seed_hashes = sliding_uint64_view(data) * (
        GOLDEN_GAMMA << np.uint64(64 - 8 * seed_size)
    )
    min_seed_pos = sliding_argmin(seed_hashes, seeds_per_window)[:n_windows]
    anchor_start = window_start + (np.arange(seeds_per_window) % stride).take(
        min_seed_pos - window_start
    )
    is_boundary = np.append(mark_run_starts(anchor_start), True)
    ends = offsets[1:] - window_size + 1
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_idx = find_parent_indices(offsets, boundaries[:-1])
    in_chunk = boundaries[:-1] < ends[chunk_idx]
    chunk_idx = chunk_idx[in_chunk]
    first_window = boundaries[:-1][in_chunk]
    window_counts = np.diff(boundaries)[in_chunk]
    anchor = hash_spans(
        data,
        anchor_start[first_window],
        anchor_start[first_window] + window_size - stride + 1,
    )
    start = first_window - offsets[chunk_idx]
    # In periodic text the same anchor recurs every few bytes; merge these into one run per stride.
    run_starts = np.flatnonzero(
        mark_run_starts(anchor)
        | mark_run_starts(chunk_idx)
        | mark_run_starts(start // stride)
    )
    occurrences = np.diff(run_starts, append=len(anchor))
    return (
        chunk_idx[run_starts],
        start[run_starts],
        np.add.reduceat(window_counts, run_starts),
        anchor[run_starts],
        occurrences,
    )


def _extract_runs(pieces: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Return the runs of all pieces, each with a candidate bucket (``home``) for its anchor."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, offsets = (batch[name].to_numpy() for name in PIECE_KEYS)
            chunks = [
                (
                    row,
                    chunk_offset,
                    memoryview(content)[
                        chunk_offset : chunk_offset + SCAN_BYTES + window_size - 1
                    ],
                )
                for row, content in enumerate(
                    value.as_buffer() for value in batch["content"]
                )
                for chunk_offset in range(0, len(content) - window_size + 1, SCAN_BYTES)
            ]
            for batch_slice in batch_by_size(
                [len(chunk) for _, _, chunk in chunks], SCAN_BYTES
            ):
                rows, chunk_offsets, contents = zip(*chunks[batch_slice])
                chunk_idx, start, window_counts, anchor, occurrences = (
                    _find_anchor_runs(contents, window_size, stride)
                )
                row, start = np.take(rows, chunk_idx), start + np.take(
                    chunk_offsets, chunk_idx
                )
                run_idx = np.arange(len(chunk_idx))
                bucket_first_run = (
                    run_idx
                    - (run_idx - np.searchsorted(chunk_idx, chunk_idx))
                    % RUNS_PER_BUCKET
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row],
                        "offset": offsets[row],
                        "start": start.astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "home": doc_ids[row] * BUCKETS_PER_DOCUMENT
                        + offsets[row]
                        + start[bucket_first_run],
                        "anchor": anchor.view(np.int64),
                        "occurrences": occurrences.astype(np.int32),
                    }
                )

    return pieces.mapInArrow(find_runs, RUN_COLUMNS)


def _merge_adjacent_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs into segments where they are contiguous and share a bucket."""
    for batch in batches:
        doc_id, offset, start, window_counts, bucket = (
            c.fill_null(0).to_numpy() for c in batch.columns
        )
        is_hot = batch["home"].is_null().to_numpy(zero_copy_only=False)
        is_start = (
            mark_run_starts(doc_id)
            | mark_run_starts(offset)
            | mark_run_starts(bucket)
            | is_hot
            | np.roll(is_hot, 1)
        )
        is_start |= (start != np.roll(start + window_counts, 1)) | mark_run_starts(
            start // SCAN_BYTES
        )
        segment_starts = np.flatnonzero(is_start)
        merged_counts = pa.array(
            np.add.reduceat(window_counts, segment_starts), pa.int32()
        )
        yield batch.take(segment_starts).set_column(
            batch.schema.names.index("windows"), "windows", merged_counts
        )


def _extract_candidate_excerpts(
    pieces: DataFrame, window_size: int, stride: int, max_occurrences: int
) -> DataFrame:
    """Extract windows with a recurring anchor as new pieces. Hot anchors get a null ``home``."""
    runs = _extract_runs(pieces, window_size, stride)
    occurrences = F.col("occurrences")
    anchors = runs.groupBy("anchor").agg(
        F.sum(occurrences).alias("occurrences"), F.min("home").alias("home")
    )
    bucket = F.when(occurrences <= max_occurrences, F.col("home")).alias("home")
    anchor_buckets = anchors.filter(occurrences > 1).select("anchor", bucket)
    candidate_segments = checkpoint(
        lookup(runs.drop("home"), anchor_buckets, ["anchor"], "inner")
        .select(*PIECE_KEYS, "start", "windows", "home")
        .repartition(*PIECE_KEYS)
        .sortWithinPartitions(*PIECE_KEYS, "start")
        .mapInArrow(_merge_adjacent_runs, SEGMENT_COLUMNS)
        .groupBy(*PIECE_KEYS)
        .agg(F.collect_list(F.struct("start", "windows", "home")).alias("stretches"))
    )

    def build_excerpt(content: Column, segment: Column) -> Column:
        return F.struct(
            (F.col("offset") + segment.start).alias("offset"),
            content.substr(
                segment.start + 1, segment.windows + (window_size - 1)
            ).alias("content"),
            segment.home.alias("home"),
        )

    excerpts = bind(
        F.col("content"),
        lambda text: F.transform("stretches", lambda s: build_excerpt(text, s)),
    )
    return pieces.join(candidate_segments, list(PIECE_KEYS)).select(
        "doc_id", F.inline(excerpts)
    )


def _find_repeats_by_group(
    excerpts: DataFrame, n_groups: int, window_size: int
) -> DataFrame:
    """Find the spans of repeated windows among excerpts, one group of buckets at a time."""

    def find_repeats(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in PIECE_KEYS])
        contents = group["content"].to_pylist()
        edges = np.flatnonzero(
            np.diff(bwt.mark_repeat_starts(contents, window_size), prepend=False)
        )
        offsets = sizes_to_offsets([len(content) + 1 for content in contents])
        row = find_parent_indices(offsets, edges[::2])
        shift = group["offset"].to_numpy()[row] - offsets[row]
        start = edges[::2] + shift
        end = edges[1::2] + shift + window_size - 1
        return pa.table(
            {"doc_id": group["doc_id"].take(row), "start": start, "end": end}
        )

    grouped = excerpts.withColumn("group", hash_bucket(n_groups, "home")).groupBy(
        "group"
    )
    return grouped.applyInArrow(find_repeats, SPAN_COLUMNS).withColumn(
        "withdrawn", F.lit(False)
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first excerpt for each distinct content, and spans covering the duplicates.

    Every excerpt emits its span, and each first occurrence also emits a retraction (``withdrawn``).
    The two cancel out per document, which avoids joining the many duplicates to the few originals.
    """
    first_occurrence = F.min(F.struct(*PIECE_KEYS)).alias("first")
    distinct_excerpts = checkpoint(
        excerpts.groupBy("content").agg(first_occurrence).select("first.*", "content")
    )
    span_exprs = ("doc_id", "offset AS start", "offset + length(content) AS end")
    spans = excerpts.selectExpr(*span_exprs, "false AS withdrawn")
    return distinct_excerpts, spans.union(
        distinct_excerpts.selectExpr(*span_exprs, "true AS withdrawn")
    )


def _find_repeated_spans(
    docs: DataFrame, window_size: int, max_occurrences: int
) -> DataFrame:
    """Return byte spans that cover exactly the repeated windows once retractions are applied."""
    pieces = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(0).alias("offset"),
        F.col("text").cast("binary").alias("content"),
    ).dropna()
    empty_df = docs.sparkSession.range(0)
    span_dfs = [
        empty_df.selectExpr(
            "id AS doc_id", "id AS start", "id AS end", "false AS withdrawn"
        )
    ]
    stride = max((window_size - SEED_BYTES + 1) // 2, 1)
    while True:
        observation = Observation()
        has_bucket = F.col("home").isNotNull()
        excerpts = checkpoint(
            _extract_candidate_excerpts(
                pieces, window_size, stride, max_occurrences
            ).observe(
                observation,
                F.sum(F.when(has_bucket, F.length("content"))).alias("housed_bytes"),
                F.count_if(~has_bucket).alias("homeless"),
            )
        )
        if n_groups := ceil((observation.get["housed_bytes"] or 0) / GROUP_BYTES):
            span_dfs.append(
                checkpoint(
                    _find_repeats_by_group(
                        excerpts.filter(has_bucket), n_groups, window_size
                    )
                )
            )
        if observation.get["homeless"]:
            pieces, duplicate_spans = _deduplicate_excerpts(
                excerpts.filter(~has_bucket)
            )
            span_dfs.append(duplicate_spans)
        # At stride 1 an anchor is its whole window, so no repeats remain after deduplication.
        if not observation.get["homeless"] or stride == 1:
            return reduce(DataFrame.unionByName, span_dfs)
        stride = max(stride // STRIDE_DIVISOR, 1)


def _resolve_spans(spans: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Merge a document's spans, with each retraction cancelling one identical span."""
    start, end, is_retraction = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    # Swapping a retraction's endpoints cancels the matching span, leaving only two empty spans.
    starts, ends = merge_spans(
        np.where(is_retraction, end, start), np.where(is_retraction, start, end)
    )
    return starts[starts < ends], ends[starts < ends]


def _remove_spans(contents: pa.Array, spans: pa.Array) -> dict[str, list]:
    removed_spans = [[] for _ in contents]
    kept_bytes = [None] * len(contents)
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends = (
            positions.tolist() for positions in _resolve_spans(spans[row].values)
        )
        content = contents[row].as_py()
        removed_spans[row] = list(zip(starts, ends))
        kept_bytes[row] = b"".join(
            content[a:b] for a, b in zip([0, *ends], [*starts, None])
        )
    return {"removed": removed_spans, "kept": kept_bytes}


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Remove every byte in a window of ``min_length`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller integer ``doc_id``, or at a lower offset in the same
    document, where the two occurrences may overlap. Repeats are detected on the original input and
    never cross document boundaries. Adds ``removed``, the maximal removed byte spans of the UTF-8
    text, and ``kept``, the remaining bytes; a span boundary may split a multi-byte character.
    Existing columns with these names are replaced, and all others are preserved.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with
    a null id can't be ordered, so they are left intact and cause no removals elsewhere.

    ``max_occurrences`` is how often an anchor may occur before its windows are partitioned further.
    It bounds task memory and has no effect on the result.
    """
    docs = deduplicate_by_id(docs.drop("removed", "kept"))
    spans = _find_repeated_spans(docs, min_length, max_occurrences)
    span = F.struct("start", "end", "withdrawn")
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list(span).alias("removed"))
    content = F.coalesce("text", F.lit("")).cast("binary")
    removed_spans = F.col("removed")
    cleaned_docs = annotate(
        docs.join(checkpoint(spans_by_doc), "doc_id", "left"),
        _remove_spans,
        "removed array<struct<start long, end long>>, kept binary",
        F.when(removed_spans.isNotNull(), content),
        removed_spans,
    )
    return cleaned_docs.withColumn("kept", F.coalesce("kept", content))
