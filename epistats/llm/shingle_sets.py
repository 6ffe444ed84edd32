"""Documents as sets of word shingles, sorted by ascending document frequency.

Every shingle of every document is counted. To limit shuffle volume, documents are partitioned into
blocks and pre-aggregated: a block emits each distinct shingle once, as a four-byte hash *tag*, to
the bucket selected by the other half of the hash. Buckets return counts only for shingles found in
multiple documents. The number of blocks and buckets scales with the corpus to keep them bounded.

A hash collision may map two shingles to one counter. That only inflates both frequencies, equally
for every document, so the sort order remains valid for downstream use.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.llm.arrays import (
    ROW_BYTES,
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
    batch_texts,
    flat,
)
from epistats.llm.frames import hash_bucket, total
from epistats.llm.hashing import hash_ngrams, split_words

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 2**23

# A token is a shingle's hash prefixed with this many bits that encode its log frequency.
RARITY_BITS = 9

HALF = np.uint64(32)
LOW_HALF = np.uint64(2**32 - 1)
COUNT_COLUMNS = "block int, bucket int, tags array<int>, counts array<int>"
SET_COLUMNS = "doc_id long, n_shingles long, tokens array<long>, twins binary"


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array and its offsets."""
    shingle_sets = []
    for batch_slice in batch_texts(texts):
        words = split_words(texts[batch_slice], WHITE_SPACE)
        ngram_hashes = hash_ngrams(words.hashes, shingle_words)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start < shingle_words:
                shingle_sets.append(
                    hash_ngrams(words.hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
                shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build each shingle's counter key: its bucket in the high 32 bits and its tag in the low 32."""
    return (shingles >> HALF) * np.uint64(n_buckets) & ~LOW_HALF | shingles & LOW_HALF


def _count_block(docs: pa.Table, shingle_words: int, n_buckets: int) -> pa.Table:
    shingles, _ = _hash_shingles(docs["text"].combine_chunks(), shingle_words)
    keys = np.sort(_counter_keys(shingles, n_buckets))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
        np.int32
    )
    bucket = (keys >> HALF).astype(np.int32)
    bucket_starts = np.flatnonzero(mark_run_starts(bucket))
    offsets = np.append(bucket_starts, len(bucket))
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(bucket_starts)),
            "bucket": bucket[bucket_starts],
            "tags": to_list_array(offsets, keys.astype(np.int32)),
            "counts": to_list_array(offsets, counts),
        }
    )


def _sum_bucket(sent: pa.Table) -> pa.Table:
    """Sum the partial counts and return, per block, the global counts of its non-unique tags."""
    tags = flat(sent["tags"])
    counts = flat(sent["counts"])
    keys = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    order = keys & (2**32 - 1)
    run_starts = np.flatnonzero(mark_run_starts(keys >> 32))
    sums = np.minimum(
        np.add.reduceat(counts[order], run_starts, dtype=np.int64), 2**31 - 1
    )
    totals = np.empty(len(tags), np.int32)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(tags)))
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        shared_idx, sizes_to_offsets(pc.list_value_length(sent["tags"]).to_numpy())
    )
    columns = {
        "tags": to_list_array(offsets, tags[shared_idx]),
        "counts": to_list_array(offsets, totals[shared_idx]),
    }
    global_counts = pa.table(
        {"block": sent["block"], "bucket": sent["bucket"], **columns}
    )
    return global_counts.filter(np.diff(offsets) > 0)


def _order_block(
    docs: pa.Table,
    global_counts: pa.Table,
    shingle_words: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, offsets = _hash_shingles(docs["text"].combine_chunks(), shingle_words)
    bucket = (
        global_counts["bucket"]
        .take(pc.list_parent_indices(global_counts["tags"]))
        .to_numpy()
    )
    shared_keys = bucket.astype(np.uint64) << HALF | flat(global_counts["tags"]).view(
        np.uint32
    )
    key_idx = pc.index_in(_counter_keys(shingles, n_buckets), pa.array(shared_keys))
    shared_idx = np.flatnonzero(key_idx.is_valid())
    log_freq = (
        8 * np.log2(flat(global_counts["counts"])[key_idx.drop_null().to_numpy()])
    ).astype(np.uint64)
    tokens = log_freq << np.uint64(64 - RARITY_BITS) | shingles[
        shared_idx
    ] >> np.uint64(RARITY_BITS)
    sizes = np.diff(offsets)
    token_offsets = np.searchsorted(shared_idx, offsets).tolist()
    token_sets = [None] * len(docs)
    fingerprints = [None] * len(docs)
    for row, (doc_id, count) in enumerate(
        zip(docs["doc_id"].to_pylist(), sizes.tolist())
    ):
        doc_tokens = tokens[token_offsets[row] : token_offsets[row + 1]].view(np.int64)
        if (
            len(doc_tokens)
            and doc_id is not None
            and len(doc_tokens) >= threshold * count
        ):
            token_sets[row] = np.sort(doc_tokens)
            meets_threshold = len(doc_tokens) >= threshold * (
                2 * count - len(doc_tokens)
            )
            group_key = (
                f"{count}:".encode() + token_sets[row].tobytes()
                if meets_threshold
                else str(doc_id)
            )
            fingerprints[row] = xxhash.xxh3_128_digest(group_key)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "tokens": pa.array(token_sets, pa.list_(pa.int64())),
            "twins": pa.array(fingerprints, pa.binary()),
        }
    )


def build_rarity_ordered_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and its shared shingles as sorted ``tokens``.

    Shingles unique to a document would sort first, but can never match. If they alone rule out a
    Jaccard similarity of ``threshold`` with any document, ``tokens`` and ``twins`` are null.
    Documents with the same ``twins`` fingerprint meet the threshold with each other, and are
    equally similar to any other document.
    """
    total_bytes = total(
        docs, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    )
    spark = docs.sparkSession
    n_blocks = max(
        ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    n_partitions = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = (
        docs.select(
            F.col("doc_id").cast("long"),
            "text",
            hash_bucket(n_blocks, "doc_id").alias("block"),
        )
        .repartitionById(n_partitions, "block")
        .groupBy("block")
    )
    global_counts = (
        blocks.applyInArrow(
            lambda block: _count_block(block, shingle_words, n_blocks), COUNT_COLUMNS
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket, COUNT_COLUMNS)
        .repartitionById(n_partitions, "block")
        .groupBy("block")
    )
    return blocks.cogroup(global_counts).applyInArrow(
        lambda block, counts: _order_block(
            block, counts, shingle_words, n_blocks, threshold
        ),
        SET_COLUMNS,
    )
