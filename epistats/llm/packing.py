"""Packing of examples into training sequences under three capacity constraints.

A sequence has limits on tokens, segments and loss tokens. Examples are split into pieces, each with
a demand vector over these three dimensions. The current sequence greedily takes the piece that fits
and has the largest weighted dot product with its remaining capacity, which favours pieces that use
the spare dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epistats.llm.arrays import batch_texts
from epistats.llm.frames import (
    checkpoint,
    hash_bucket,
    unique_column_name,
    sanitize_text,
    with_salt,
)
from epistats.llm.tokens import ID_BYTES, Encoder

END_ID = 2
PIECES_PER_POOL = 2048

PIECE_STAT_COLUMNS = ("doc_tokens", "start", "length", "loss_tokens")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"{self} leaves no room for anything")


def _compute_splits(
    num_tokens: int, prompt_length: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and loss token count of the longest pieces that fit a sequence."""
    start = 0
    while start < num_tokens:
        loss_start = max(start, prompt_length)
        end = min(num_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode examples with a tokenizer's JSON definition, splitting only those over the limits.

    An example consists of the token ids of the optional ``prompt_col``, which are excluded from the
    loss, followed by those of ``text`` and then ``end_id``. Returns one row per piece: ``doc_id``,
    ``doc_tokens``, ``start``, ``length``, ``loss_tokens`` (the number of trailing tokens included
    in the loss) and ``ids`` (four little-endian bytes per token).

    Null texts and prompts are treated as empty. Every row is an example, even if its id is null or
    duplicated. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for batch_slice in batch_texts(batch["text"], 2**22):
                examples = batch[batch_slice]
                piece_stats = []
                pieces = []
                encoded = zip(
                    encoder.encode(examples["prompt"]), encoder.encode(examples["text"])
                )
                for row, (prompt_ids, text_ids) in enumerate(encoded):
                    ids = prompt_ids + text_ids + end_id_bytes
                    num_tokens = len(ids) // ID_BYTES
                    for start, length, loss_tokens in _compute_splits(
                        num_tokens, len(prompt_ids) // ID_BYTES, limits
                    ):
                        piece_stats.append(
                            (row, num_tokens, start, length, loss_tokens)
                        )
                        pieces.append(
                            ids[start * ID_BYTES : (start + length) * ID_BYTES]
                        )
                rows, *stat_columns = np.array(piece_stats, np.int64).T
                columns = [
                    examples["doc_id"].take(rows),
                    *stat_columns,
                    pa.array(pieces, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", *PIECE_STAT_COLUMNS, "ids"])

    prompt = (sanitize_text(prompt_col) if prompt_col else F.lit("")).alias("prompt")
    examples = docs.select("doc_id", prompt, sanitize_text().alias("text"))
    stats_schema = ", ".join(f"{name} long" for name in PIECE_STAT_COLUMNS)
    return examples.mapInArrow(
        encode, f"doc_id {examples.dtypes[0][1]}, {stats_schema}, ids binary"
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, one per column of ``demands``, and return their bins and offsets in dimension 0.

    Each dimension is weighted by its mean normalized demand. Ties go to the earlier item.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            f"A piece needs more than the limits {capacity.tolist()} allow"
        )
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins, offsets = np.full((2, demands.shape[1]), -1)
    current_bin = -1
    remaining = capacity
    candidates = np.zeros(0, np.intp)
    for _ in range(len(bins)):
        if not len(candidates):
            current_bin = current_bin + 1
            remaining = capacity
            candidates = np.flatnonzero(bins < 0)
        item = candidates[
            np.argmax(remaining @ weighted_demands.take(candidates, axis=1))
        ]
        bins[item], offsets[item] = current_bin, capacity[0] - remaining[0]
        remaining = remaining - demands[:, item]
        still_fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(
            axis=0
        )
        candidates = candidates[still_fits & (candidates != item)]
    return bins, offsets


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. A sequence's pieces are contiguous from 0.

    Pieces are hash-partitioned by ``doc_id`` and ``start`` into pools of about ``pool_size``, which
    are packed independently, so the result doesn't depend on input partitioning. The exception is
    skewed keys: if many pieces have the same id or a null id, they are salted by input position to
    avoid oversized pools.

    A null ``length`` or ``loss_tokens`` is treated as 0. Existing columns with the two output names
    are overwritten, and all others are preserved.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    num_pools = max(ceil(pieces.count() / pool_size), 1)
    pool_col = unique_column_name(pieces, "pool")
    capacity = np.array(astuple(limits))

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        tokens, loss_tokens = (
            table[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        bins, offsets = pack_bins(
            np.stack([tokens, np.ones_like(tokens), loss_tokens]), capacity
        )
        with_sequence_id = table.append_column(
            "sequence_id", [bins * num_pools + table[pool_col].to_numpy()]
        )
        return with_sequence_id.append_column("offset", [offsets]).drop_columns(
            pool_col
        )

    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    key_cols = ["doc_id", "start"]
    salt_col = unique_column_name(pieces, "salt")
    pooled = (
        with_salt(pieces, key_cols, salt_col)
        .withColumn(pool_col, hash_bucket(num_pools, *key_cols, salt_col))
        .drop(salt_col)
    )
    return pooled.groupBy(pool_col).applyInArrow(pack_pool, schema)


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into one row per sequence, with padded ``ids`` and ``segments``."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    parts = F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, limits.tokens * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    output_cols = {"ids": padded, "segments": F.col("parts.segment")}
    return (
        packed.groupBy("sequence_id").agg(parts).withColumns(output_cols).drop("parts")
    )


def build_layout(
    docs: DataFrame, tokenizer: str, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split and pack documents, shuffling an ``ids_crc32`` checksum instead of the token ids."""
    pieces = tokenize_and_split(docs, tokenizer, limits).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    piece_cols = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    packed = pack(pieces.drop("ids"), limits)
    return packed.select(*piece_cols, "sequence_id", "offset", "loss_tokens")
