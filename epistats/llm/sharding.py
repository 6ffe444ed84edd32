"""Shard assignment using jump consistent hashing.

A key's shard depends only on the key and the number of shards, so no lookup table is needed. When
a shard is added, a proportional share of keys moves to it, and no other key moves (Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.llm.frames import hash_bucket, unique_column_name, with_salt

# The multiplier of the linear congruential generator that the published algorithm uses.
MULTIPLIER = np.uint64(2862933555777941757)

RANGES_PER_SHARD = 256


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to its shard in about ``log(n_shards)`` jumps."""
    shard = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        keys = keys * MULTIPLIER + np.uint64(1)
        next_shard = np.floor(
            (shard[active_idx] + 1.0) * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        )
        in_range = next_shard < n_shards
        active_idx = active_idx[in_range]
        keys = keys[in_range]
        shard[active_idx] = next_shard[in_range]
    return shard


def shard_id(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"Rows can't be dealt into {n_shards} shards")

    def hash_to_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return F.arrow_udf(hash_to_shard, "int")(F.xxhash64(key))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    stretches: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``shard`` by ``key``, and a consecutive zero-based ``slot`` within it.

    Rows with equal keys share a shard. Slots follow a fixed pseudorandom order of ``doc_id``. Rows
    with duplicate or null ids each get their own slot: adjacent if there are few, and spread out by
    salting if there are many. Existing ``shard`` and ``slot`` columns are replaced, and all others
    are preserved.

    No task numbers a whole shard, even with skewed keys or ids: each shard is split into
    ``stretches`` ranges, which are numbered independently and offset by the preceding row count.
    """
    range_col, offset_col, salt_col = (
        unique_column_name(docs, name) for name in ("stretch", "start", "salt")
    )
    partition_exprs = {
        "shard": F.coalesce(shard_id(key, n_shards), F.lit(0)),
        range_col: hash_bucket(stretches, "doc_id", salt_col, F.lit("slot")),
    }
    sharded_docs = (
        with_salt(docs, ["doc_id"], salt_col)
        .withColumns(partition_exprs)
        .drop(salt_col)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    offsets = (
        sharded_docs.groupBy("shard", range_col)
        .count()
        .select("shard", range_col, preceding_count.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(F.xxhash64("doc_id"))
    )
    numbered_docs = sharded_docs.join(offsets, ["shard", range_col]).withColumn(
        "slot", F.col(offset_col) + row_number - 1
    )
    return numbered_docs.drop(range_col, offset_col)


def plan_resharding(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling out to ``new_n_shards``, with their new ``shard``."""
    return docs.withColumn("shard", shard_id(key, new_n_shards)).filter(
        F.col("shard") >= n_shards
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows, with their slots, to a new Parquet table partitioned by shard."""
    sharded_docs = assign_shards(docs, n_shards, key).hint("rebalance", "shard")
    sharded_docs.write.parquet(path, partitionBy="shard")
