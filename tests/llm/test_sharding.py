"""Test jump consistent hashing and slot assignment within shards."""

import numpy as np
import pytest

from epistats.llm import sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    records,
    table,
)

KEYS = np.random.default_rng(1).integers(2**64, size=40_000, dtype=np.uint64)


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def slots_are_contiguous(rows: list[dict]) -> bool:
    slots_by_shard = {}
    for row in rows:
        slots_by_shard.setdefault(row["shard"], []).append(row["slot"])
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [jump_hash(key, shards) for key in KEYS[:500].tolist()]
    assert sharding.jump_hash(KEYS[:500], shards).tolist() == expected


def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard():
    before = sharding.jump_hash(KEYS, 40)
    after = sharding.jump_hash(KEYS, 41)
    assert set(after[before != after]) == {40}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 41, rel=0.15)


def test_shard_assignment_depends_only_on_ids(spark):
    docs = corpus(spark, [*EDGE_CASE_TEXTS, *["same"] * 600])
    actual = records(sharding.assign_shards(docs, 7, stretches=5))
    assert slots_are_contiguous(actual) and preserves_input_columns(actual)
    assert {row["shard"] for row in actual} == set(range(7))
    assert (
        records(sharding.assign_shards(docs.repartition(5), 7, stretches=5)) == actual
    )


def test_preserves_rows_with_skewed_null_and_duplicate_keys(spark):
    rows = [(doc_id, "hot" if doc_id % 3 else None) for doc_id in range(90)]
    actual = records(
        sharding.assign_shards(table(spark, rows * 2 + [(None, "")] * 3), 4, "text")
    )
    assert len(actual) == 183 and slots_are_contiguous(actual)
    assert len({(row["text"], row["shard"]) for row in actual}) == 3
    assert records(sharding.assign_shards(corpus(spark, []), 4)) == []
    with pytest.raises(ValueError):
        sharding.shard_id("doc_id", 0)


@pytest.mark.parametrize("doc_id", [-1, None])
def test_rows_with_skewed_id_are_distributed_across_slot_ranges(spark, doc_id):
    docs = table(spark, [*enumerate("x" * 600), *[(doc_id, "x")] * 300])
    actual = records(sharding.assign_shards(docs, 1, stretches=30))
    assert len(actual) == 900 and slots_are_contiguous(actual)
    assert {row["slot"] // 100 for row in actual if row["doc_id"] == doc_id} == set(
        range(9)
    )


def test_resharding_moves_rows_only_to_new_shards(spark, tmp_path):
    docs = table(spark, enumerate("x" * 200))
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, 3)
    written_df = spark.read.parquet(path)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in records(written_df)}
    shard_by_doc |= {
        row["doc_id"]: row["shard"]
        for row in records(sharding.plan_resharding(written_df, 3, 5))
    }
    assert [*shard_by_doc.values()] == [
        row["shard"] for row in records(sharding.assign_shards(docs, 5))
    ]
