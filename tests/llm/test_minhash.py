"""Test that MinHash fingerprints estimate the Jaccard similarity of synthetic texts."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistats.llm.minhash import MinHash, with_fingerprint
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
)
from tests.support import explain_plan, collect_tuples


def test_bins_hold_minimum_hash_and_empty_bins_are_densified(spark):
    scheme = MinHash(bins=64)
    docs = corpus(spark, [random_text(Random(size), size) for size in (1, 7, 40, 2000)])
    hashed_df = docs.select(scheme.shingle_hashes(F.col("text")).alias("hashes"))
    binned_df = hashed_df.withColumn("minima", scheme.minima(F.col("hashes")))
    for hashes, minima, densified in collect_tuples(
        binned_df.select("*", scheme.densified(F.col("minima")))
    ):
        expected = [
            min((h for h in hashes if h >> 57 == bin_index), default=None)
            for bin_index in range(64)
        ]
        assert minima == expected
        assert set(densified) == set(minima) - {None}
        assert all(
            minimum in (None, value) for minimum, value in zip(minima, densified)
        )


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=512, bits=1)], ids=str)
def test_similarity_estimate_is_unbiased_for_long_texts_and_sparse_bins(spark, scheme):
    rng, rows = Random(1), []
    for size, n_shared in [(400, 350), (400, 150), (14, 11), (2, 0)] * 40:
        words = random_text(rng, size).split()
        left = " ".join(words)
        right = " ".join([*words[:n_shared], random_text(rng, size - n_shared)])
        left_shingles = brute_force.shingles(left, 5)
        right_shingles = brute_force.shingles(right, 5)
        rows.append(
            (
                left,
                right,
                len(left_shingles & right_shingles)
                / len(left_shingles | right_shingles),
            )
        )
    pairs_df = spark.createDataFrame(rows, ["one", "other", "truth"])
    estimate = scheme.likeness(
        scheme.fingerprint(pairs_df.one), scheme.fingerprint(pairs_df.other)
    )
    errors = np.reshape(
        collect_tuples(pairs_df.select(estimate - pairs_df.truth)), (-1, 4)
    )
    assert np.abs(errors.mean(axis=0)).max() < 0.025 and np.abs(errors).max() < 0.17


def test_edge_case_texts_get_complete_fingerprints_without_python_udf_or_shuffle(spark):
    fingerprinted_df = with_fingerprint(
        corpus(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One  two\n", "one TWO"])
    )
    actual = records(fingerprinted_df)
    fingerprints = [tuple(row["fingerprint"]) for row in actual]
    assert all(
        len(fingerprint) == 16 and None not in fingerprint
        for fingerprint in fingerprints
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[-1] == fingerprints[-2]
    )
    assert len(set(fingerprints)) == len(
        EDGE_CASE_TEXTS
    ) - 1 and preserves_input_columns(actual, "fingerprint")
    assert not re.search("Python|Pandas|Arrow|Exchange", explain_plan(fingerprinted_df))
    assert records(with_fingerprint(corpus(spark, []))) == []


@pytest.mark.parametrize("bins, bits", [(100, 16), (256, 3), (8, 4)])
def test_rejects_invalid_bin_and_bit_counts(bins, bits):
    with pytest.raises(ValueError):
        MinHash(bins, bits)
