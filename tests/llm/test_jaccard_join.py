"""Test that the prefix-filtered join finds the same pairs as a brute-force comparison."""

from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, product
from math import comb
from random import Random

import numpy as np
import pytest

from epistats.llm import jaccard_join
from epistats.llm.shingle_sets import build_rarity_ordered_sets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
    table,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate near-duplicate clusters through successive random edits, plus some edge cases."""
    rng, generated = Random(1), []
    for size in (3, 8, 30, 60, 60, 150):
        cluster = [random_text(rng, size).split()]
        for _ in range(30):
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = random_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(words)
        generated += map(" ".join, cluster)
    words = random_text(rng, 23).split()
    generated += [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
        "A\tb",
        "a b",
        "É",
        "é",
    ]
    generated += EDGE_CASE_TEXTS * 2
    rng.shuffle(generated)
    return generated


@pytest.mark.parametrize("at_once", [0, 1000])
def test_connected_components_match_brute_force(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_KEY", 4)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", at_once)
    edges = brute_force.similar_pairs(dict(enumerate(texts)), 4, 0.85)
    expected = brute_force.connected_components(range(len(texts)), edges)
    actual = records(jaccard_join.find_components(corpus(spark, texts), 4, 0.85))
    assert 0.85 in edges.values()
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected
    assert [row["n_shingles"] for row in actual] == [
        len(brute_force.shingles(t, 4)) for t in texts
    ]


def test_equivalence_classes_and_pairs_cover_each_similar_pair_once(spark, texts):
    result = jaccard_join.find_similar_pairs(corpus(spark, texts), 2, 0.6)
    classes = {}
    for row in records(result.members):
        classes.setdefault(row["class_id"], []).append(row["doc_id"])
    intra_class_pairs = [
        pair for members in classes.values() for pair in combinations(members, 2)
    ]
    inter_class_pairs = [
        (tuple(sorted(pair)), similarity)
        for left, right, similarity in collect_tuples(result.pairs)
        for pair in product(classes[left], classes[right])
    ]
    expected = brute_force.similar_pairs(dict(enumerate(texts)), 2, 0.6)
    assert sorted(
        intra_class_pairs + [pair for pair, _ in inter_class_pairs]
    ) == sorted(expected)
    assert all(
        similarity == pytest.approx(expected[pair])
        for pair, similarity in inter_class_pairs
    )
    link_counts = Counter(
        dict(collect_tuples(jaccard_join.count_links(result), "doc_id", "n_links"))
    )
    assert link_counts == Counter(chain.from_iterable(expected))


def test_shingle_sets_are_ordered_by_rarity_and_exclude_unique_shingles(spark):
    docs = corpus(
        spark, ["common rare unique", "rare", *["common"] * 30, "all my own common"]
    )
    sets = records(build_rarity_ordered_sets(docs, 1, Fraction(1, 2), block_bytes=400))
    assert sets[0]["tokens"] == sets[1]["tokens"] + sets[2]["tokens"]
    assert (sets[-1]["n_shingles"], sets[-1]["tokens"]) == (4, None)


def test_suffix_bound_never_underestimates_overlap():
    rng = np.random.default_rng(1)
    for _ in range(300):
        left, right = (
            np.unique(rng.integers(90, size=rng.integers(80))) for _ in range(2)
        )
        bound = jaccard_join._suffix_bound(left, right)
        assert len(np.intersect1d(left, right)) <= bound <= min(len(left), len(right))


@pytest.fixture
def verifications(monkeypatch) -> list[int]:
    """Record the number of pairs verified at each step of the join."""
    original_verified = jaccard_join._verified
    counts = []

    def verified_spy(*args):
        pairs = original_verified(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    return counts


def test_verification_count_is_linear_in_cluster_size(spark, verifications):
    words = random_text(Random(2), 400).split()
    cluster = [" ".join(words[:i] + words[i + 1 :]) for i in range(300)]
    deduplicated = records(
        jaccard_join.drop_near_duplicates(corpus(spark, [None, None, *cluster]))
    )
    assert [row["doc_id"] for row in deduplicated] == [
        0,
        1,
        2,
    ] and preserves_input_columns(deduplicated)
    assert sum(verifications) < 10 * len(cluster)


def test_cluster_near_threshold_avoids_all_pairs_comparison(spark, verifications):
    rng = Random(3)
    words = [f"w{i}" for i in range(100)]
    cluster = [" ".join(rng.sample(words, 87)) for _ in range(400)]
    edges = brute_force.similar_pairs(dict(enumerate(cluster)), 1, 0.8)
    expected = brute_force.connected_components(range(len(cluster)), edges)
    components_df = jaccard_join.find_components(corpus(spark, cluster), 1, 0.8)
    assert len(edges) < comb(len(cluster), 2) / 3
    assert dict(collect_tuples(components_df, "doc_id", "component_id")) == expected
    assert sum(verifications) < 30 * len(cluster)


def test_handles_duplicate_ids_null_ids_empty_input_and_invalid_threshold(spark):
    docs = table(spark, [(1, "b"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (None, "b")])
    deduplicated = records(jaccard_join.drop_near_duplicates(docs))
    assert [tuple(row.values()) for row in deduplicated] == [
        (1, "b"),
        (3, "a"),
        (None, "b"),
    ]
    assert records(jaccard_join.find_components(corpus(spark, []))) == []
    with pytest.raises(ValueError):
        jaccard_join.find_components(docs, threshold=0)
