"""Tests that winnowing matches a brute-force n-gram comparison. Benchmark items are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from epistats.llm import decontamination
from epistats.llm.hashing import split_words
from epistats.operators.joins import lookup
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_input_columns,
    random_text,
    records,
    table,
)
from tests.support import explain_plan

BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "shipped", [decontamination.MAX_BROADCAST_BYTES, -1]
)


def detect_contamination(spark, texts, items, shipped):
    benchmark = table(spark, items).toDF("item_id", "text")
    docs = corpus(spark, texts)
    return decontamination.with_contamination(
        docs, benchmark, max_shipped_bytes=shipped
    )


@BOTH_JOIN_STRATEGIES
def test_finds_all_shared_ngrams_and_ignores_shorter_overlaps(spark, shipped):
    rng = Random(1)
    items = [(size, random_text(rng, size)) for size in range(1, 41)]
    items += [
        (50, "spam " * 30),
        (51, None),
        (52, "?!"),
        (40, random_text(rng, 20)),
        items[20],
    ]
    items += [(60 + i, " ".join(rng.choices("ab", k=16))) for i in range(20)]
    texts = [*EDGE_CASE_TEXTS, " ".join(rng.choices("ab", k=3000))]
    for _ in range(300):
        words = rng.choice(items[:40])[1].split()
        passage = words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 14, 40])]
        excerpt = rng.choice([" ", ", ", "_\n"]).join(passage).replace("a", "A")
        prefix, suffix = (random_text(rng, rng.choice([0, 3, 200])) for _ in range(2))
        texts.append(f"{prefix} {excerpt} {suffix}")
    item_words = items[19][1].split()
    texts += [" ".join(item_words[:10]), " ".join(item_words[10:]), texts[-1]]
    actual = records(detect_contamination(spark, texts, items, shipped))
    expected = brute_force.contamination(texts, items)
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected
    assert {(row["n_hit"] > 0, row["contaminated"]) for row in actual} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }
    assert preserves_input_columns(actual)


@BOTH_JOIN_STRATEGIES
def test_handles_empty_inputs_and_null_item_ids(spark, shipped):
    assert records(detect_contamination(spark, [], [(1, "word")], shipped)) == []
    assert (
        records(detect_contamination(spark, ["a word"], [], shipped))[0]["n_hit"] == 0
    )
    null_id_items = [(None, "a"), (None, "word")]
    assert records(detect_contamination(spark, ["a word"], null_id_items, shipped))[0][
        "item_ids"
    ] == [None]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng, join_results = Random(3), []
    phrase = random_text(rng, 12)
    items = [(i, f"{phrase} item{i} {random_text(rng, 9)}") for i in range(300)]
    texts = [f"{random_text(rng, 9)} {phrase} text{i}" for i in range(300)] + [
        items[7][1]
    ]

    def lookup_spy(*args):
        join_results.append(lookup(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    actual = records(detect_contamination(spark, texts, items, shipped=-1))
    assert [row["item_ids"] for row in actual] == [[]] * 300 + [[7]]
    row_counts = [joined.count() for joined in join_results]
    assert len(texts) / 2 < row_counts[0] and max(row_counts) < 10 * len(texts)


def test_winnowing_reduces_fingerprints_and_small_benchmark_avoids_shuffle(spark):
    words = split_words(
        pa.array([random_text(Random(2), 8000)]), decontamination.SEPARATORS
    )
    assert len(decontamination.winnow(words, 13)[0]) == pytest.approx(2000, rel=0.1)
    assert "Exchange" not in explain_plan(
        detect_contamination(spark, ["a"], [(1, "a")], 1000)
    )
