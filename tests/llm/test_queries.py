"""Test the built-in queries on a sample corpus against brute-force results and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from epistats.llm import queries, tokens
from tests import datasets
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.support import records


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in datasets.read(folder, "documents")
        )
    )


@pytest.fixture
def answer(spark, folder, texts):
    def run_per_document_query(query) -> list[dict]:
        rows = records(query(spark, folder))
        assert [row["doc_id"] for row in rows] == list(texts)
        return rows

    return run_per_document_query


def held_out(rows: list[dict]) -> list[dict]:
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [row for row in rows if row["held_out"]]


def test_personal_data_report(answer, texts):
    for row, text in zip(answer(queries.personal_data_report), texts.values()):
        spans = brute_force.pattern_spans(text)
        serialized_spans, counts = ",".join(
            "%s:%d:%d" % span for span in spans
        ), Counter(s[0] for s in spans)
        assert row["base_sha256"] == digest(serialized_spans) and row[
            "spans"
        ].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )


def test_shard_layout(answer, texts):
    for row, content in zip(
        answer(queries.shard_layout), map(str.encode, texts.values())
    ):
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert row["shard"] in range(40) and row["grown_shard"] in (row["shard"], 40)


def test_contamination_report(answer, folder, texts):
    items = [
        (row["item_id"], row["text"]) for row in datasets.read(folder, "benchmark")
    ]
    expected = brute_force.contamination(texts.values(), items)
    for row, expected_row in zip(answer(queries.contamination_report), expected):
        assert all(
            row[name] == expected_row[name]
            for name in ("n_words", "n_hit", "contaminated")
        )
        assert row["n_items"] == len(expected_row["item_ids"])
        assert row["items_sha256"] == digest(
            ",".join(sorted(map(str, expected_row["item_ids"])))
        )


def test_toxicity_scores(answer, folder):
    labels = {row["doc_id"]: row["toxic"] for row in datasets.read(folder, "labels")}
    rows = held_out(answer(queries.toxicity_scores))
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_language_predictions(answer, folder):
    labels = {row["doc_id"]: row["lang"] for row in datasets.read(folder, "documents")}
    rows = held_out(answer(queries.language_predictions))
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) >= 0.98


def test_near_duplicate_groups(answer, texts):
    expected = brute_force.connected_components(
        texts, brute_force.similar_pairs(texts, 4, 0.85)
    )
    rows = answer(queries.near_duplicate_groups)
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected


def test_packing_layout(spark, folder, texts):
    encode = Tokenizer.from_str(tokens.read_tokenizer()).encode
    token_ids_by_doc = {
        doc_id: np.array([*encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for segment in records(queries.packing_layout(spark, folder), "start"):
        token_ids = token_ids_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            tokens_per_doc[segment["doc_id"]],
            len(token_ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            token_ids[segment["start"] :][: segment["length"]]
        )
        tokens_per_doc[segment["doc_id"]] += segment["length"]
        tokens_per_sequence[segment["sequence_id"]] += segment["length"]
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        max(tokens_per_sequence.values())
        <= 4096
        <= 1.01 * np.mean(list(tokens_per_sequence.values()))
    )


def test_repeat_removal_report(answer, texts):
    expected = brute_force.remove_repeats(texts.values(), 100)
    for row, expected_row in zip(answer(queries.repeat_removal_report), expected):
        assert row["n_bytes"] == len(texts[row["doc_id"]].encode())
        assert row["n_bytes"] - row["n_removed"] == len(expected_row["kept"])
        assert row["n_spans"] == len(expected_row["removed"])
        assert row["kept_sha256"] == digest(expected_row["kept"])
