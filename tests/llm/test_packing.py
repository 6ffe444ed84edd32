"""Test that encoding, splitting and packing preserve all tokens and respect limits, using synthetic examples."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistats.llm import packing, tokens
from epistats.llm.packing import SequenceLimits
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, records, table


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_word_encoding_matches_tokenizer(name, by_word):
    tokenizer_json = tokens.read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    fragments = [
        *tokens.LETTERS[::3],
        *tokens.TRAILING_PUNCTUATION,
        *"'s<|>-1İΣς語😀̸́\xa0\x85\x1c\0",
    ]
    fragments += [" ", " ", " ", "\n", "\v", "'ll", "the", "<|endoftext|>"] * 4
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(3000)]
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.goes_by_word == by_word
    assert list(map(unpacked, encoder.encode(pa.array(texts)[1:]))) == expected[1:]


def test_plain_words_skip_tokenizer_slow_path(monkeypatch):
    encoder = tokens.Encoder(tokens.read_tokenizer())
    monkeypatch.delattr(tokens.Encoder, "_whole")
    assert all(encoder.encode(pa.array(["Plain wörds", "déjà vu"])))


def test_pack_bins_groups_items_with_complementary_demands():
    demands = np.array([[5, 5, 5, 5], [1, 1, 1, 1], [5, 5, 1, 1]])
    bins, offsets = packing.pack_bins(demands, np.array([10, 4, 6]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [0, 0, 5, 5])
    with pytest.raises(ValueError):
        packing.pack_bins(demands, np.array([10, 4, 4]))


@pytest.mark.parametrize(
    "capacity", [(1000, 50, 1000), (1000, 3, 1000), (1000, 50, 400)]
)
def test_bin_count_is_close_to_lower_bound(capacity):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 400, 1500)
    demands = np.stack([sizes, np.ones_like(sizes), rng.integers(sizes + 1)])
    bins, _ = packing.pack_bins(demands, np.array(capacity))
    assert all(
        np.bincount(bins, demand).max() <= limit
        for demand, limit in zip(demands, capacity)
    )
    assert bins.max() + 1 <= 1.05 * max(demands.sum(axis=1) / capacity)


def test_examples_and_loss_masks_round_trip_through_packing(spark):
    rng = Random(2)
    limits = SequenceLimits(256, 6, 100)
    tokenizer_json = tokens.read_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(150)),
    ]
    docs = corpus(spark, texts).withColumn("question", F.left("text", F.lit(200)))
    packed_df = packing.pack(
        packing.tokenize_and_split(docs, tokenizer_json, limits, "question"),
        limits,
        200,
    )
    segments_by_doc = {}
    for sequence in records(
        packing.assemble_sequences(packed_df, limits, pad_id=7), "sequence_id"
    ):
        ids, used_tokens = unpacked(sequence["ids"]), 0
        for offset, length, loss_tokens, doc_id, start in map(
            dict.values, sequence["segments"]
        ):
            assert offset == used_tokens
            mask = [False] * (length - loss_tokens) + [True] * loss_tokens
            used_tokens = used_tokens + length
            segments_by_doc.setdefault(doc_id, []).append(
                (start, list(zip(ids[offset:used_tokens], mask)))
            )
        assert (
            ids[used_tokens:] == [7] * (limits.tokens - used_tokens)
            and used_tokens <= limits.tokens
        )
        assert len(sequence["segments"]) <= limits.segments
        assert (
            sum(segment["loss_tokens"] for segment in sequence["segments"])
            <= limits.loss_tokens
        )
    encode = Tokenizer.from_str(tokenizer_json).encode
    for doc_id, text in enumerate(text or "" for text in texts):
        prompt_ids, completion_ids = encode(text[:200]).ids, [
            *encode(text).ids,
            packing.END_ID,
        ]
        expected = [(token, False) for token in prompt_ids] + [
            (token, True) for token in completion_ids
        ]
        assert [
            token for _, segment in sorted(segments_by_doc[doc_id]) for token in segment
        ] == expected


def test_layout_keeps_duplicate_rows_and_null_ids(spark):
    tokenizer_json = tokens.read_tokenizer()
    rows = [(1, "a"), (1, "a"), (None, None)]
    actual = records(packing.build_layout(table(spark, rows), tokenizer_json), "offset")
    assert [(row["doc_id"], row["offset"]) for row in actual] == [
        (1, 0),
        (1, 2),
        (None, 4),
    ]
    assert records(packing.build_layout(corpus(spark, []), tokenizer_json)) == []


@pytest.mark.parametrize("doc_id", [7, None])
def test_segments_with_skewed_id_are_distributed_across_pools(spark, doc_id):
    segments_df = table(spark, [(doc_id, "a")] * 1000).selectExpr(
        "doc_id", "0L AS start", "2L AS length", "2L AS loss_tokens", "'mine' AS salt"
    )
    packed = records(packing.pack(segments_df, SequenceLimits(tokens=8), pool_size=100))
    assert (
        len({(row["sequence_id"], row["offset"]) for row in packed})
        == len(packed)
        == 1000
    )
    assert {row["salt"] for row in packed} == {"mine"}
    assert np.bincount([row["sequence_id"] % 10 for row in packed]).max() < 150
