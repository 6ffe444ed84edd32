"""Test the pipeline on a synthetic corpus with injected data quality issues."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from epistats.llm import tokens
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, records

BENCHMARK_QUESTION = random_text(Random(1), 30)
CLEAN_TEXTS = [random_text(Random(seed), 60) for seed in range(10, 110)]
TEXT_WITH_EMAIL = "write to someone@example.org soon"
TEXTS = [
    *CLEAN_TEXTS,
    TEXT_WITH_EMAIL,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} and more",
    f"{random_text(Random(2), 100)} {BENCHMARK_QUESTION}",
    *(
        f"{random_text(Random(n), 9)} you dimwit. {random_text(Random(n + 50), 9)}"
        for n in range(200, 240)
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    ids = range(len(TEXTS))
    tables = {
        "documents": {"doc_id": ids, "text": TEXTS, "n_chars": list(map(len, TEXTS))},
        "labels": {"doc_id": ids, "toxic": [int("dimwit" in text) for text in TEXTS]},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_packed_output_reflects_all_stages(spark, folder):
    segments = records(corpus_pipeline.run(spark, folder))
    assert [segment["doc_id"] for segment in segments] == list(
        range(len(CLEAN_TEXTS) + 1)
    )
    masked_ids = (
        Tokenizer.from_str(tokens.read_tokenizer()).encode("write to <EMAIL> soon").ids
    )
    assert segments[-1]["ids_crc32"] == zlib.crc32(np.array([*masked_ids, 2], "<u4"))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_leaves_clean_edge_case_documents_unchanged(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_columns = ("toxicity", "contaminated", "masked_text")
    docs = corpus(spark, EDGE_CASE_TEXTS).withColumns(
        dict.fromkeys((*result_columns, "n_chars"), F.lit(1))
    )
    assert records(stage(spark, docs, folder)) == records(docs)
    empty_df = stage(spark, docs.limit(0), folder)
    assert empty_df.dtypes == docs.dtypes and empty_df.isEmpty()


def test_masking_updates_n_chars_for_duplicate_rows(spark, folder):
    docs = corpus(spark, [TEXT_WITH_EMAIL]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    actual = records(
        corpus_pipeline.mask_personal_data(spark, docs.union(docs), folder)
    )
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        ("write to <EMAIL> soon", 21)
    ] * 2
