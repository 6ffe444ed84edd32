"""Queries that run each operator on a full corpus and report metrics and checksums.

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.llm import (
    decontamination,
    jaccard_join,
    language,
    packing,
    personal_data,
    repeats,
    sharding,
    toxicity,
)
from epistats.llm.corpus import is_held_out, read_table, read_training_labels
from epistats.llm.personal_patterns import PATTERNS
from epistats.llm.tokens import read_tokenizer

SHARDS = 40


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("matched", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    tagger = personal_data.builtin_tagger()
    annotated_docs = personal_data.with_personal_data(
        read_table(spark, data_dir, "documents"), tagger
    )
    return annotated_docs.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(F.col("matched")), 256).alias("base_sha256"),
        format_spans(F.concat("matched", "tagged")).alias("spans"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_id("doc_id", SHARDS + 1).alias("grown_shard")
    return sharding.assign_shards(doc_metadata.select("*", new_shard), SHARDS).select(
        *doc_metadata.columns, "shard", "slot", "grown_shard"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that aren't held out, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_training_labels(spark, data_dir))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents that aren't held out, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    return language.with_language(
        docs, language.train(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_components(docs, shingle_words=4, threshold=0.85)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the layout."""
    return packing.build_layout(
        read_table(spark, data_dir, "documents"), read_tokenizer()
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing repeats of at least 100 bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
