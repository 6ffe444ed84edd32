"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "anchor block bucket candidates chars class_id component_id content count described digest "
    "doc end fingerprint group guarantee home item key label length offset place pool room "
    "salt segments size start stretch tokens twins"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "😀",
    "\0",
    "a" * 70_000,
    "spam " * 20_000,
    "語" * 150,
]


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of documents from ``(doc_id, text)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    documents = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(documents).coalesce(3)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs starting at 0 and all ``CONFLICTING_COLUMNS`` set to ``'mine'``."""
    return table(spark, enumerate(texts)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def records(df: DataFrame, sort_col: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_col] is None, row[sort_col])
    )


def preserves_input_columns(rows: list[dict], *replaced_cols: str) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_cols
    )
