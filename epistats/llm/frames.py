"""DataFrame helpers shared by the operators. Documents have ``doc_id`` and ``text`` columns."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epistats.llm.arrays import CHUNK_BYTES, batch_texts
from epistats.operators.joins import lookup
from epistats.operators.keys import first_per_key
from epistats.runtime import default_settings, materialize

# Shuffle files aren't needed after materialization, and small Arrow batches save executor memory.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

MAX_LABELS = 512
MAX_ROWS_PER_KEY = 64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark would otherwise repeat it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def annotate(
    df: DataFrame,
    func: Callable[..., Mapping[str, object]],
    output_ddl: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to ``inputs`` as Arrow arrays.

    The first input must be text, and ``func`` receives about ``chunk_bytes`` of it per call. There
    is no shuffle, and other columns stay in the JVM. Columns with the same name are overwritten.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [array[rows] for array in arrays]
            for rows in batch_texts(arrays[0], chunk_bytes)
        )
        results = (
            pa.RecordBatch.from_pydict(func(*chunk), arrow_schema) for chunk in chunks
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it when filtering on its result.
    annotations = F.arrow_udf(annotate_batch, spark_schema).asNondeterministic()(
        *inputs
    )
    temp_col = unique_column_name(df, "described")
    unpacked = {field: F.col(temp_col)[field] for field in spark_schema.names}
    return df.withColumn(temp_col, annotations).withColumns(unpacked).drop(temp_col)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch space and let Spark clean up its shuffle files."""
    with default_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize(df)


def total(df: DataFrame, expr: Column) -> int:
    """Sum ``expr`` over all rows, returning 0 for an empty DataFrame."""
    return df.agg(F.sum(expr)).first()[0] or 0


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash keys uniformly and deterministically to a bucket in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def with_salt(df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
    """Add a unique salt to rows whose key, even if null, has over ``MAX_ROWS_PER_KEY`` rows.

    Other rows get a null salt, which leaves the key's hash unchanged. Duplicate rows can't be
    distinguished by content, so the salts are checkpointed to stay stable across task retries.
    """
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias(salt_col))
        .where(F.col(salt_col) > MAX_ROWS_PER_KEY)
    )
    if not hot_keys.count():
        return df.withColumn(salt_col, F.lit(None).cast("long"))
    salt = F.when(F.col(salt_col).isNotNull(), F.monotonically_increasing_id())
    joined = lookup(df, checkpoint(hot_keys), keys, match_nulls=True)
    return checkpoint(joined.withColumn(salt_col, salt))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the text that sorts last. Rows with a null ID are kept.

    Text is shuffled only if an ID-only check finds duplicates.
    """
    with_id = docs.where(F.col("doc_id").isNotNull())
    if not with_id.groupBy("doc_id").count().where("count > 1").count():
        return docs
    deduplicated = first_per_key(with_id, ["doc_id"], [F.desc("text")])
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _collect_stratified_sample(candidates: DataFrame, max_rows: int) -> list[Row]:
    """Collect about ``max_rows`` random candidates per label, in random order with long ones last.

    Each row's hash is scaled by its group size to estimate its rank within the label. A single
    bounded top-k on that rank covers all labels, so no task has to process an entire label.
    """
    groups = candidates.groupBy("label").agg(
        F.count_if(~F.col("is_long")), F.count("*")
    )
    sizes = groups.limit(MAX_LABELS + 1).collect()
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    if not sizes:
        return []
    labels, *counts = (F.lit(list(column)) for column in zip(*sizes))
    n_short, n_total = (
        F.map_from_arrays(labels, values)[F.col("label")] for values in counts
    )
    uniform = F.xxhash64("doc_id") / 2.0**64 + 0.5
    rank = F.when(F.col("is_long"), n_short + uniform * (n_total - n_short)).otherwise(
        uniform * n_short
    )
    return (
        candidates.orderBy(rank, "doc_id", "label")
        .limit(len(sizes) * max_rows)
        .collect()
    )


def sample_per_label(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_chars: int
) -> dict[object, list[str]]:
    """Sample up to ``max_rows`` texts and ``max_chars`` total characters per ``label_col`` value.

    ``labels`` is joined on ``doc_id``. Sampling is pseudorandom and depends only on the IDs, except
    that texts long enough to dominate the character budget come last. Null labels and empty texts
    are skipped. Only IDs and lengths are shuffled to select the sample.
    """
    lengths = (
        docs.groupBy("doc_id")
        .agg(F.max(F.length("text")).alias("chars"))
        .where("chars > 0")
    )
    labeled = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .join(lengths, "doc_id")
    )
    candidates = labeled.distinct().withColumn(
        "is_long", F.col("chars") > max_chars // 16
    )
    row_counts = Counter()
    char_counts = Counter()
    selected = []
    for doc_id, label, size, _ in _collect_stratified_sample(
        checkpoint(candidates), max_rows
    ):
        if row_counts[label] < max_rows and char_counts[label] < max_chars:
            selected.append(
                (doc_id, label, row_counts[label], max_chars - char_counts[label])
            )
            row_counts[label] += 1
            char_counts[label] += size
    if not selected:
        return {}
    columns = ["doc_id", "label", "place", "room"]
    selected_df = docs.sparkSession.createDataFrame(
        pa.table(list(zip(*selected)), columns)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(selected_df), "doc_id")
    truncated_text = F.max(F.left(sanitize_text(), F.col("room").cast("int")))
    sample: dict[object, list[str]] = {}
    for label, _, text in sorted(
        texts.groupBy("label", "place").agg(truncated_text).collect()
    ):
        sample.setdefault(label, []).append(text)
    return sample
