"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also holds the labels and the benchmark. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.llm import decontamination, jaccard_join, packing, personal_data, toxicity
from epistats.llm.corpus import read_table, read_training_labels
from epistats.llm.frames import checkpoint
from epistats.llm.tokens import read_tokenizer
from epistats.runtime import release


def _wrap_as_doc_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct so that operators cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null texts are kept."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    scored = toxicity.with_toxicity(_wrap_as_doc_struct(docs), model)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the first of each near-duplicate group. Null texts are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the benchmark reaches 5%. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.with_contamination(_wrap_as_doc_struct(docs), benchmark)
    return flagged.filter(~F.col("contaminated")).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. Null texts stay null."""
    tagger = personal_data.builtin_tagger()
    doc = F.col("doc")
    masked_text = F.col("masked_text")
    masked_doc = doc.withField("text", masked_text)
    if dtype := dict(docs.dtypes).get("n_chars"):
        length = F.when(
            masked_text != doc.text, F.length(masked_text).cast(dtype)
        ).otherwise(doc.n_chars)
        masked_doc = masked_doc.withField("n_chars", length)
    tagged = personal_data.with_personal_data(_wrap_as_doc_struct(docs), tagger)
    return tagged.select(masked_doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return packing.build_layout(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to Parquet.

    Each checkpoint is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        checkpointed = checkpoint(stage(spark, docs, sf_dir))
        release(docs)
        docs = checkpointed
    return docs
