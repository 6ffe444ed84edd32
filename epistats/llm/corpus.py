"""Read corpus tables and define the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.runtime import repartition_small_scan

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a small ``documents`` scan to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(df, "doc_id") if name == "documents" else df


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of training, by ``doc_id`` hash."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that aren't held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
