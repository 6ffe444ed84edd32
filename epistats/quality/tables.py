"""Generic post-load checks for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from epistats.operators.keys import top_n_per_key

COLUMN_COUNTS = ("row_count", "null_count", "filler_count")


def _column_counts_sql(column: StructField) -> str:
    quoted_name = f"`{column.name}`"
    data_type = column.dataType
    is_missing = f"{quoted_name} IS NULL"
    is_fill_value = "false"
    if isinstance(data_type, DoubleType | FloatType):
        is_missing += f" OR isnan({quoted_name})"
    if isinstance(data_type, StringType):
        is_fill_value = f"{quoted_name} = ''"
    elif isinstance(data_type, NumericType):
        is_fill_value = f"{quoted_name} = 0"
    return f"struct('{column.name}', count(*), count_if({is_missing}), count_if({is_fill_value}))"


def column_counts(df: DataFrame) -> DataFrame:
    """Count rows, nulls (including NaN) and fill values (0 or '') per column in a single pass."""
    counts_sql = ", ".join(map(_column_counts_sql, df.schema))
    return df.selectExpr(f"inline(array({counts_sql}))").toDF(
        "column_name", *COLUMN_COUNTS
    )


def compare_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the target table's :func:`column_counts` and whether they match the source's."""
    counts = F.struct(*COLUMN_COUNTS)
    expected = column_counts(source).select("column_name", counts.alias("expected"))
    joined = column_counts(target).join(expected, "column_name", "full")
    return joined.withColumn(
        "matches_input", counts.eqNullSafe(F.col("expected"))
    ).drop("expected")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unique_id: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum. The sample depends only on the IDs and the seed."""
    id_hash = F.xxhash64(F.lit(seed), unique_id)
    return top_n_per_key(df, strata, [id_hash, unique_id], size).drop("place")
