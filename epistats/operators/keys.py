"""Deduplication, null filling and key validation. Null keys are treated as equal throughout."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when a primary key contains nulls or duplicates."""


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Keep the first ``n`` rows per key, with their 1-based row number in the column ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in sort order; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def min_id_row_per_key(
    df: DataFrame, keys: Sequence[str], unique_id_col: str, *aggs: Column
) -> DataFrame:
    """Keep the row with the lowest id per key, adding any ``aggs`` over all rows of that key.

    Each column is a separate partial aggregate, so unused ones are pruned and numeric ones need
    no sort.
    """
    value_cols = (name for name in df.columns if name not in keys)
    min_by_exprs = (
        F.expr(f"min_by(`{name}`, `{unique_id_col}`) AS `{name}`")
        for name in value_cols
    )
    return df.groupBy(*keys).agg(*min_by_exprs, *aggs)


def fill_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill missing strings with ``''`` and numbers with 0; dates and timestamps are unchanged."""
    subset = list(columns)
    return df.fillna("", subset).fillna(0, subset)


def find_key_violations(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with any additional ``aggs``."""
    has_null = reduce(or_, (F.isnull(name) for name in keys))
    row_count = F.count("*")
    violation = F.when(has_null, "null_key").when(row_count > 1, "duplicate")
    return (
        df.groupBy(*keys)
        .agg(violation.alias("violation"), row_count.alias("row_count"), *aggs)
        .filter(F.col("violation").isNotNull())
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`KeyViolation` unless ``keys`` form a unique, non-null key of ``df``."""
    summary = find_key_violations(df, keys).agg(
        F.count("*"), F.min(F.to_json(F.struct("*")))
    )
    violation_count, example = summary.first()
    if violation_count:
        raise KeyViolation(
            f"{violation_count} values of the key {tuple(keys)} are invalid, as in {example}"
        )
