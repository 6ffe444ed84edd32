"""Row numbers, ranks and medians that avoid moving a large table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.operators.joins import lookup
from epistats.runtime import materialize, materialize_and_count

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33

MAX_ROWS_PER_TASK = 100_000


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 0-based global ``position`` and the ``total`` row count; ``order_by`` must be unique.

    Rows are range-sorted and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    position = offset + F.col("_id") % 2**ROW_BITS
    total = F.lit(offsets[-1]).cast("bigint")
    return numbered.withColumns({"position": position, "total": total}).drop("_id")


def quantile_bucket(num_buckets: int) -> Column:
    """Return a row's 0-based quantile bucket, using the columns from :func:`with_position`."""
    return F.expr(f"int(position * {num_buckets} div total)")


def with_descending_rank(
    df: DataFrame, value_col: str, unique_id_col: str, output_col: str
) -> DataFrame:
    """Rank rows by ``value_col`` descending. Ties share a rank and leave a gap after it."""
    sorted_df = with_position(df, [F.desc(value_col), unique_id_col])
    ranks = sorted_df.groupBy(value_col).agg((F.min("position") + 1).alias(output_col))
    return lookup(
        sorted_df.drop("position", "total"), ranks, [value_col], match_nulls=True
    )


def _middle_rows(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the one or two middle rows per key by ``value_col``, using a distributed sort."""
    with_tiebreaker = df.withColumn("_copy", F.monotonically_increasing_id())
    sorted_df = with_position(with_tiebreaker, [*keys, value_col, "_copy"])
    bound_sums = sorted_df.groupBy(*keys).agg(
        (F.min("position") + F.max("position")).alias("_ends")
    )
    joined = lookup(sorted_df, materialize(bound_sums), keys, match_nulls=True)
    return joined.filter("abs(2 * position - _ends) <= 1").select(*df.columns)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_in_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact median per key. ``df`` is scanned repeatedly, so materialize it first.

    Spark's ``median`` holds a group's values in one task, so groups with more than ``max_in_task``
    rows are first reduced to their middle rows.
    """
    values = df.select(*keys, value_col).dropna(subset=value_col)
    group_sizes = values.groupBy(*keys).count()
    hot_keys, hot_key_count = materialize_and_count(
        group_sizes.filter(F.col("count") > max_in_task)
    )
    if hot_key_count:
        small_group_rows = lookup(values, hot_keys, keys, "left_anti", match_nulls=True)
        large_group_rows = lookup(values, hot_keys, keys, "left_semi", match_nulls=True)
        values = small_group_rows.union(_middle_rows(large_group_rows, keys, value_col))
    return values.groupBy(*keys).agg(F.median(value_col).alias(output_col))
