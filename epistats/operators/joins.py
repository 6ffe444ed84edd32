"""Skew-tolerant lookups and temporal joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_IN_MASK = 4096


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a DataFrame whose keys may be skewed to a lookup table.

    There is no broadcast hint: Spark broadcasts the table if it is small and shuffles it otherwise.
    Adaptive query execution then splits a hot key across tasks, but only if both sides come
    directly from a shuffle, which a table just aggregated on the same key would not. A null-safe
    comparison shuffles on a different key expression, so the first join key always uses one.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {name: f"_lookup_{name}" for name in keys}
    condition = " AND ".join(
        f"`{name}` {'<=>' if match_nulls or name == keys[0] else '='} `{alias}`"
        for name, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_exploded(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join exploded DataFrames with a sort-merge join, never broadcasting either side.

    Spark's size estimates ignore the rows added by ``explode``, so it could broadcast a huge side.
    """
    return left.join(right.hint("merge"), list(keys))


def prune_to_dates_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter out, at scan time, rows that can't match ``other`` in a later join on ``date``.

    The dates in ``other`` are hashed into a fixed-size mask. Dates a multiple of its length apart
    collide, so false positives are possible but false negatives are not.
    """
    slot = F.pmod(F.unix_date("date"), F.lit(DAYS_IN_MASK))
    all_slots = F.sequence(F.lit(0), F.lit(DAYS_IN_MASK - 1))
    used_slots = other.agg(F.collect_set(slot).alias("places"))
    mask = used_slots.select(
        F.transform(all_slots, lambda x: F.array_contains("places", x))
    )
    return df.filter(mask.scalar()[slot])


def trailing_join(
    df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    days: int | None = None,
) -> DataFrame:
    """Add per-key aggregates of ``daily_df`` over the trailing ``days`` up to each row's ``date``.

    Without ``days`` the window has no lower bound. The inputs are unioned and aggregated in one
    window, which avoids join fan-out. Each must have at most one row per key and date, so that the
    date range bounds a window partition, and they must have no other columns in common.
    """
    start = Window.unboundedPreceding if days is None else 1 - days
    window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(start, 0)
    )
    combined = df.withColumn("_wanted", F.lit(True)).unionByName(
        daily_df.filter(F.col("date").isNotNull()), allowMissingColumns=True
    )
    aggregated = combined.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    return aggregated.filter("_wanted").select(*df.columns, *aggs)


def as_of_join(df: DataFrame, daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its key's latest daily row on or before its date, with no lookback limit."""
    value_cols = [name for name in daily_df.columns if name not in (*keys, "date")]
    packed = daily_df.select(*keys, "date", F.struct(*value_cols).alias("_report"))
    aggs = {"_latest": F.last("_report", ignorenulls=True)}
    return trailing_join(df, packed, keys, aggs).select(*df.columns, "_latest.*")
