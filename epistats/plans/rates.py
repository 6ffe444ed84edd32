"""Transformations from dated feed records to rows of the rates table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.dates import timestamp_ntz_literal
from epistats.functions.numbers import truncate_count
from epistats.functions.text import strip_to_null
from epistats.operators.joins import lookup
from epistats.operators.keys import fill_missing, first_per_key

# The standard loads deduplicate by country code and week, regardless of indicator.
WEEK_KEY = ("country_code", "date")
REPORTER_KEY = ("reporter", "date", "indicator")
READ_ORDER = ("file_id", "pos")

# Lineage columns that identify a stored row's source file.
FILE_ORDER = ("fetched_at", "file_id")


def newest_delivery_first() -> list[Column | str]:
    """Return sort columns for newest delivery first, then read order within a delivery."""
    return [F.desc("fetched_at"), *READ_ORDER]


def newest_file_first() -> list[Column | str]:
    """Return sort columns for newest file first, treating each file as a separate delivery."""
    return [F.desc("fetched_at"), F.desc("file_id"), "pos"]


def with_integer_counts(records: DataFrame) -> DataFrame:
    """Truncate both count columns to integers, defaulting missing values to 0."""
    return records.withColumns({name: truncate_count(name) for name in schemas.COUNTS})


def with_updated_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``updated_at`` to the run timestamp."""
    return df.withColumn("updated_at", timestamp_ntz_literal(run_time))


def filled(records: DataFrame) -> DataFrame:
    """Fill nulls in the feed fields except ``note``, since a refresh needs non-null upsert keys."""
    fields = (name for name in schemas.FEED_FIELDS if name != "note")
    return fill_missing(with_integer_counts(records), fields)


def initial_rows(records: DataFrame, run_time: datetime) -> DataFrame:
    """Build the initial load: the latest record per code and week, filling only null counts."""
    latest = first_per_key(
        with_integer_counts(records), WEEK_KEY, newest_delivery_first()
    )
    return with_updated_at(latest, run_time).select(*schemas.RATES, *FILE_ORDER)


def refresh_batch(records: DataFrame, run_time: datetime) -> DataFrame:
    """Merge any number of deliveries into one batch equivalent to upserting them in order.

    Each delivery contributes its first record per code and week, and the latest delivery wins per
    upsert key. The table is therefore written once, however many deliveries are pending.
    """
    per_delivery = first_per_key(filled(records), ["fetched_at", *WEEK_KEY], READ_ORDER)
    latest = first_per_key(per_delivery, schemas.RATES_KEY, [F.desc("fetched_at")])
    return with_updated_at(latest, run_time).select(*schemas.RATES, *FILE_ORDER)


def build_per_file_batch(records: DataFrame, run_time: datetime) -> DataFrame:
    """Clean and deduplicate each file separately, then keep the latest file's row per key.

    Unlike :func:`refresh_batch`, this doesn't depend on which files are processed together.
    """
    per_file = first_per_key(filled(records), ["file_id", *WEEK_KEY], ["pos"])
    latest = first_per_key(per_file, schemas.RATES_KEY, newest_file_first())
    return with_updated_at(latest, run_time).select(*schemas.RATES, *FILE_ORDER)


def drop_stale_rows(
    batch: DataFrame, records: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Drop batch rows whose key is already stored from a newer file, according to ``order_by``.

    Only stored rows fetched no earlier than the batch's source ``records`` can supersede it. When
    files arrive in order there are few, and Parquet statistics let the scan skip most of the table.
    """
    if "fetched_at" not in stored.columns:
        return batch
    recent_rows = stored.filter(
        F.col("fetched_at") >= records.agg(F.min("fetched_at")).scalar()
    )
    versions = recent_rows.select(
        *schemas.RATES_KEY, F.struct(*order_by).alias("origin")
    )
    is_current = F.col("origin").isNull() | (F.struct(*order_by) >= F.col("origin"))
    latest_versions = versions.groupBy(*schemas.RATES_KEY).agg(
        F.max("origin").alias("origin")
    )
    return (
        lookup(batch, latest_versions, schemas.RATES_KEY)
        .filter(is_current)
        .drop("origin")
    )


def with_row_ids(rates: DataFrame) -> DataFrame:
    """Ensure every row of the rates table has the ``row_id`` that audits and trends order by.

    Feed rows have none, so they get a negative hash of their key and sort before imported rows.
    """
    generated_id = F.xxhash64(F.to_json(F.struct(*schemas.RATES_KEY))).bitwiseOR(
        -(2**63)
    )
    row_id = (
        F.coalesce("row_id", generated_id)
        if "row_id" in rates.columns
        else generated_id
    )
    return rates.withColumn("row_id", row_id).select(*schemas.STORED_RATES)


def with_reporter(df: DataFrame) -> DataFrame:
    """Add ``reporter``: the country code, falling back to the country name.

    Rows missing a reporter or an indicator get a rejection ``reason``.
    """
    trimmed = df.withColumns(
        {name: strip_to_null(name) for name in ("country", "country_code")}
    )
    reason = F.when(F.col("reporter").isNull(), "no_reporter").when(
        F.coalesce("indicator", F.lit("")) == "", "no_indicator"
    )
    reporter_df = trimmed.withColumn("reporter", F.coalesce("country_code", "country"))
    return reporter_df.withColumn("reason", reason)


def first_per_reporter(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Deduplicate by reporter, week and indicator, keeping deaths and countries without a code."""
    valid_df = with_reporter(df).filter(F.col("reason").isNull())
    return first_per_key(valid_df, REPORTER_KEY, order_by).select(
        "reporter", *schemas.RATES
    )
