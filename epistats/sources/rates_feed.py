"""Parser for the weekly feed: JSON arrays with one record per country, week and indicator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.dates import week_date
from epistats.functions.numbers import parse_json_number, parse_json_integer
from epistats.sources.json_documents import explode_objects

# Parse numeric fields as variants, because sources also send quoted numbers and non-numeric text.
_RAW_FIELD_TYPES = {
    name: "string" if dtype == "string" else "variant"
    for name, dtype in schemas.FEED_FIELDS.items()
}


def _cast_field(name: str) -> Column:
    value = F.col(f"record.{name}")
    if _RAW_FIELD_TYPES[name] == "variant":
        value = (
            parse_json_integer(value)
            if name == "population"
            else parse_json_number(value)
        )
    return value.alias(name)


def parse_feed(files_df: DataFrame) -> DataFrame:
    """Parse feed files into typed records and derive ``date`` from ``year_week``.

    A file with no records produces one row with a null ``pos``. Fractional counts are preserved.
    Unparseable values become null without affecting other fields or records.
    """
    raw_df = explode_objects(files_df, f"struct<{schemas.to_ddl(_RAW_FIELD_TYPES)}>")
    typed_df = raw_df.select(
        "file_id", "fetched_at", "readable", "pos", *map(_cast_field, _RAW_FIELD_TYPES)
    )
    return typed_df.withColumn("date", week_date(F.col("year_week")))


def all_records(feed_df: DataFrame) -> DataFrame:
    """Return all parsed records, valid or not, with their source file and position."""
    return feed_df.filter(F.col("pos").isNotNull()).drop("readable", "date")


def dated_records(feed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have a valid week, with that week's ``date``."""
    return feed_df.filter(F.col("date").isNotNull()).drop("readable")


def reject_reason() -> Column:
    """Return a parsed row's rejection reason, or null for valid rows and empty arrays (``[]``)."""
    has_bad_week = F.col("pos").isNotNull() & F.col("date").isNull()
    return F.when(~F.col("readable"), "unreadable_file").when(has_bad_week, "bad_week")


def get_rejects(feed_df: DataFrame) -> DataFrame:
    """Return the invalid rows excluded from :func:`dated_records`, with a ``reason``."""
    return (
        feed_df.withColumn("reason", reject_reason())
        .dropna(subset="reason")
        .drop("readable", "date")
    )
