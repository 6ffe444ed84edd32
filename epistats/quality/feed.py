"""Data quality checks for the raw weekly feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.aggregates import sum_or_zero
from epistats.functions.text import strip_to_null
from epistats.operators.joins import lookup
from epistats.operators.keys import first_per_key
from epistats.plans.rates import READ_ORDER, WEEK_KEY
from epistats.runtime import materialize
from epistats.schemas import COUNTS, INDICATORS
from epistats.sources.json_documents import explode_objects
from epistats.sources.rates_feed import parse_feed

# Parsing values as text drops their quotes, so every JSON string is prefixed with "s" beforehand.
# A value's first character then identifies its type. Any unlisted character indicates a number.
JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
JSON_TYPES = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def faults(feed: DataFrame) -> DataFrame:
    """Return each validation failure in a parsed feed with its file, position and ``reason``."""
    weekly, cumulative = map(F.col, COUNTS)
    rules = {
        "bad_week": F.col("date").isNull(),
        "no_code": strip_to_null("country_code").isNull(),
        "bad_indicator": F.col("indicator").isNull()
        | ~F.col("indicator").isin(*INDICATORS),
        "no_count": weekly.isNull() | cumulative.isNull(),
        "negative_count": (weekly < 0) | (cumulative < 0),
        "fractional_count": (weekly % 1 != 0) | (cumulative % 1 != 0),
    }
    record_errors = F.array(
        *(F.when(is_invalid, reason) for reason, is_invalid in rules.items())
    )
    file_errors = F.array(F.when(~F.col("readable"), "unreadable_file"))
    reasons = F.when(F.col("pos").isNull(), file_errors).otherwise(record_errors)
    return feed.select("file_id", "pos", F.explode(reasons).alias("reason")).dropna(
        subset="reason"
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count each delivery's fields by JSON type and flag new field/type combinations."""
    keys = F.map_keys("record")
    prefixed = files.withColumn("body", F.regexp_replace("body", JSON_STRING, '"s$1'))
    entries = (
        explode_objects(prefixed, "map<string, string>")
        .withColumn("repeats_a_key", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode("record").alias("place", "field", "value"))
    )
    is_duplicate = F.col("repeats_a_key") & (
        F.array_position(keys, F.col("field")) <= F.col("place")
    )
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    fallback_type = F.when(F.col("value").isNull(), "null").otherwise("number")
    json_type = F.coalesce(type_map[F.substring("value", 1, 1)], fallback_type)
    first_seen = F.min("fetched_at").over(Window.partitionBy("field", "json_type"))
    return (
        entries.filter(~is_duplicate)
        .withColumn("field", F.substr("field", F.lit(2)))
        .groupBy("fetched_at", "field", json_type.alias("json_type"))
        .agg(F.count("*").alias("records"), F.count_distinct("file_id").alias("files"))
        .withColumn("is_new", F.col("fetched_at") == first_seen)
    )


def count_dedup_losses(records: DataFrame) -> DataFrame:
    """Count records dropped by deduplicating on country code and week, per delivery and indicator.

    A dropped record differs from the retained one in country or indicator, or is a true duplicate.
    """
    dedup_key = ["fetched_at", *WEEK_KEY]
    candidates = materialize(
        records.fillna("", ["country", "country_code", "indicator"])
        .groupBy(*dedup_key, "country", "indicator")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*READ_ORDER)).alias("first"))
    )
    retained = first_per_key(candidates, dedup_key, ["first"]).select(
        *dedup_key, F.struct("country", "indicator").alias("winner")
    )
    row_count = F.col("copies")
    same_country = F.col("country") == F.col("winner.country")
    is_retained = same_country & (F.col("indicator") == F.col("winner.indicator"))
    return (
        lookup(candidates, retained, dedup_key)
        .groupBy("fetched_at", "indicator")
        .agg(
            F.sum(row_count).alias("records"),
            F.count_if(is_retained).alias("kept"),
            sum_or_zero(F.when(~same_country, row_count)).alias("lost_to_country"),
            sum_or_zero(F.when(same_country & ~is_retained, row_count)).alias(
                "lost_to_indicator"
            ),
            sum_or_zero(F.when(is_retained, row_count - 1)).alias("repeats"),
        )
    )


def summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return one summary row per delivery to help detect incomplete, corrupt or duplicate data.

    ``repeated_files`` counts files whose body is identical to an earlier file's, in any delivery.
    """
    digest_counts = files.groupBy(
        "fetched_at", F.sha2("body", 256).alias("digest")
    ).count()
    is_first = F.col("fetched_at") == F.min("fetched_at").over(
        Window.partitionBy("digest")
    )
    duplicate_count = F.when(
        F.col("digest").isNotNull(), F.col("count") - is_first.cast("int")
    )
    file_stats = (
        digest_counts.withColumn("repeats", duplicate_count)
        .groupBy("fetched_at")
        .agg(
            F.sum("count").alias("files"),
            sum_or_zero("repeats").alias("repeated_files"),
        )
    )
    content_stats = (
        parse_feed(files)
        .groupBy("fetched_at")
        .agg(
            F.count_if(~F.col("readable")).alias("unreadable_files"),
            F.count("pos").alias("records"),
            F.count("date").alias("dated_records"),
            F.count_distinct(strip_to_null("country_code")).alias("countries"),
            F.min("date").alias("first_week"),
            F.max("date").alias("last_week"),
        )
    )
    return file_stats.join(content_stats, "fetched_at")
