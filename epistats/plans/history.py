"""Change logs, revision history and snapshots of the weekly counts that upserts overwrite."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.dates import timestamp_ntz_literal
from epistats.operators.keys import first_per_key, min_id_row_per_key
from epistats.plans.rates import READ_ORDER, with_integer_counts
from epistats.plans.weekly import SERIES_WEEK_KEY, filter_coded_rows
from epistats.schemas import COUNTS, FEED_FIELDS, RATES_KEY


def build_change_log(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each key in a refresh batch as inserted, updated or unchanged."""
    fields = F.struct(*FEED_FIELDS)
    existing = min_id_row_per_key(
        stored.select(*RATES_KEY, "row_id", fields.alias("old")),
        RATES_KEY,
        "row_id",
        F.count("*").alias("replaced_rows"),
    )
    joined = batch.select(*RATES_KEY, fields.alias("new")).join(
        existing, list(RATES_KEY), "left"
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        *RATES_KEY,
        change_type.alias("change"),
        F.zeroifnull("replaced_rows").alias("replaced_rows"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in COUNTS
            for side in ("old", "new")
        ),
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of weekly records, with a new version whenever a count changes.

    Records are first deduplicated to one per key and delivery, which bounds each window partition.
    """
    deduplicated = first_per_key(
        filter_coded_rows(records), ["fetched_at", *SERIES_WEEK_KEY], READ_ORDER
    )
    window = Window.partitionBy(*SERIES_WEEK_KEY).orderBy("fetched_at")
    counts = F.struct(*COUNTS)
    has_changed = ~counts.eqNullSafe(F.lag(counts).over(window))
    versions = deduplicated.withColumn("opens_version", has_changed).filter(
        "opens_version"
    )
    return versions.select(
        *SERIES_WEEK_KEY,
        F.row_number().over(window).alias("version"),
        *COUNTS,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def get_first_and_latest_counts(records: DataFrame, count_col: str) -> DataFrame:
    """Return the count for each series and week from the first and latest deliveries containing it.

    Within a delivery, the first record read wins. This is one aggregation, so it works on streams.
    """
    observation = F.struct(F.col(count_col).alias("count"), "fetched_at")
    reverse_read_order = (F.bitwise_not(name) for name in READ_ORDER)
    first_and_latest = records.groupBy(*SERIES_WEEK_KEY).agg(
        F.min_by(observation, F.struct("fetched_at", *READ_ORDER)).alias("first"),
        F.max_by(observation, F.struct("fetched_at", *reverse_read_order)).alias(
            "latest"
        ),
    )
    return first_and_latest.select(
        *SERIES_WEEK_KEY,
        F.col("first.count").alias("first_count"),
        F.col("latest.count").alias("latest_count"),
        F.col("first.fetched_at").alias("first_seen"),
        F.col("latest.fetched_at").alias("last_seen"),
    )


def snapshot_as_of(stored: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the weekly counts, with each row's ``origin``."""
    feed_rows = with_integer_counts(records).withColumns(
        {"known_since": F.col("fetched_at"), "origin": F.lit("feed")}
    )
    table_rows = stored.withColumns(
        {"known_since": F.col("updated_at"), "origin": F.lit("stored")}
    )
    candidates = filter_coded_rows(
        feed_rows.unionByName(table_rows, allowMissingColumns=True)
    )
    visible_rows = candidates.filter(
        F.col("known_since") <= timestamp_ntz_literal(as_of)
    )
    order_by = [F.desc("known_since"), F.asc_nulls_first("row_id"), *READ_ORDER]
    latest = first_per_key(visible_rows, SERIES_WEEK_KEY, order_by)
    return latest.select(*SERIES_WEEK_KEY, *COUNTS, "known_since", "origin")
