"""Streaming jobs for the weekly feed's landing files."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.dates import is_week_date
from epistats.operators.keys import fill_missing, first_per_key
from epistats.plans import history, rates, weekly, wide
from epistats.runtime import (
    cached,
    run_concurrently,
    materialize,
    meanwhile,
    repartition_small_scan,
)
from epistats.sinks.table import Table
from epistats.sinks.warehouse import Warehouse
from epistats.sources import rates_feed
from epistats.streaming.runner import drain, upsert_streaming_aggregate

ALERT_MIN_CHANGE = 10
ALERT_MIN_CHANGE_PCT = 10


def _upsert_file_stream(
    files: DataFrame,
    checkpoint: str,
    table: Table,
    quarantine: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Apply ``transform`` to each batch's dated records, upsert the result and quarantine rejects."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        feed = rates_feed.parse_feed(repartition_small_scan(batch_df, "file_id"))
        quarantine_rejects = partial(
            quarantine.append, rates_feed.get_rejects(feed), batch_name
        )
        with cached(feed), meanwhile(feed.sparkSession, quarantine_rejects):
            updates = transform(rates_feed.dated_records(feed))
            if table.exists():
                updates = rates.drop_stale_rows(
                    updates, feed, table.read(), rates.FILE_ORDER
                )
            table.upsert(updates, schemas.RATES_KEY)

    drain(files, checkpoint, upsert_batch)
    return table


def refresh_rates(
    files: DataFrame, warehouse: Warehouse, checkpoint: str, run_time: datetime
) -> Table:
    """Upsert landing files into the rates table. The latest file wins regardless of arrival order."""
    return _upsert_file_stream(
        files,
        checkpoint,
        warehouse.rates,
        warehouse.quarantine("rates_stream"),
        lambda records: rates.build_per_file_batch(records, run_time),
    )


def refresh_global_table(
    files: DataFrame, context: wide.Context, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Incrementally update the wide table, enriching only newly arrived records.

    The lookups are computed once per run, not once per batch.
    """
    week_date_reports = context.vaccinations.filter(is_week_date(F.col("date")))
    matches = wide.first_matches(context._replace(vaccinations=week_date_reports))
    tasks = (partial(materialize, lookup_df) for lookup_df in matches)
    lookups = wide.Lookups(*run_concurrently(warehouse.spark, *tasks))

    def enrich_records(records: DataFrame) -> DataFrame:
        cleaned = wide.with_stripped_keys(rates.with_integer_counts(records)).fillna("")
        latest = first_per_key(cleaned, schemas.RATES_KEY, rates.newest_file_first())
        enriched = wide.extend(
            latest.withColumn("updated_at", F.col("fetched_at")), lookups
        )
        return fill_missing(enriched, schemas.WIDE).select(
            *schemas.WIDE, *rates.FILE_ORDER
        )

    quarantine = warehouse.quarantine("global_table_stream")
    return _upsert_file_stream(
        files, checkpoint, warehouse.global_table, quarantine, enrich_records
    )


def track_revisions(files: DataFrame, warehouse: Warehouse, checkpoint: str) -> Table:
    """Track the first and latest value of each weekly count reported in multiple deliveries.

    ``is_open`` is set when the change meets the alert thresholds, and cleared if a later revision
    brings it back below them.
    """
    records = weekly.filter_coded_rows(
        rates_feed.dated_records(rates_feed.parse_feed(files))
    )
    with_counts = records.withColumn("count", F.col("weekly_count").try_cast("bigint"))
    count_history = history.get_first_and_latest_counts(
        with_counts.filter(F.col("count").isNotNull()), "count"
    )
    first_count = F.col("first_count").cast("decimal(19,0)")
    abs_change = F.abs(F.col("latest_count") - first_count)
    is_open = (abs_change >= ALERT_MIN_CHANGE) & (
        abs_change * 100 >= F.abs(first_count) * ALERT_MIN_CHANGE_PCT
    )
    revisions = count_history.filter("last_seen > first_seen").withColumn(
        "is_open", is_open
    )
    table = warehouse.table("revision_alerts")
    return upsert_streaming_aggregate(
        revisions, checkpoint, table, weekly.SERIES_WEEK_KEY
    )
