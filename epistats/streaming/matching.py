"""Incremental join of the weekly rates stream and the vaccination stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.dates import is_week_date
from epistats.functions.text import strip_columns
from epistats.plans.rates import WEEK_KEY
from epistats.plans.vaccinations import filter_national_reports
from epistats.runtime import cached
from epistats.schemas import CASES, DOSES
from epistats.sinks.table import Table
from epistats.sinks.warehouse import Warehouse
from epistats.sources import rates_feed
from epistats.streaming.runner import drain

RECORD_COLUMNS = ("file_id", "pos", *WEEK_KEY, "weekly_count")
REPORT_COLUMNS = ("location_key", DOSES, "received_at")


def _join_records_to_reports(records: DataFrame, reports: DataFrame) -> DataFrame:
    return records.join(reports, list(WEEK_KEY)).select(
        *RECORD_COLUMNS, *REPORT_COLUMNS
    )


def join_feeds(
    files: DataFrame,
    reports: DataFrame,
    iso_codes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
) -> Table:
    """Join case records to same-day national reports and append each pair exactly once.

    Either side can arrive arbitrarily late, so both feeds must be retained indefinitely. A
    stream-stream join would pin each key's state to one task, even for hot keys. Instead, each feed
    is stored in a table organised by date, and each micro-batch is joined to the other feed's rows
    for the same dates using batch joins, which Spark can split across tasks.
    """
    records = rates_feed.dated_records(rates_feed.parse_feed(files))
    cases = records.filter(F.col("indicator") == CASES).withColumns(
        strip_columns("country_code")
    )
    national_reports = filter_national_reports(
        reports.filter(is_week_date(F.col("date"))), iso_codes
    )
    combined_stream = cases.select(*RECORD_COLUMNS).unionByName(
        national_reports.select(*WEEK_KEY, *REPORT_COLUMNS), allowMissingColumns=True
    )
    matches = warehouse.table("matched_reports")
    seen_records = warehouse.dated_table("arrived_case_records")
    seen_reports = warehouse.dated_table("arrived_national_reports")

    def join_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as cached_df:
            new_records = cached_df.filter(F.col("file_id").isNotNull()).select(
                *RECORD_COLUMNS
            )
            new_reports = cached_df.filter(F.col("file_id").isNull()).select(
                *WEEK_KEY, *REPORT_COLUMNS
            )
            pairs = _join_records_to_reports(new_records, new_reports)
            if seen_reports.exists():
                pairs = pairs.union(
                    _join_records_to_reports(
                        new_records, seen_reports.on_dates_of(new_records)
                    )
                )
                pairs = pairs.union(
                    _join_records_to_reports(
                        seen_records.on_dates_of(new_reports), new_reports
                    )
                )
            # Write matches first, so a replayed batch that reads its own stored rows adds no duplicates.
            matches.append(pairs, batch_name)
            seen_records.append(new_records, batch_name)
            seen_reports.append(new_reports, batch_name)

    drain(combined_stream, checkpoint, join_batch)
    return matches
