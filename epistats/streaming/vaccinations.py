"""Streaming jobs for vaccination reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions import locations
from epistats.functions.aggregates import sum_or_zero
from epistats.functions.dates import week_start
from epistats.operators.joins import lookup
from epistats.plans import vaccinations
from epistats.plans.vaccinations import COUNTRY_DAY, is_late, has_date_and_location
from epistats.runtime import cached, run_concurrently, repartition_small_scan
from epistats.schemas import DOSES, VACCINATED, VACCINATION_REPORT
from epistats.sinks.table import Table
from epistats.sinks.warehouse import Warehouse
from epistats.sources import vaccination_feed
from epistats.streaming.runner import drain, upsert_streaming_aggregate


def ingest_files(
    files: DataFrame, iso_codes: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Ingest reports from landing CSV files, quarantine malformed lines and update daily totals.

    Totals affected by a batch are recomputed from the stored reports for those dates, so replaying
    a batch is idempotent.
    """
    reports_table = warehouse.dated_table("streamed_vaccination_reports")
    totals_table = warehouse.table("vaccination_file_totals")
    quarantine = warehouse.quarantine("streamed_vaccination_reports")

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            vaccination_feed.parse_lines(
                repartition_small_scan(batch_df, "file_id"), "fetched_at"
            )
        ) as lines:
            new_reports = vaccination_feed.reports(lines)
            quarantine.append(vaccination_feed.rejects(lines), batch_name)
            stored = vaccinations.with_prefix(
                reports_table.append(new_reports, batch_name).on_dates_of(new_reports)
            )
            daily_totals = stored.groupBy(*COUNTRY_DAY).agg(
                F.count("*").alias("row_count"),
                F.count_distinct("file_id").alias("files"),
                *vaccinations.measure_totals(),
                F.max("fetched_at").alias("last_fetched_at"),
            )
            affected_keys = (
                vaccinations.with_prefix(new_reports).select(*COUNTRY_DAY).distinct()
            )
            keys_with_codes = vaccinations.with_country_code(affected_keys, iso_codes)
            totals_table.upsert(
                keys_with_codes.join(daily_totals, list(COUNTRY_DAY)), COUNTRY_DAY
            )

    drain(files, checkpoint, ingest_batch)
    return totals_table


def quarantine_lines(files: DataFrame, warehouse: Warehouse, checkpoint: str) -> Table:
    """Quarantine CSV lines with the wrong field count, for streams that read only parsed reports."""
    quarantine = warehouse.quarantine("vaccination_lines")
    malformed_lines = vaccination_feed.rejects(vaccination_feed.parse_lines(files))
    drain(malformed_lines, checkpoint, quarantine.append)
    return quarantine


def maintain_rollup(
    reports: DataFrame, iso_codes: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Maintain totals per country and day, including reports that arrive arbitrarily late."""
    by_country_day = vaccinations.with_prefix(reports).groupBy(*COUNTRY_DAY)
    totals = by_country_day.agg(
        F.count("*").alias("row_count"),
        *vaccinations.measure_totals(),
        F.max("received_at").alias("last_received_at"),
    )
    metric_cols = totals.drop(*COUNTRY_DAY).columns
    totals_with_codes = vaccinations.with_country_code(totals, iso_codes)
    rollup = totals_with_codes.select(*COUNTRY_DAY, "country_code", *metric_cols)
    return upsert_streaming_aggregate(
        rollup, checkpoint, warehouse.table("vaccination_rollup"), COUNTRY_DAY
    )


def deduplicate_reports(
    reports: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Append each distinct report to a table once, and quarantine those missing a date or location.

    Duplicates can arrive at any time, so a state store would have to hold a second copy of the
    whole table. Instead, each batch is anti-joined against the table's rows for the same dates.
    """
    table = warehouse.dated_table("distinct_vaccination_reports")
    quarantine = warehouse.quarantine("distinct_vaccination_reports")

    def append_new_reports(batch_df: DataFrame, batch_name: str) -> None:
        reason = F.when(F.col("date").isNull(), "no_date").otherwise("no_location")
        quarantine.append(
            batch_df.filter(~has_date_and_location()).withColumn("reason", reason),
            batch_name,
        )
        valid_reports = batch_df.filter(has_date_and_location()).select(
            *VACCINATION_REPORT
        )
        new_reports = valid_reports.distinct()
        if table.exists():
            existing_reports = table.on_dates_of(valid_reports)
            new_reports = lookup(
                new_reports,
                existing_reports,
                new_reports.columns,
                "left_anti",
                match_nulls=True,
            )
        table.append(new_reports, batch_name)

    drain(reports, checkpoint, append_new_reports)
    return table


def maintain_weekly_doses(
    reports: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Maintain national doses per calendar week, counting and storing late reports separately.

    Lateness is based on each report's own date and arrival time. A watermark would make it depend
    on arrival order.
    """
    national_reports = reports.filter(
        has_date_and_location() & (locations.depth("location_key") == 0)
    )
    key_cols = ["location_key", "week_start"]
    totals = (
        national_reports.withColumn("week_start", week_start("date"))
        .groupBy(*key_cols)
        .agg(
            F.count_if(~is_late()).alias("reports"),
            sum_or_zero(F.when(~is_late(), F.col(DOSES))).alias("doses"),
            F.count_if(is_late()).alias("late_reports"),
            sum_or_zero(F.when(is_late(), F.col(DOSES))).alias("late_doses"),
        )
    )
    table = warehouse.table("weekly_doses")
    late_reports_table = warehouse.side_table("late_vaccination_reports")
    run_concurrently(
        warehouse.spark,
        lambda: upsert_streaming_aggregate(
            totals, f"{checkpoint}/totals", table, key_cols
        ),
        lambda: drain(
            national_reports.filter(is_late()),
            f"{checkpoint}/late",
            late_reports_table.append,
        ),
    )
    return table


def maintain_latest_per_location(
    reports: DataFrame, warehouse: Warehouse, checkpoint: str
) -> Table:
    """Maintain each location's latest vaccinated count, by ``date`` and then ``received_at``."""
    latest = (
        reports.filter(has_date_and_location() & F.col(VACCINATED).isNotNull())
        .groupBy("location_key")
        .agg(
            F.max(F.struct("date", "received_at", VACCINATED)).alias("latest"),
            F.count("*").alias("reports"),
        )
        .select("location_key", "latest.*", "reports")
    )
    table = warehouse.table("latest_vaccinations")
    return upsert_streaming_aggregate(latest, checkpoint, table, ["location_key"])
