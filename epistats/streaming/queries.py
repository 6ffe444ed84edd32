"""Queries that run each streaming job once over an input directory, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from epistats import schemas
from epistats.jobs.queries import NEXT_RUN
from epistats.sinks.warehouse import Warehouse
from epistats.sources.inputs import Inputs
from epistats.streaming import matching, rates, vaccinations


def _trial(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse, str]:
    warehouse = Warehouse.temporary(spark)
    return Inputs(spark, data_dir), warehouse, warehouse.checkpoint("trial")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming weekly feed files into the stored weekly counts."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    warehouse.rates.replace(inputs.rates_stored())
    table = rates.refresh_rates(
        inputs.rates_files_stream(), warehouse, checkpoint, NEXT_RUN
    )
    return table.read().select(*schemas.RATES)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for weekly counts that later deliveries revised by at least 10%."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    table = rates.track_revisions(inputs.rates_files_stream(), warehouse, checkpoint)
    return table.read().filter("is_open").drop("is_open")


def stream_vaccination_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming vaccination CSV files and update the daily totals."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    files = inputs.documents_stream("vaccination_files")
    iso_codes = inputs.iso_codes()
    return vaccinations.ingest_files(files, iso_codes, warehouse, checkpoint).read()


def stream_vaccination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the vaccination totals per country and day as reports arrive."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    reports = inputs.vaccinations_stream()
    iso_codes = inputs.iso_codes()
    return vaccinations.maintain_rollup(
        reports, iso_codes, warehouse, checkpoint
    ).read()


def stream_dedup_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of vaccination reports."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    return vaccinations.deduplicate_reports(
        inputs.vaccinations_stream(), warehouse, checkpoint
    ).read()


def stream_weekly_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national doses per calendar week, tracking late reports separately."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    reports = inputs.vaccinations_stream()
    return vaccinations.maintain_weekly_doses(reports, warehouse, checkpoint).read()


def stream_latest_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest count of vaccinated persons for each location."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    return vaccinations.maintain_latest_per_location(
        inputs.vaccinations_stream(), warehouse, checkpoint
    ).read()


def stream_join_rates_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join weekly case records to same-day national vaccination reports."""
    inputs, warehouse, checkpoint = _trial(spark, data_dir)
    files = inputs.rates_files_stream()
    reports = inputs.vaccinations_stream()
    return matching.join_feeds(
        files, reports, inputs.iso_codes(), warehouse, checkpoint
    ).read()
