"""Entry points that run the data quality checks on an input directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from epistats.operators.keys import find_key_violations
from epistats.quality import (
    editions,
    feed,
    matching,
    rates,
    register,
    tables,
    vaccinations,
)
from epistats.runtime import run_concurrently, materialize
from epistats.sinks.warehouse import Warehouse
from epistats.sources.inputs import Inputs

SAMPLE_SIZE = 20


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files, records, countries and weeks in each delivery of the weekly feed."""
    return feed.summarize_deliveries(Inputs(spark, data_dir).rates_files())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each delivery of the weekly feed."""
    return feed.detect_schema_drift(Inputs(spark, data_dir).rates_files())


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a refresh drops when deduplicating on country code and week."""
    return feed.count_dedup_losses(Inputs(spark, data_dir).feed_records())


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored inputs to tables, read them back and verify the per-column counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def write_and_verify(name: str, source: DataFrame) -> DataFrame:
        target = warehouse.table(name).replace(source).read()
        return tables.compare_load(source, target).select(
            F.lit(name).alias("table_name"), "*"
        )

    results = run_concurrently(
        spark,
        partial(write_and_verify, "rates_stored", inputs.rates_stored()),
        partial(write_and_verify, "country_profiles", inputs.country_profiles()),
        partial(write_and_verify, "vaccinations", inputs.vaccinations()),
    )
    return reduce(DataFrame.union, results)


def sample_for_inspection(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of weekly rows, stratified by continent and indicator."""
    stored = Inputs(spark, data_dir).rates_stored()
    return tables.stratified_sample(
        stored, ["continent", "indicator"], "row_id", SAMPLE_SIZE, seed
    )


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a profile for each country whose name the two sources spell differently."""
    inputs = Inputs(spark, data_dir)
    return matching.suggest_profiles(inputs.rates_stored(), inputs.country_profiles())


def build_country_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve country names, codes and prefixes into entities, and flag conflicting merges."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.temporary(spark).table("country_register")
    sources = inputs.country_profiles(), inputs.iso_codes(), inputs.country_shapes()
    return table.replace(
        register.country_register(inputs.rates_stored(), *sources)
    ).read()


def audit_rate_14_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks whose reported 14-day rate is missing or incorrect."""
    return rates.find_invalid_14_day_rates(Inputs(spark, data_dir).rates_stored())


def cumulative_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks whose cumulative count decreases or is inconsistent with the weekly count."""
    return rates.find_inconsistent_totals(Inputs(spark, data_dir).rates_stored())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a country reported no weekly data."""
    return rates.reporting_gaps(Inputs(spark, data_dir).rates_stored())


def aggregate_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's aggregate rows with the countries that they cover."""
    return rates.reconcile_aggregate(Inputs(spark, data_dir).rates_stored())


def vaccination_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates, corrections and delays in each country's vaccination feed."""
    inputs = Inputs(spark, data_dir)
    return vaccinations.summarize_feed_health(inputs.vaccinations(), inputs.iso_codes())


def vaccination_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports whose dose count is far above their location's monthly median."""
    return vaccinations.find_outliers(Inputs(spark, data_dir).vaccinations())


def vaccination_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's daily doses with those of its direct subdivisions."""
    return vaccinations.find_hierarchy_mismatches(
        Inputs(spark, data_dir).vaccinations()
    )


def vaccination_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of vaccination reporting delays, in days."""
    return vaccinations.summarize_reporting_delays(
        Inputs(spark, data_dir).vaccinations()
    )
