"""Standalone queries that each run one transformation on an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from epistats.plans import history, profiles, vaccinations
from epistats.sources import rates_feed
from epistats.sources.inputs import Inputs

AS_OF_TIMESTAMP = datetime(2021, 8, 20)


def scan_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed weekly feed into typed records that retain their source order."""
    return rates_feed.all_records(
        rates_feed.parse_feed(Inputs(spark, data_dir).rates_files())
    )


def rollup_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vaccination reports per country and day across all location levels."""
    inputs = Inputs(spark, data_dir)
    return vaccinations.rollup(inputs.vaccinations(), inputs.iso_codes()).drop("prefix")


def rollup_vaccinations_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vaccinations per country and day from the highest location level that reported."""
    inputs = Inputs(spark, data_dir)
    return vaccinations.top_level_rollup(inputs.vaccinations(), inputs.iso_codes())


def parse_profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile measures stored as strings into numeric columns."""
    return profiles.with_numeric_measures(Inputs(spark, data_dir).country_profiles())


def rates_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the weekly counts."""
    inputs = Inputs(spark, data_dir)
    return history.snapshot_as_of(inputs.rates_stored(), inputs.feed_records(), as_of)
