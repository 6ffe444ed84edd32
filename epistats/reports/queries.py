"""Entry points that run the reports on an input directory without storing the wide table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epistats.jobs.queries import FIRST_RUN
from epistats.reports import countries, regions
from epistats.reports.duplicates import duplicate_keys
from epistats.sources.inputs import Inputs


def report_highest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the country with the most cumulative cases up to the cutoff."""
    return countries.highest_cases(Inputs(spark, data_dir).rates_stored())


def report_lowest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten countries with the fewest cumulative cases up to the cutoff."""
    return countries.lowest_cases(Inputs(spark, data_dir).rates_stored())


def report_top_cases_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten countries with the most cumulative cases, with their GDP per capita."""
    inputs = Inputs(spark, data_dir)
    return countries.top_cases_with_gdp(
        inputs.rates_stored(), inputs.country_profiles()
    )


def report_region_latest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative cases at the cutoff as a percentage of each region's population."""
    inputs = Inputs(spark, data_dir)
    return regions.latest_share(inputs.rates_stored(), inputs.country_profiles())


def report_cases_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by cumulative cases per 100,000 people at the cutoff."""
    return countries.cases_per_100k(Inputs(spark, data_dir).rates_stored())


def report_region_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 14-day case and death rates per 100,000 people for each region and week."""
    inputs = Inputs(spark, data_dir)
    return regions.weekly_rates(inputs.rates_stored(), inputs.country_profiles())
