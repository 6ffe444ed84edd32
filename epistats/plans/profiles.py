"""Cleaning and enrichment of country profiles for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.numbers import parse_decimal_comma, per_100k
from epistats.functions.text import strip, strip_columns
from epistats.operators.keys import first_per_key
from epistats.schemas import AGGREGATE_COUNTRY, CASES, TEXT_MEASURES


def with_numeric_measures(profiles: DataFrame) -> DataFrame:
    """Trim country and region names, and parse decimal-comma measures as numbers."""
    parsed_measures = {name: parse_decimal_comma(name) for name in TEXT_MEASURES}
    return profiles.withColumns(strip_columns("country", "region") | parsed_measures)


def first_per_country(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by trimmed country name, keeping the lowest ``profile_id``."""
    return first_per_key(
        profiles.withColumns(strip_columns("country")), ["country"], ["profile_id"]
    )


def with_burden(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each country's numeric profile to its ``burden``: peak cumulative cases per 100,000."""
    burden = F.max(per_100k(F.col("cumulative_count"), F.col("population")))
    country_burden = (
        rates.filter((F.col("indicator") == CASES) & (F.col("population") > 0))
        .groupBy(strip("country").alias("country"))
        .agg(burden.alias("burden"))
        .filter(~F.col("country").isin("", AGGREGATE_COUNTRY))
    )
    return country_burden.join(
        with_numeric_measures(first_per_country(profiles)), "country"
    )
