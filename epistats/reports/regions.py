"""Cases as a share of the population, per region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.numbers import per_100k, percent
from epistats.functions.text import strip, strip_columns
from epistats.operators.joins import lookup
from epistats.operators.keys import first_per_key
from epistats.plans import weekly
from epistats.plans.profiles import first_per_country
from epistats.reports.countries import CUTOFF, filter_to_cutoff
from epistats.schemas import AGGREGATE_COUNTRY, CASES


def summed_share(
    view: DataFrame, cutoff: date = CUTOFF, indicator: str = CASES
) -> DataFrame:
    """Divide cumulative counts by population, both summed over every wide row up to the cutoff.

    Dashboards expect this percentage to be named ``population_density``, although it isn't based
    on area.
    """
    # Cast to double because summing populations over a very large table would overflow a bigint.
    count, population = (
        F.sum(F.col(c).cast("double")) for c in ("cumulative_count", "population")
    )
    return (
        filter_to_cutoff(view, cutoff, indicator)
        .groupBy("indicator", "region")
        .agg((F.try_divide(count, population) * 100).alias("population_density"))
        .select("population_density", "indicator", "region")
        .orderBy(F.desc_nulls_first("population_density"), F.asc_nulls_last("region"))
    )


def _regions(profiles: DataFrame) -> DataFrame:
    return first_per_country(profiles).select(
        "country", strip("region").alias("region")
    )


def latest_share(
    rates: DataFrame,
    profiles: DataFrame,
    cutoff: date = CUTOFF,
    indicator: str = CASES,
    excluded: str = AGGREGATE_COUNTRY,
) -> DataFrame:
    """Return each region's cumulative count as a percentage of its population.

    Only each country's latest row up to the cutoff is used.
    """
    filtered = filter_to_cutoff(rates, cutoff, indicator).withColumns(
        strip_columns("country")
    )
    valid_rows = filtered.filter(
        (F.col("population") > 0) & ~F.col("country").isin("", excluded)
    )
    latest = first_per_key(valid_rows, ["country"], [F.desc("date"), "row_id"])
    count = F.sum("cumulative_count")
    population = F.sum("population")
    return (
        latest.join(_regions(profiles), "country", "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("countries"),
            count.alias("cumulative_count"),
            population.alias("population"),
            percent(count, population).alias("share_pct"),
        )
    )


def weekly_rates(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the 14-day rate per 100,000 people for each region, indicator and week.

    The rate is computed from the counts of countries that reported both weeks, so it is
    population-weighted and missing reports aren't treated as zeros.
    """
    country_counts = (
        weekly.deduplicate_series(rates)
        .withColumns(
            strip_columns("country") | {"count_14_day": weekly.fortnight_count()}
        )
        .filter(F.col("count_14_day").isNotNull() & (F.col("population") > 0))
        .filter(~F.col("country").eqNullSafe(AGGREGATE_COUNTRY))
    )
    count = F.sum("count_14_day")
    population = F.sum("population")
    return (
        lookup(country_counts, _regions(profiles), ["country"])
        .groupBy("region", "indicator", "date")
        .agg(
            F.count("*").alias("countries"),
            count.alias("count_14_day"),
            population.alias("population"),
            per_100k(count, population).alias("rate_14_day"),
        )
    )
