"""Country rankings. Ties are broken alphabetically so that results are deterministic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.numbers import per_100k
from epistats.functions.text import strip
from epistats.operators.keys import first_per_key
from epistats.operators.ranking import with_descending_rank
from epistats.plans import weekly
from epistats.schemas import AGGREGATE_COUNTRY, CASES

CUTOFF = date(2020, 7, 31)
GDP_LABEL = "GDP ($ per capita)"


def filter_to_cutoff(rows: DataFrame, cutoff: date, indicator: str) -> DataFrame:
    """Return the rows for one indicator dated on or before the cutoff."""
    return rows.filter((F.col("indicator") == indicator) & (F.col("date") <= cutoff))


def _max_per_country(rows: DataFrame) -> DataFrame:
    """Return each country's latest date and maximum count, which may come from different rows."""
    max_counts = rows.groupBy(strip("country").alias("country")).agg(
        F.max("date").alias("closest_date"),
        F.max("cumulative_count").alias("cumulative_count"),
    )
    return max_counts.select("closest_date", "cumulative_count", "country")


def highest_cases(
    rows: DataFrame,
    cutoff: date = CUTOFF,
    indicator: str = CASES,
    excluded: str = AGGREGATE_COUNTRY,
    limit: int = 1,
) -> DataFrame:
    """List the countries with the highest cumulative count up to the cutoff, omitting nulls."""
    max_counts = _max_per_country(filter_to_cutoff(rows, cutoff, indicator)).filter(
        F.col("country") != excluded
    )
    return max_counts.orderBy(F.desc("cumulative_count"), "country").limit(limit)


def lowest_cases(
    rows: DataFrame, cutoff: date = CUTOFF, indicator: str = CASES, limit: int = 10
) -> DataFrame:
    """List the countries with the lowest cumulative count up to the cutoff, with no exclusions."""
    max_counts = _max_per_country(filter_to_cutoff(rows, cutoff, indicator))
    return max_counts.orderBy("cumulative_count", F.asc_nulls_last("country")).limit(
        limit
    )


def top_cases_with_gdp(
    rows: DataFrame,
    profiles: DataFrame | None = None,
    indicator: str = CASES,
    excluded: str = AGGREGATE_COUNTRY,
    limit: int = 10,
) -> DataFrame:
    """List the countries with the highest all-time cumulative count, with their GDP per capita.

    GDP comes from ``profiles`` if provided. Otherwise it comes from ``rows``, which must then have
    the wide schema.
    """
    top_countries = highest_cases(rows, date.max, indicator, excluded, limit)
    gdp = (
        (rows if profiles is None else profiles)
        .groupBy(strip("country").alias("country"))
        .agg(F.max("gpd_per_capita").alias("gpd_per_capita"))
    )
    with_gdp = top_countries.join(gdp, "country", "left").withColumn(
        "gdp_label", F.lit(GDP_LABEL)
    )
    ordered = with_gdp.orderBy(F.desc("cumulative_count"), "country").limit(limit)
    return ordered.select("cumulative_count", "country", "gdp_label", "gpd_per_capita")


def cases_per_100k(rates: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Rank all country codes by their cumulative cases per 100,000 people at the cutoff."""
    weekly_cases = weekly.cases(rates).filter(
        (F.col("date") <= cutoff) & (F.col("population") > 0)
    )
    latest = first_per_key(weekly_cases, ["country_code"], [F.desc("date")]).select(
        "country_code",
        "date",
        "cumulative_count",
        "population",
        "rate_14_day",
        per_100k(F.col("cumulative_count"), F.col("population")).alias(
            "cases_per_100k"
        ),
    )
    return with_descending_rank(latest, "cases_per_100k", "country_code", "case_rank")
