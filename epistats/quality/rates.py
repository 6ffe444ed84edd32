"""Data quality checks for the stored weekly counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.dates import MAX_WEEK_STEP
from epistats.functions.numbers import per_100k
from epistats.functions.text import strip
from epistats.operators.keys import first_per_key
from epistats.plans import weekly
from epistats.plans.weekly import (
    SERIES_KEY,
    SERIES_WEEK_KEY,
    series_window,
    previous_week_value,
)
from epistats.schemas import AGGREGATE_COUNTRY, INDICATORS

RATE_TOLERANCE = 0.01


def find_invalid_14_day_rates(
    rates: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """List the weeks whose 14-day rate is missing or inconsistent with the last two counts."""
    comparison = weekly.deduplicate_series(rates).select(
        *SERIES_WEEK_KEY,
        F.col("rate_14_day").alias("reported_rate"),
        per_100k(weekly.fortnight_count(), F.col("population")).alias("computed_rate"),
    )
    reported = F.col("reported_rate")
    computed = F.col("computed_rate")
    is_invalid = reported.isNull() | (F.abs(reported - computed) > tolerance)
    return comparison.filter(computed.isNotNull() & is_invalid)


def find_inconsistent_totals(rates: DataFrame) -> DataFrame:
    """List the weeks whose cumulative count decreases or doesn't change by the weekly count."""
    total = F.col("cumulative_count")
    previous_total = previous_week_value("cumulative_count")
    comparison = weekly.deduplicate_series(rates).select(
        *SERIES_WEEK_KEY,
        total,
        previous_total.alias("previous_count"),
        (total - previous_total - F.col("weekly_count")).alias("difference"),
        (total < previous_total).alias("decreased"),
        F.sum("weekly_count").over(series_window()).alias("rebuilt_count"),
    )
    return comparison.filter(F.col("decreased") | (F.col("difference") != 0))


def reporting_gaps(rates: DataFrame) -> DataFrame:
    """List the gaps in each series. A gap still open in the latest week has no ``next_date``."""
    reported_weeks = weekly.filter_coded_rows(rates).select(*SERIES_WEEK_KEY).distinct()
    intervals = reported_weeks.select(
        *SERIES_KEY,
        F.col("date").alias("last_date"),
        F.lead("date").over(series_window()).alias("next_date"),
    )
    gap_days = F.datediff(
        F.coalesce("next_date", weekly.latest_date(rates)), "last_date"
    )
    return intervals.withColumn("gap_days", gap_days).filter(
        F.col("gap_days") > MAX_WEEK_STEP
    )


def reconcile_aggregate(
    rates: DataFrame, aggregate_name: str = AGGREGATE_COUNTRY
) -> DataFrame:
    """Compare each weekly aggregate row with the sum of the countries on its continent."""
    flagged = rates.withColumn(
        "is_aggregate", strip("country").eqNullSafe(aggregate_name)
    )
    aggregates = flagged.filter(
        F.col("is_aggregate") & F.col("indicator").isin(*INDICATORS)
    )
    reported = first_per_key(aggregates, ["indicator", "date"], ["row_id"])
    join_keys = ["indicator", "date", "continent"]
    member_totals = (
        weekly.deduplicate_series(flagged)
        .filter(~F.col("is_aggregate") & (F.col("continent") != ""))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("members"), F.sum("weekly_count").alias("member_count"))
    )
    joined = reported.join(member_totals, join_keys, "left").fillna(
        0, ["members", "member_count"]
    )
    return joined.select(
        "indicator",
        "date",
        F.col("weekly_count").alias("reported_count"),
        "members",
        "member_count",
        (F.col("weekly_count") - F.col("member_count")).alias("difference"),
    )
