"""Cleaned weekly time series used by audits, trends and models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epistats.functions.dates import MAX_WEEK_STEP
from epistats.functions.text import strip_columns
from epistats.operators.keys import min_id_row_per_key
from epistats.schemas import CASES, INDICATORS

SERIES_KEY = ("country_code", "indicator")
SERIES_WEEK_KEY = (*SERIES_KEY, "date")


def filter_coded_rows(
    df: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Filter to the given indicators, trim ``country_code`` and drop rows without one."""
    filtered = df.filter(F.col("indicator").isin(*indicators))
    return filtered.withColumns(strip_columns("country_code")).filter(
        F.col("country_code") != ""
    )


def deduplicate_series(
    rates: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Deduplicate by country code, indicator and week, keeping the lowest ``row_id``.

    Each series then has at most one row per week, so windows and joins by country code are safe
    from skew however often a code repeats in the input.
    """
    return min_id_row_per_key(
        filter_coded_rows(rates, indicators), SERIES_WEEK_KEY, "row_id"
    )


def cases(rates: DataFrame) -> DataFrame:
    """Return :func:`deduplicate_series` for the cases indicator only."""
    return deduplicate_series(rates, [CASES])


def pivot_indicators(rates: DataFrame) -> DataFrame:
    """Pivot to one row per code and week, taking each indicator's first row in the same pass."""

    def first_value(count_col: str, indicator: str) -> Column:
        return F.min_by(
            count_col, F.when(F.col("indicator") == indicator, F.col("row_id"))
        )

    aggs = (
        first_value(f"{count_type}_count", indicator).alias(f"{count_type}_{indicator}")
        for count_type in ("weekly", "cumulative")
        for indicator in INDICATORS
    )
    return filter_coded_rows(rates).groupBy("country_code", "date").agg(*aggs)


def cases_with_lagged_deaths(rates: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Pair each week's ``cases`` with the ``deaths`` dated exactly ``lag_weeks`` weeks later."""
    window = Window.partitionBy("country_code").orderBy(F.unix_date("date"))

    def get_deaths_at_lag(weeks: int) -> Column:
        deaths = F.max("weekly_deaths").over(window.rangeBetween(7 * weeks, 7 * weeks))
        return F.struct(F.lit(weeks).alias("lag_weeks"), deaths.alias("deaths"))

    return (
        pivot_indicators(rates)
        .withColumn("later", F.array(*map(get_deaths_at_lag, lags)))
        .select(
            "country_code",
            "date",
            F.col("weekly_cases").alias("cases"),
            F.inline("later"),
        )
        .dropna()
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def previous_week_value(col_name: str) -> Column:
    """Return a column's value for the previous week; null at the series start and after a gap."""
    gap_days = F.datediff("date", F.lag("date").over(series_window()))
    return F.when(gap_days <= MAX_WEEK_STEP, F.lag(col_name).over(series_window()))


def fortnight_count() -> Column:
    """Return the sum of the current and previous weeks' counts."""
    return F.col("weekly_count") + previous_week_value("weekly_count")


def latest_date(rates: DataFrame) -> Column:
    """Return the latest date across all series, as a scalar subquery."""
    return filter_coded_rows(rates).agg(F.max("date")).scalar()


def get_populations(rates: DataFrame) -> DataFrame:
    """Return the maximum ``population`` per country code, omitting codes with no positive value."""
    valid_df = rates.filter(F.col("population") > 0).withColumns(
        strip_columns("country_code")
    )
    max_population = F.max("population").alias("population")
    return (
        valid_df.filter(F.col("country_code") != "")
        .groupBy("country_code")
        .agg(max_population)
    )
