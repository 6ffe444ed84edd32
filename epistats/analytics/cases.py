"""Time series analytics for cases and deaths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.aggregates import pearson
from epistats.functions.numbers import multiply_exact, percent
from epistats.functions.text import strip_to_null
from epistats.operators.keys import top_n_per_key
from epistats.plans import weekly
from epistats.plans.weekly import (
    SERIES_KEY,
    SERIES_WEEK_KEY,
    series_window,
    previous_week_value,
)

WAVE_CASES_PER_100K = 50
MIN_WAVE_WEEKS = 3
MAX_LAG_WEEKS = 4
MIN_LAG_PAIRS = 10


def growth(rates: DataFrame) -> DataFrame:
    """Compute week-over-week growth and the rolling mean over four calendar weeks."""
    count = F.col("weekly_count")
    previous = previous_week_value("weekly_count")
    rolling_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-27, 0)
    )
    return weekly.deduplicate_series(rates).select(
        *SERIES_WEEK_KEY,
        count,
        previous.alias("previous_count"),
        percent(count.cast("double") - previous, previous).alias("growth_pct"),
        F.avg(count).over(rolling_window).alias("mean_4_weeks"),
    )


def fatality(rates: DataFrame) -> DataFrame:
    """Pivot cases and deaths into columns and add the cumulative case fatality percentage."""
    fatality_pct = percent(F.col("cumulative_deaths"), F.col("cumulative_cases"))
    return weekly.pivot_indicators(rates).withColumn("fatality_pct", fatality_pct)


def correlate_lagged_deaths(
    rates: DataFrame, max_lag_weeks: int = MAX_LAG_WEEKS, min_pairs: int = MIN_LAG_PAIRS
) -> DataFrame:
    """Correlate each country's weekly cases with its deaths 0 to ``max_lag_weeks`` weeks later."""
    pairs = weekly.cases_with_lagged_deaths(rates, range(max_lag_weeks + 1))
    correlation = pearson(F.col("cases"), F.col("deaths"))
    return (
        pairs.groupBy("country_code", "lag_weeks")
        .agg(F.count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(F.col("pairs") >= min_pairs)
    )


def detect_waves(
    rates: DataFrame,
    cases_per_100k: int = WAVE_CASES_PER_100K,
    min_weeks: int = MIN_WAVE_WEEKS,
) -> DataFrame:
    """Find runs of consecutive high-incidence weeks per country, with total cases and peak."""
    is_high = (F.col("population") > 0) & (
        multiply_exact("weekly_count", 100_000)
        >= multiply_exact("population", cases_per_100k)
    )
    is_run_start = ~F.coalesce(previous_week_value("high"), F.lit(False))
    runs = (
        weekly.cases(rates)
        .withColumn("high", is_high)
        .withColumn("starts_run", is_run_start)
        .filter("high")
        .withColumn("run", F.count_if("starts_run").over(series_window()))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("weekly_count").alias("total_cases"),
            F.max("weekly_count").alias("peak_count"),
            F.max_by("date", F.struct("weekly_count", -F.unix_date("date"))).alias(
                "peak_date"
            ),
        )
        .filter(F.col("weeks") >= min_weeks)
    )
    wave_number = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("run"))
    return (
        runs.withColumn("run", wave_number)
        .withColumnRenamed("run", "wave_no")
        .drop("indicator")
    )


def continent_month_totals(rates: DataFrame) -> DataFrame:
    """Sum each indicator by continent and month, by continent, by month, and overall.

    Each country is pre-aggregated at all four levels in one task. Counting those rows gives the
    distinct country count without the large shuffle that a distinct count over a cube requires.
    """
    grouping_levels = F.expr("""
        stack(4,
            'continent_month', continent, month,
            'continent', continent, NULL,
            'month', NULL, month,
            'all', NULL, NULL
        ) AS (level, continent, month)
    """)
    group_keys = ["level", "indicator", "continent", "month"]
    total = F.sum("count").alias("count")
    return (
        weekly.deduplicate_series(rates)
        .select(
            *SERIES_KEY,
            strip_to_null("continent").alias("continent"),
            F.trunc("date", "month").alias("month"),
            F.col("weekly_count").alias("count"),
        )
        .repartition("country_code")
        .groupBy(*SERIES_KEY, "continent", "month")
        .agg(total)
        .select(*SERIES_KEY, "count", grouping_levels)
        .groupBy("country_code", *group_keys)
        .agg(total)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("total_count"), F.count("*").alias("countries"))
    )


def rank_countries_by_week(rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top countries by 14-day case rate for each continent and week."""
    weekly_cases = weekly.cases(rates).withColumn(
        "continent", strip_to_null("continent")
    )
    eligible = weekly_cases.filter(
        F.col("continent").isNotNull() & (F.col("rate_14_day") > 0)
    )
    order_by = [F.desc("rate_14_day"), "country_code"]
    top_countries = top_n_per_key(eligible, ["continent", "date"], order_by, top_n)
    return top_countries.select(
        "continent", "date", "place", "country_code", "rate_14_day"
    )


def enforce_monotonic_totals(rates: DataFrame) -> DataFrame:
    """Make each series' cumulative count non-decreasing and derive matching weekly counts.

    A decrease is treated as a correction, so earlier totals are capped at the corrected value. If
    it would affect more than the previous report, the next report must confirm it; otherwise it is
    an outlier. Outliers and non-positive totals are forward-filled with the last known total.
    """
    reported = F.when(F.col("cumulative_count") > 0, F.col("cumulative_count"))
    reverse_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))
    reported_window = Window.partitionBy(*SERIES_KEY, reported.isNull()).orderBy("date")
    lag_2, lag_1, lead_1 = (
        F.lag(reported, offset).over(reported_window) for offset in (2, 1, -1)
    )
    is_trusted = lag_1.isNull() | (reported >= F.least(lag_2, lag_1)) | (lead_1 < lag_1)
    trusted = F.col("trusted")
    total = F.col("repaired_cumulative_count")
    return (
        weekly.deduplicate_series(rates)
        .select(*SERIES_WEEK_KEY, "weekly_count", "cumulative_count")
        .withColumn("trusted", F.when(is_trusted, reported))
        .withColumn(
            "lowered", F.when(trusted.isNotNull(), F.min(trusted).over(reverse_window))
        )
        .withColumn(
            "repaired_cumulative_count",
            F.zeroifnull(F.max("lowered").over(series_window())),
        )
        .withColumn(
            "repaired_weekly_count", total - F.lag(total, 1, 0).over(series_window())
        )
        .drop("trusted", "lowered")
    )
