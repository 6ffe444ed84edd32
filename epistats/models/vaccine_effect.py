"""Difference-in-differences estimate of the effect of vaccination on deaths per case.

The outcome is the monthly log ratio of subsequent deaths to cases, minus the country's
pre-vaccination average, which removes country fixed effects. Within each month, outcome and
coverage are then linearly residualized on log GDP per capita, which removes seasonality, global
trends and wealth-dependent trends. The effect is the regression slope between the residuals. All
months are included, weighted by precision. This is an observational association, not the result of
a trial.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.text import strip_columns
from epistats.operators.joins import lookup
from epistats.operators.keys import first_per_key
from epistats.plans import weekly
from epistats.plans.profiles import first_per_country
from epistats.runtime import materialize

LAGS_WEEKS = (1, 2, 3)

# The last is the main estimate. The others show how much of the raw association each step explains.
ADJUSTMENTS = {
    "country": "{x}",
    "country, season": "{x} - mean_{x}",
    "country, season, wealth": "{x} - mean_{x} - slope_{x} * (wealth - mean_wealth)",
}

# Case count at which sampling noise accounts for half the variance in monthly deaths per case.
HALF_WEIGHT_CASES = 500
COVERAGE_STEP = 0.1
Z_95 = 1.96
VARIANCE_TOLERANCE = 1e-12


def _log_gdp_per_capita(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return log GDP per capita per country code, using its most frequent name as the join key."""
    name_groups = (
        weekly.filter_coded_rows(rates)
        .withColumns(strip_columns("country"))
        .groupBy("country_code", "country")
    )
    most_frequent_names = first_per_key(
        name_groups.count(), ["country_code"], [F.desc("count"), "country"]
    )
    joined_df = most_frequent_names.join(first_per_country(profiles), "country")
    return joined_df.select(
        "country_code", F.log("gpd_per_capita").alias("wealth")
    ).dropna()


def _build_panel(
    rates: DataFrame, shares: DataFrame, profiles: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Return ``change``, ``coverage``, ``wealth`` and ``weight`` per lag, country and month."""
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month").alias(
        "month"
    )
    monthly = shares.groupBy("country_code", month)
    coverage = materialize(monthly.agg(F.avg("share").alias("coverage")))
    log_fatality = F.log((F.sum("deaths") + 0.5) / F.sum("cases"))
    before_campaign = F.col("month") < coverage.agg(F.min("month")).scalar()
    country_window = Window.partitionBy("country_code", "lag_weeks")
    variance = 1 + HALF_WEIGHT_CASES / F.col("cases")
    pre_campaign_weight = F.when(F.col("before_campaign"), 1 / variance)
    baseline_weight = F.sum(pre_campaign_weight).over(country_window)
    baseline = (
        F.sum(pre_campaign_weight * F.col("fatality")).over(country_window)
        / baseline_weight
    )
    return (
        weekly.cases_with_lagged_deaths(rates, lags)
        .filter((F.col("cases") > 0) & (F.col("deaths") >= 0))
        .groupBy("country_code", "lag_weeks", F.trunc("date", "month").alias("month"))
        .agg(log_fatality.alias("fatality"), F.sum("cases").alias("cases"))
        .withColumn("before_campaign", before_campaign)
        .withColumn("change", F.col("fatality") - baseline)
        .withColumn("weight", 1 / (variance + 1 / baseline_weight))
        .join(coverage, ["country_code", "month"])
        .join(_log_gdp_per_capita(rates, profiles), "country_code")
        .select(
            "lag_weeks",
            "country_code",
            "month",
            "change",
            "coverage",
            "wealth",
            "weight",
        )
        .dropna()
    )


def _residualize(panel: DataFrame) -> DataFrame:
    """Return the residuals of ``change`` and ``coverage`` after each successive adjustment."""
    columns = ("change", "coverage")
    period_keys = ["lag_weeks", "month"]

    def weighted_mean(term: str) -> Column:
        return F.expr(f"sum(weight * {term}) / sum(weight)")

    def cov_with_wealth(name: str) -> Column:
        return weighted_mean(f"{name} * wealth") - weighted_mean(name) * weighted_mean(
            "wealth"
        )

    wealth_variance = F.when(
        cov_with_wealth("wealth") > VARIANCE_TOLERANCE, cov_with_wealth("wealth")
    )
    period_fits = panel.groupBy(*period_keys).agg(
        *(weighted_mean(name).alias(f"mean_{name}") for name in (*columns, "wealth")),
        *(
            F.zeroifnull(cov_with_wealth(name) / wealth_variance).alias(f"slope_{name}")
            for name in columns
        ),
    )

    def build_residual_struct(adjustment: str) -> Column:
        residuals = (
            F.expr(ADJUSTMENTS[adjustment].format(x=name)).alias(name)
            for name in columns
        )
        return F.struct(F.lit(adjustment).alias("adjusted_for"), *residuals)

    exploded_residuals = F.inline(F.array(*map(build_residual_struct, ADJUSTMENTS)))
    return lookup(panel, period_fits, period_keys).select(
        "lag_weeks", "country_code", "weight", exploded_residuals
    )


def _reduction_pct(coefficient: Column) -> Column:
    return -100 * F.expm1(coefficient * COVERAGE_STEP)


def estimate(
    rates: DataFrame,
    shares: DataFrame,
    profiles: DataFrame,
    lags: Sequence[int] = LAGS_WEEKS,
) -> DataFrame:
    """Estimate the vaccination effect for each case-to-death lag and each adjustment.

    ``shares`` holds the weekly shares of fully vaccinated people. ``coefficient`` is the change in
    log deaths per case from 0% to 100% coverage, with standard errors clustered by country.
    ``reduction_pct`` is the reduction per 10 percentage points of coverage, with a 95% confidence
    interval.
    """
    residuals = _residualize(materialize(_build_panel(rates, shares, profiles, lags)))
    per_country = residuals.groupBy("lag_weeks", "adjusted_for", "country_code").agg(
        F.count("*").alias("months"),
        F.expr("sum(weight * coverage * change) AS xy"),
        F.expr("sum(weight * coverage * coverage) AS xx"),
    )
    xy = F.col("xy")
    xx = F.col("xx")
    num_countries = F.count("*")
    sum_xx = F.when(F.sum(xx) > VARIANCE_TOLERANCE, F.sum(xx))
    slope = F.sum(xy) / sum_xx
    sum_squared_scores = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    standard_error = (
        F.sqrt(
            F.abs(sum_squared_scores) * F.try_divide(num_countries, num_countries - 1)
        )
        / sum_xx
    )
    fit = per_country.groupBy("lag_weeks", "adjusted_for").agg(
        num_countries.alias("countries"),
        F.sum("months").alias("country_months"),
        slope.alias("coefficient"),
        standard_error.alias("standard_error"),
    )
    coefficient = F.col("coefficient")
    margin = Z_95 * F.col("standard_error")
    return fit.withColumns(
        {
            "reduction_pct": _reduction_pct(coefficient),
            "reduction_low_pct": _reduction_pct(coefficient + margin),
            "reduction_high_pct": _reduction_pct(coefficient - margin),
        }
    )
