"""National vaccination metrics joined with weekly cases and population."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.numbers import multiply_exact, percent
from epistats.operators.joins import as_of_join, trailing_join
from epistats.plans import weekly
from epistats.plans.rates import WEEK_KEY
from epistats.plans.vaccinations import filter_national_reports
from epistats.schemas import FULLY_VACCINATED, VACCINATED

MILESTONES_PCT = (10, 25, 50, 70)

# Maps each weekly total column to the daily measure it sums.
WEEKLY_TOTALS = {
    "persons_vaccinated": "new_persons_vaccinated",
    "persons_fully_vaccinated": "new_persons_fully_vaccinated",
    "doses_administered": "new_vaccine_doses_administered",
}


def _aggregate_national_daily(
    reports: DataFrame,
    iso_codes: DataFrame,
    agg_func: Callable[[str], Column],
    *measures: str
) -> DataFrame:
    """Aggregate national measures per day, first by location prefix and then by country code."""
    agg_exprs = [agg_func(name).alias(name) for name in measures]
    return (
        filter_national_reports(reports, iso_codes, *agg_exprs)
        .groupBy(*WEEK_KEY)
        .agg(*agg_exprs)
    )


def weekly_vaccinations(
    rates: DataFrame, reports: DataFrame, iso_codes: DataFrame
) -> DataFrame:
    """Join weekly cases with vaccination totals for the seven days ending on each week's date."""
    weekly_cases = weekly.cases(rates).select(*WEEK_KEY, "weekly_count")
    daily_totals = _aggregate_national_daily(
        reports, iso_codes, F.sum, *WEEKLY_TOTALS.values()
    )
    daily_reports = daily_totals.withColumn("reported", F.lit(True))
    agg_exprs = {"days_reported": F.count("reported")}
    agg_exprs |= {name: F.sum(measure) for name, measure in WEEKLY_TOTALS.items()}
    joined = trailing_join(
        weekly_cases, daily_reports, ["country_code"], agg_exprs, days=7
    )
    return joined.withColumn("days_reported", F.col("days_reported").cast("int"))


def join_weekly_coverage(
    rates: DataFrame, reports: DataFrame, iso_codes: DataFrame
) -> DataFrame:
    """Join each week with the latest fully vaccinated percentage reported as of that date."""
    measure = F.col(FULLY_VACCINATED)
    weekly_cases = weekly.cases(rates).select(*WEEK_KEY, "rate_14_day", "population")
    daily_max = _aggregate_national_daily(
        reports.filter(measure.isNotNull()), iso_codes, F.max, FULLY_VACCINATED
    )
    daily_reports = daily_max.select(
        *WEEK_KEY, F.col("date").alias("reported_on"), measure.alias("fully_vaccinated")
    )
    coverage_pct = percent(F.col("fully_vaccinated"), F.col("population"))
    joined = as_of_join(weekly_cases, daily_reports, ["country_code"])
    return joined.withColumn("coverage_pct", coverage_pct).drop("population")


def milestones(
    rates: DataFrame,
    reports: DataFrame,
    iso_codes: DataFrame,
    thresholds_pct: Sequence[int] = MILESTONES_PCT,
) -> DataFrame:
    """Find the first date each country's reported vaccination coverage reached each threshold."""
    daily_max = _aggregate_national_daily(
        reports.filter(F.col(VACCINATED) > 0), iso_codes, F.max, VACCINATED
    )

    def build_milestone(threshold_pct: int) -> Column:
        is_reached = multiply_exact(VACCINATED, 100) >= multiply_exact(
            "population", threshold_pct
        )
        reached_on = F.min(F.when(is_reached, F.col("date")))
        return F.struct(
            F.lit(threshold_pct).alias("milestone_pct"),
            reached_on.alias("reached_on"),
            F.datediff(reached_on, F.min("date")).alias("days_taken"),
        )

    return (
        daily_max.join(weekly.get_populations(rates), "country_code")
        .groupBy("country_code")
        .agg(F.array(*map(build_milestone, thresholds_pct)).alias("milestones"))
        .select("country_code", F.inline_outer("milestones"))
    )
