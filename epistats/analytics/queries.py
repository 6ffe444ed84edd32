"""Analytics queries that run against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from epistats.analytics import cases, coverage, locations, sketches, wealth
from epistats.plans.profiles import with_burden
from epistats.sources.inputs import Inputs


def _load_vaccination_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    inputs = Inputs(spark, data_dir)
    return inputs.rates_stored(), inputs.vaccinations(), inputs.iso_codes()


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth and the four-week mean of cases and deaths per country."""
    return cases.growth(Inputs(spark, data_dir).rates_stored())


def repair_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downward corrections to earlier weeks so that cumulative counts never decrease."""
    return cases.enforce_monotonic_totals(Inputs(spark, data_dir).rates_stored())


def case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases and deaths with the case fatality rate as a percentage."""
    return cases.fatality(Inputs(spark, data_dir).rates_stored())


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's cases with its deaths zero to four weeks later."""
    return cases.correlate_lagged_deaths(Inputs(spark, data_dir).rates_stored())


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's epidemic waves, with start, end, peak and total cases."""
    return cases.detect_waves(Inputs(spark, data_dir).rates_stored())


def continent_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by continent and month, with subtotals."""
    return cases.continent_month_totals(Inputs(spark, data_dir).rates_stored())


def weekly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by case rate for each continent and week."""
    return cases.rank_countries_by_week(Inputs(spark, data_dir).rates_stored())


def doses_7_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean and running total of doses per location."""
    return locations.compute_rolling_doses(Inputs(spark, data_dir).vaccinations())


def fill_daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing days in each location's series of vaccinated persons."""
    return locations.forward_fill_vaccinated_persons(
        Inputs(spark, data_dir).vaccinations()
    )


def complete_location_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing national and regional doses by rolling up their subdivisions."""
    return locations.roll_up_doses(Inputs(spark, data_dir).vaccinations())


def join_weekly_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly cases with weekly vaccination totals."""
    return coverage.weekly_vaccinations(*_load_vaccination_inputs(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known fully vaccinated percentage for each country and week."""
    return coverage.join_weekly_coverage(*_load_vaccination_inputs(spark, data_dir))


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each country first reached 10, 25, 50 and 70 percent vaccination coverage."""
    return coverage.milestones(*_load_vaccination_inputs(spark, data_dir))


def outcomes_by_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries' cases per 100,000 people across GDP per capita quintiles."""
    inputs = Inputs(spark, data_dir)
    return wealth.summarise_burden_by_quintile(
        with_burden(inputs.rates_stored(), inputs.country_profiles())
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each profile measure with cases per 100,000 people."""
    inputs = Inputs(spark, data_dir)
    return wealth.compute_burden_correlations(
        with_burden(inputs.rates_stored(), inputs.country_profiles())
    )


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations, countries and location-days in the vaccination reports."""
    return sketches.estimate_distinct_locations(Inputs(spark, data_dir).vaccinations())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of 14-day rates for dashboard bands and colour scales."""
    return sketches.estimate_rate_quantiles(Inputs(spark, data_dir).rates_stored())


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries that account for a large share of rows in the vaccination feed."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).vaccinations())
