"""Query entry points that fit and apply the models on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from epistats.models import forecast, nowcast, profiles, uptake, vaccine_effect
from epistats.models.peer_groups import assign_peer_groups
from epistats.plans.profiles import with_burden
from epistats.schemas import FULLY_VACCINATED, VACCINATED
from epistats.sources.inputs import Inputs


def _load_weekly_shares(inputs: Inputs, measure: str) -> DataFrame:
    reports = inputs.vaccinations()
    iso_codes = inputs.iso_codes()
    return uptake.compute_weekly_shares(
        inputs.rates_stored(), reports, iso_codes, measure
    )


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-week-ahead case forecast and apply it to the weeks after the training period."""
    return forecast.weekly_cases(Inputs(spark, data_dir).rates_stored())


def predict_case_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a country's cases rise by at least 25% in the next week."""
    return forecast.surges(Inputs(spark, data_dir).rates_stored())


def nowcast_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final counts for recent weeks from their initial reports and past revisions."""
    return nowcast.estimate_final_counts(Inputs(spark, data_dir).feed_records())


def impute_profile_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GDP per capita from the other profile measures."""
    return profiles.impute_gdp(Inputs(spark, data_dir).country_profiles())


def cluster_country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four peer groups with similar profiles."""
    return assign_peer_groups(Inputs(spark, data_dir).country_profiles())


def regress_cases_on_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress cases per 100,000 people on GDP per capita and population density."""
    inputs = Inputs(spark, data_dir)
    return profiles.regress_burden(
        with_burden(inputs.rates_stored(), inputs.country_profiles())
    )


def project_vaccination_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country's vaccination coverage ceiling and the date coverage reaches 70%."""
    return uptake.project_uptake(
        _load_weekly_shares(Inputs(spark, data_dir), VACCINATED)
    )


def estimate_vaccination_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of coverage on deaths per case, adjusted for country, season and GDP."""
    inputs = Inputs(spark, data_dir)
    shares = _load_weekly_shares(inputs, FULLY_VACCINATED)
    return vaccine_effect.estimate(
        inputs.rates_stored(), shares, inputs.country_profiles()
    )
