"""Entry points that run the geospatial analyses on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from epistats.geo import maps, neighbours, outbreaks
from epistats.sources.inputs import Inputs


def nearest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's three nearest countries for peer comparison."""
    return neighbours.nearest_countries(Inputs(spark, data_dir).country_shapes())


def border_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that share a land border, based on their outlines."""
    return neighbours.find_borders(Inputs(spark, data_dir).country_shapes()).drop(
        "locality"
    )


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly clusters of bordering countries with a high case rate."""
    inputs = Inputs(spark, data_dir)
    return outbreaks.find_clusters(
        inputs.rates_stored(), neighbours.find_borders(inputs.country_shapes())
    )


def spread_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the land borders between each country and the nearest outbreak origin."""
    inputs = Inputs(spark, data_dir)
    return outbreaks.compute_spread_hops(
        inputs.rates_stored(), neighbours.find_borders(inputs.country_shapes())
    )


def neighbour_case_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's case rate with that of its bordering countries, by week."""
    inputs = Inputs(spark, data_dir)
    borders = neighbours.find_borders(inputs.country_shapes())
    return outbreaks.compute_neighbour_rates(inputs.rates_stored(), borders)


def latest_country_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest figures, reporting lag and centroid."""
    inputs = Inputs(spark, data_dir)
    return maps.get_latest_status(inputs.rates_stored(), inputs.country_shapes())


def map_grid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly cases at three grid resolutions for a zoomable heat map."""
    inputs = Inputs(spark, data_dir)
    return maps.aggregate_cases_by_cell(inputs.rates_stored(), inputs.country_shapes())
