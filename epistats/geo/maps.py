"""Map layers for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.numbers import per_100k
from epistats.functions.text import strip
from epistats.operators.keys import first_per_key
from epistats.plans import weekly
from epistats.plans.centroids import country_points
from epistats.schemas import COUNTS

CELL_SIZES = (1, 5, 30)


def get_latest_status(rates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the latest record per series, with its centroid and lag behind the latest date overall."""
    latest_records = first_per_key(
        weekly.filter_coded_rows(rates), weekly.SERIES_KEY, [F.desc("date"), "row_id"]
    )
    status = latest_records.select(
        *weekly.SERIES_KEY,
        strip("country").alias("country"),
        "date",
        *COUNTS,
        "rate_14_day",
        F.datediff(weekly.latest_date(rates), "date").alias("days_behind"),
    )
    return status.join(country_points(shapes), "country_code", "left")


def _cell_edge(coordinate_col: str) -> Column:
    cell_size = F.col("cell_size")
    return (F.floor(F.col(coordinate_col) / cell_size) * cell_size).cast("int")


def aggregate_cases_by_cell(
    rates: DataFrame, shapes: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES
) -> DataFrame:
    """Sum weekly cases per grid cell at each zoom level, assigning countries to cells by centroid."""
    weekly_cases = weekly.cases(rates).filter(F.col("population") > 0)
    total_cases = F.sum("weekly_count")
    total_population = F.sum("population")
    return (
        weekly_cases.join(country_points(shapes), "country_code")
        .withColumn("cell_size", F.explode(F.lit(list(cell_sizes))))
        .withColumn("cell_long", _cell_edge("country_long"))
        .withColumn("cell_lat", _cell_edge("country_lat"))
        .groupBy("cell_size", "cell_long", "cell_lat", "date")
        .agg(
            F.count("*").alias("countries"),
            total_cases.alias("weekly_count"),
            total_population.alias("population"),
            per_100k(total_cases, total_population).alias("cases_per_100k"),
        )
    )
