"""Case burden analysed by GDP per capita and other country profile measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.aggregates import pearson
from epistats.operators.ranking import quantile_bucket, exact_median, with_position
from epistats.schemas import PROFILE_MEASURES

MIN_COUNTRIES = 3


def summarise_burden_by_quintile(countries: DataFrame) -> DataFrame:
    """Summarise countries' case burden by GDP per capita quintile."""
    with_gdp = countries.filter(F.col("gpd_per_capita") > 0)
    ranked = with_position(
        with_gdp.select("country", "gpd_per_capita", "burden"),
        ["gpd_per_capita", "country"],
    )
    bucketed = ranked.withColumn("quintile", quantile_bucket(5) + 1)
    summary = bucketed.groupBy("quintile").agg(
        F.count("*").alias("countries"),
        F.min("gpd_per_capita").alias("min_gdp"),
        F.max("gpd_per_capita").alias("max_gdp"),
        F.avg("burden").alias("mean_burden"),
    )
    return summary.join(
        exact_median(bucketed, ["quintile"], "burden", "median_burden"), "quintile"
    )


def compute_burden_correlations(countries: DataFrame) -> DataFrame:
    """Correlate case burden with each profile measure, skipping countries missing that measure."""
    unpivoted = countries.unpivot("burden", list(PROFILE_MEASURES), "measure", "value")
    non_null_count = F.count("value")
    correlation = F.when(
        non_null_count >= MIN_COUNTRIES, pearson(F.col("value"), F.col("burden"))
    )
    all_measures = countries.sparkSession.range(1).select(
        F.explode(F.lit(list(PROFILE_MEASURES))).alias("measure")
    )
    return (
        unpivoted.unionByName(all_measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(non_null_count.alias("countries"), correlation.alias("correlation"))
    )
