"""Analyses of outbreak spread across land borders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.operators.graph import connected_components, shortest_hops_from
from epistats.operators.joins import lookup
from epistats.plans import weekly
from epistats.plans.rates import WEEK_KEY
from epistats.runtime import materialize

HOTSPOT_RATE_THRESHOLD = 150.0
ONSET_RATE = 50.0
LAST_ORIGIN_DATE = date(2020, 3, 11)


def _country_week_node_id(code_col: str) -> Column:
    """Build a node ID prefixed with the date, so nodes from the same week sort together."""
    return F.concat_ws(" ", F.unix_date("date"), code_col)


def find_clusters(
    rates: DataFrame, borders: DataFrame, min_rate: float = HOTSPOT_RATE_THRESHOLD
) -> DataFrame:
    """Find weekly clusters of bordering countries with a 14-day case rate of at least ``min_rate``.

    All weeks form one graph, so no single week or large cluster has to fit in one task.
    """
    hotspots = materialize(
        weekly.cases(rates)
        .filter(F.col("rate_14_day") >= min_rate)
        .select("date", "country_code", "weekly_count")
    )
    neighbour_hotspots = hotspots.select(
        "date", F.col("country_code").alias("neighbour_code")
    )
    hotspot_pairs = hotspots.join(borders, "country_code").join(
        neighbour_hotspots, ["date", "neighbour_code"]
    )
    edges = hotspot_pairs.select(
        _country_week_node_id("country_code").alias("source"),
        _country_week_node_id("neighbour_code").alias("target"),
    )
    members = (
        hotspots.withColumn("node", _country_week_node_id("country_code"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("country_code").alias("cluster_code"),
        F.count("*").alias("cluster_size"),
        F.sum("weekly_count").alias("cluster_cases"),
    )
    members_with_stats = lookup(
        members.select("date", "country_code", "component"),
        cluster_stats,
        ["component"],
    )
    return members_with_stats.drop("component")


def compute_spread_hops(
    rates: DataFrame,
    borders: DataFrame,
    onset_rate: float = ONSET_RATE,
    last_origin_date: date = LAST_ORIGIN_DATE,
) -> DataFrame:
    """Return each country's onset date and its border hop count from the nearest outbreak origin."""
    onset_date = F.min(F.when(F.col("rate_14_day") >= onset_rate, F.col("date"))).alias(
        "onset_date"
    )
    onsets = materialize(weekly.cases(rates).groupBy("country_code").agg(onset_date))
    origins = onsets.filter(F.col("onset_date") <= last_origin_date)
    edges = borders.selectExpr(
        "country_code AS source", "neighbour_code AS target", "locality"
    )
    hop_counts = shortest_hops_from(origins.selectExpr("country_code AS node"), edges)
    return onsets.join(
        hop_counts.toDF("country_code", "hops", "origin_code"), "country_code", "left"
    )


def compute_neighbour_rates(rates: DataFrame, borders: DataFrame) -> DataFrame:
    """Return each country's 14-day case rate and the population-weighted rate of its neighbours.

    ``neighbours`` counts bordering countries with a rate and a positive population that week. If
    there are none, as for an island, ``neighbour_rate`` is null.
    """
    rate = F.col("rate_14_day")
    population = F.col("population")
    cases_with_rate = weekly.cases(rates).filter(rate.isNotNull())
    weekly_rates = materialize(cases_with_rate.select(*WEEK_KEY, rate, population))
    neighbour_rates = weekly_rates.filter(population > 0).withColumnRenamed(
        "country_code", "neighbour_code"
    )
    border_pairs = materialize(borders.select("country_code", "neighbour_code"))
    neighbour_stats = (
        lookup(border_pairs, neighbour_rates, ["neighbour_code"], "inner")
        .groupBy(*WEEK_KEY)
        .agg(
            F.count("*").alias("neighbours"),
            (F.sum(rate * population) / F.sum(population)).alias("neighbour_rate"),
        )
    )
    return (
        weekly_rates.drop("population")
        .join(neighbour_stats, list(WEEK_KEY), "left")
        .fillna(0, "neighbours")
    )
