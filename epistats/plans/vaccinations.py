"""Aggregation of daily vaccination reports from location level to country level."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions import locations
from epistats.functions.aggregates import sum_or_zero
from epistats.functions.text import strip
from epistats.operators.keys import min_id_row_per_key
from epistats.schemas import DOSES, UNKNOWN_CODE, VACCINATION_MEASURES

COUNTRY_DAY = ("date", "prefix")
LOCATION_DAY = ("location_key", "date")
LATE_AFTER_DAYS = 14


def has_date_and_location() -> Column:
    """Return whether a report has a non-null date and location key."""
    return F.col("date").isNotNull() & F.col("location_key").isNotNull()


def delay_days() -> Column:
    """Return the number of calendar days from a report's ``date`` to its ``received_at``."""
    return F.datediff(F.col("received_at").cast("date"), "date")


def is_late() -> Column:
    """Return whether a report arrived more than two weeks after its date."""
    return delay_days() > LATE_AFTER_DAYS


def with_prefix(reports: DataFrame) -> DataFrame:
    """Filter to reports with a date and a location, and add their country ``prefix``."""
    return reports.filter(has_date_and_location()).withColumn(
        "prefix", locations.prefix("location_key")
    )


def with_country_code(df: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Look up ``country_code`` by ``prefix``; unmatched prefixes get ``UNKNOWN_CODE``, not null."""
    codes = iso_codes.select(
        F.col("iso2").alias("prefix"), strip("iso3").alias("country_code")
    )
    return df.join(codes, "prefix", "left").fillna(UNKNOWN_CODE, "country_code")


def measure_totals() -> list[Column]:
    """Return sum expressions for the six vaccination measures, treating nulls as 0."""
    return [sum_or_zero(name).alias(name) for name in VACCINATION_MEASURES]


def rollup(reports: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Sum all reports per prefix and day, double-counting regions whose country also reports."""
    totals = with_prefix(reports).groupBy(*COUNTRY_DAY).agg(*measure_totals())
    enriched = with_country_code(totals, iso_codes)
    return enriched.select(*COUNTRY_DAY, "country_code", *VACCINATION_MEASURES)


def top_level_rollup(reports: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Sum only the highest reporting level per prefix and day, to avoid double counting."""
    sums = (F.sum(name).alias(name) for name in VACCINATION_MEASURES)
    level_totals = (
        with_prefix(reports)
        .groupBy(*COUNTRY_DAY, locations.depth("location_key").alias("depth"))
        .agg(F.count("*").alias("row_count"), *sums)
    )
    enriched = with_country_code(
        min_id_row_per_key(level_totals, COUNTRY_DAY, "depth"), iso_codes
    )
    return enriched.select(
        *COUNTRY_DAY, "country_code", "depth", "row_count", *VACCINATION_MEASURES
    )


def filter_national_reports(
    reports: DataFrame, iso_codes: DataFrame, *aggs: Column
) -> DataFrame:
    """Filter to dated reports whose location key is a country prefix, and add ``country_code``.

    Keys deeper than any prefix are dropped at scan time. If ``aggs`` are given, the remaining rows
    are pre-aggregated per location and day, so a hot location can't skew the join.
    """
    (max_depth,) = iso_codes.agg(F.max(locations.depth("iso2"))).first()
    national = reports.filter(
        has_date_and_location() & (locations.depth("location_key") <= (max_depth or 0))
    )
    if aggs:
        national = national.groupBy("location_key", "date").agg(*aggs)
    codes = iso_codes.select("iso2", strip("iso3")).toDF("location_key", "country_code")
    return national.join(codes, "location_key")


def _reported_doses(reports: DataFrame) -> DataFrame:
    valid_reports = reports.filter(has_date_and_location() & F.col(DOSES).isNotNull())
    return valid_reports.select(*LOCATION_DAY, F.col(DOSES).alias("doses"))


def daily_doses(reports: DataFrame) -> DataFrame:
    """Sum ``doses`` per location and day, which also reduces a hot location to one row per day."""
    return (
        _reported_doses(reports)
        .groupBy(*LOCATION_DAY)
        .agg(F.sum("doses").alias("doses"))
    )


def daily_doses_by_country(reports: DataFrame, reports_per_task: int) -> DataFrame:
    """Return :func:`daily_doses` with ``prefix``, partitioned by country and day.

    Nearly every report is its own group, so task memory scales with row count. The partition count
    is therefore derived from the report count rather than file splits or compressed shuffle sizes.
    Hot locations are pre-aggregated per input split before the final aggregation.
    """
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(reports.count() / reports_per_task), parallelism)
    total_doses = F.sum("doses")
    return (
        _reported_doses(reports)
        .withColumn("split", F.spark_partition_id())
        .repartition(num_partitions, *LOCATION_DAY, "split")
        .groupBy(*LOCATION_DAY, "split")
        .agg(total_doses.alias("doses"))
        .withColumn("prefix", locations.prefix("location_key"))
        .repartition(num_partitions, *COUNTRY_DAY)
        .groupBy("prefix", *LOCATION_DAY)
        .agg(total_doses.alias("doses"))
    )


def with_child_doses(daily_df: DataFrame) -> DataFrame:
    """Return each location's ``own_doses`` and the ``child_doses`` of its direct ``children``.

    Either sum may be null. Each row is exploded into one for itself and one for its parent, so a
    single aggregation replaces a self-join. Both have the same ``prefix``, so the output of
    :func:`daily_doses_by_country` isn't shuffled again.
    """
    key = F.col("location_key")
    is_own = F.col("level") == 0
    self_and_parent = F.posexplode(F.array(key, locations.parent(key))).alias(
        "level", "location_key"
    )
    return (
        daily_df.select(*COUNTRY_DAY, "doses", self_and_parent)
        .filter(key.isNotNull())
        .groupBy("prefix", *LOCATION_DAY)
        .agg(
            F.sum(F.when(is_own, F.col("doses"))).alias("own_doses"),
            F.sum(F.when(~is_own, F.col("doses"))).alias("child_doses"),
            F.count_if(~is_own).alias("children"),
        )
        .drop("prefix")
    )
