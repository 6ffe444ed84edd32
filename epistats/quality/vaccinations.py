"""Data quality checks for the vaccination reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import locations
from epistats.functions.aggregates import sum_or_zero
from epistats.functions.numbers import percent
from epistats.operators.joins import lookup
from epistats.operators.ranking import exact_median
from epistats.plans.vaccinations import (
    with_child_doses,
    daily_doses_by_country,
    delay_days,
    is_late,
    has_date_and_location,
    with_country_code,
)
from epistats.runtime import materialize
from epistats.schemas import DOSES, VACCINATION_MEASURES, VACCINATION_REPORT

OUTLIER_FACTOR = 10.0
MIN_REPORTS_PER_MONTH = 7
REPORTS_PER_TASK = 2**19


def summarize_feed_health(reports: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Count undated, duplicate, negative and late reports per location prefix.

    Rows are pre-aggregated by report and then by location to avoid skew from a high-volume
    country.
    """
    row_count = F.col("copies")
    has_negative = F.least(*VACCINATION_MEASURES) < 0
    max_delay = F.max("max_delay_days").alias("max_delay_days")
    per_report = reports.groupBy(*VACCINATION_REPORT).agg(
        F.count("*").alias("copies"),
        F.count_if(is_late()).alias("late_copies"),
        F.max(delay_days()).alias("max_delay_days"),
    )
    metrics = {
        "undated_rows": F.when(F.col("date").isNull(), row_count),
        "repeated_rows": row_count - 1,
        "negative_rows": F.when(has_negative, row_count),
        "late_rows": F.col("late_copies"),
    }
    per_location = per_report.groupBy("location_key").agg(
        F.sum(row_count).alias("copies"),
        *(sum_or_zero(expr).alias(name) for name, expr in metrics.items()),
        max_delay,
    )
    per_prefix = per_location.groupBy(
        locations.prefix("location_key").alias("prefix")
    ).agg(
        F.sum(row_count).alias("row_count"),
        F.count("location_key").alias("locations"),
        *(F.sum(name).alias(name) for name in metrics),
        max_delay,
    )
    with_codes = with_country_code(per_prefix, iso_codes)
    return with_codes.select("prefix", "country_code", *per_prefix.columns[1:])


def find_outliers(
    reports: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_reports: int = MIN_REPORTS_PER_MONTH,
) -> DataFrame:
    """List the reports whose doses exceed ``factor`` times their location's monthly median.

    A month can only contain an outlier if its maximum exceeds ``factor`` times its minimum. This
    cheap prefilter leaves only a few months that need an exact median.
    """
    group_keys = ["location_key", "month"]
    doses = F.col("doses")
    positive = reports.filter(has_date_and_location() & (F.col(DOSES) > 0)).select(
        "location_key",
        "date",
        "received_at",
        F.col(DOSES).alias("doses"),
        F.trunc("date", "month").alias("month"),
    )
    is_candidate = (F.count("*") >= min_reports) & (
        F.max(doses) > factor * F.min(doses)
    )
    candidate_groups = materialize(
        positive.groupBy(*group_keys).agg(is_candidate.alias("uneven")).filter("uneven")
    )
    candidates = materialize(
        lookup(positive, candidate_groups, group_keys, "left_semi")
    )
    medians = exact_median(candidates, group_keys, "doses", "median_doses")
    with_medians = lookup(candidates, medians, group_keys, "inner")
    return with_medians.filter(doses > factor * F.col("median_doses")).drop("month")


def find_hierarchy_mismatches(
    reports: DataFrame, reports_per_task: int = REPORTS_PER_TASK
) -> DataFrame:
    """List the days on which a location's doses differ from the total of its direct subdivisions.

    ``reports_per_task`` limits memory use per task and has no effect on the result.
    """
    daily_doses = daily_doses_by_country(reports, reports_per_task)
    difference = F.col("own_doses") - F.col("child_doses")
    comparison = with_child_doses(daily_doses).withColumn("difference", difference)
    return comparison.filter(F.col("difference") != 0)


def summarize_reporting_delays(reports: DataFrame) -> DataFrame:
    """Return the cumulative percentage of reports received, per month and delay in days.

    This indicates when a day's data can be considered final.
    """
    month_window = Window.partitionBy("month")
    cumulative_reports = F.sum("reports").over(month_window.orderBy("delay_days"))
    return (
        reports.filter(has_date_and_location())
        .groupBy(
            F.trunc("date", "month").alias("month"), delay_days().alias("delay_days")
        )
        .agg(F.count("*").alias("reports"))
        .withColumn(
            "arrived_pct",
            percent(cumulative_reports, F.sum("reports").over(month_window)),
        )
    )
