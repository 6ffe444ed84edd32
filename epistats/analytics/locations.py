"""Daily vaccination series per location.

Reports are first aggregated to one row per location and day, which bounds window partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.locations import parent, path_from_country
from epistats.plans.vaccinations import daily_doses, has_date_and_location
from epistats.schemas import VACCINATED

LOCATION_DATE_KEYS = ["location_key", "date"]


def compute_rolling_doses(reports: DataFrame, window_days: int = 7) -> DataFrame:
    """Return daily doses with a rolling mean over reported days and a running total."""
    location_window = Window.partitionBy("location_key").orderBy(F.unix_date("date"))
    rolling_window = location_window.rangeBetween(1 - window_days, 0)
    return daily_doses(reports).withColumns(
        {
            "days_reported": F.count("*").over(rolling_window).cast("int"),
            "average_doses": F.avg("doses").over(rolling_window),
            "running_doses": F.sum("doses").over(location_window),
        }
    )


def forward_fill_vaccinated_persons(reports: DataFrame) -> DataFrame:
    """Forward-fill each location's count of vaccinated persons for the days between reports."""
    daily_max = (
        reports.filter(has_date_and_location() & F.col(VACCINATED).isNotNull())
        .groupBy("location_key", F.col("date").alias("reported_on"))
        .agg(F.max(VACCINATED).alias(VACCINATED))
    )
    location_window = Window.partitionBy("location_key").orderBy("reported_on")
    next_date = F.lead("reported_on").over(location_window)
    intervals = daily_max.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "reported_on")
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("until", "reported_on"))
    exploded = intervals.withColumn("age", F.explode(day_offsets))
    return exploded.select(
        "location_key",
        F.date_add("reported_on", "age").alias("date"),
        VACCINATED,
        "reported_on",
        (F.col("age") > 0).alias("carried"),
    )


def roll_up_doses(reports: DataFrame) -> DataFrame:
    """Return daily doses for every location that reported or has a subdivision that did.

    Doses roll up the hierarchy, stopping below the first ancestor with its own report. To avoid one
    job per level, each non-reporting parent's child total is exploded to all its ancestors at once.
    """
    reported = daily_doses(reports)
    missing_parents = (
        reported.groupBy(parent("location_key").alias("location_key"), "date")
        .agg(F.sum("doses").alias("below"))
        .join(reported, LOCATION_DATE_KEYS, "left")
        .filter(F.col("doses").isNull())
    )
    path = F.posexplode(path_from_country("location_key")).alias(
        "level", "location_key"
    )
    ancestors = missing_parents.select(
        F.col("location_key").alias("start"), "date", "below", path
    )
    bottom_up_window = Window.partitionBy("start", "date").orderBy(F.desc("level"))
    derived = (
        ancestors.join(reported, LOCATION_DATE_KEYS, "left")
        .withColumn("reports_met", F.count("doses").over(bottom_up_window))
        .filter(F.col("reports_met") == 0)
        .groupBy(*LOCATION_DATE_KEYS)
        .agg(F.sum("below").alias("doses"))
    )
    directly_reported = reported.withColumn("derived", F.lit(False))
    return directly_reported.unionByName(derived.withColumn("derived", F.lit(True)))
