"""Nowcasts of final weekly counts from incomplete initial reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.plans import weekly
from epistats.plans.history import get_first_and_latest_counts
from epistats.runtime import materialize
from epistats.schemas import CASES

TRAIN_END_DATE = date(2021, 8, 13)
MAX_REPORT_DELAY_DAYS = 7

# Weight of the global prior, in equivalent weeks of a country's own history.
PRIOR_WEEKS = 0.1


def _age_in_days(timestamp_col: str) -> Column:
    return F.datediff(F.col(timestamp_col).cast("date"), "date")


def estimate_final_counts(
    records: DataFrame, learn_until: date = TRAIN_END_DATE
) -> DataFrame:
    """Estimate the final count of each promptly reported week after ``learn_until``.

    Initial underreporting tends to be consistent within a country, so each first count is scaled
    by the country's median revision ratio in earlier weeks. The ratio is shrunk slightly toward
    the global average, which is also the fallback for countries with no history.
    """
    reported = weekly.filter_coded_rows(records, [CASES]).filter(
        F.col("weekly_count") > 0
    )
    timely_reports = get_first_and_latest_counts(reported, "weekly_count").filter(
        _age_in_days("first_seen") <= MAX_REPORT_DELAY_DAYS
    )
    is_training = (F.col("date") <= learn_until) & (
        _age_in_days("last_seen") > MAX_REPORT_DELAY_DAYS
    )
    log_ratio = F.when(is_training, F.log("latest_count") - F.log("first_count"))
    country_window = Window.partitionBy("country_code")
    revision_stats = {
        "habit": F.median(log_ratio).over(country_window),
        "weeks": F.count(log_ratio).over(country_window),
    }
    weekly_df = materialize(timely_reports.withColumns(revision_stats))

    global_prior = F.zeroifnull(
        weekly_df.filter(is_training).agg(F.avg("habit")).scalar()
    )
    weighted_sum = F.col("weeks") * F.zeroifnull("habit") + PRIOR_WEEKS * global_prior
    predicted = F.col("first_count") * F.exp(
        weighted_sum / (F.col("weeks") + PRIOR_WEEKS)
    )
    return weekly_df.filter(F.col("date") > learn_until).select(
        "country_code",
        "date",
        "first_count",
        "latest_count",
        predicted.alias("predicted_count"),
    )
