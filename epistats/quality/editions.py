"""Compare two editions of the country profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.text import strip
from epistats.plans.profiles import with_numeric_measures

COMPARED_COLUMNS = sorted(schemas.PROFILES.keys() - {"country"})


def _aggregate_by_country(profiles: DataFrame, edition: str) -> DataFrame:
    named_profiles = with_numeric_measures(profiles).filter(F.col("country") != "")
    return named_profiles.groupBy("country").agg(
        F.min_by(F.struct(*COMPARED_COLUMNS), "profile_id").alias(edition),
        F.count("*").alias(f"{edition}_profiles"),
    )


def diff_editions(old: DataFrame, new: DataFrame, rates: DataFrame) -> DataFrame:
    """Classify each country as added, removed, changed or unchanged, and count its weekly rows.

    Only a country's first profile in each edition is compared. Measures are compared numerically,
    so differences in padding or decimal separator are ignored.
    """
    before, after = F.col("old"), F.col("new")
    diff_exprs = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    )
    changed_columns = F.concat_ws(",", *diff_exprs)
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    row_counts = rates.groupBy(strip("country").alias("country")).agg(
        F.count("*").alias("weekly_rows")
    )
    joined = _aggregate_by_country(old, "old").join(
        _aggregate_by_country(new, "new"), "country", "full"
    )
    diff = joined.withColumn("change", change_type).select(
        "country",
        "change",
        F.when(F.col("change") == "changed", changed_columns).alias("changed_columns"),
        "old_profiles",
        "new_profiles",
    )
    return diff.join(row_counts, "country", "left").fillna(0)
