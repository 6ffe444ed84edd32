"""Uniqueness check for the wide table's upsert key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(view: DataFrame) -> DataFrame:
    """List the upsert keys that occur more than once, with their ``count``."""
    return (
        view.groupBy("date", "indicator", "country_code")
        .count()
        .filter(F.col("count") > 1)
    )
