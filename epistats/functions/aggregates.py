"""Aggregate expressions with defined results for empty and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(column) < F.max(column)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), correlation)
