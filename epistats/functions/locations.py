"""Helpers for location keys: a country prefix followed by subdivisions, such as ``HR_DU_008``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "_"


def prefix(key: Column | str) -> Column:
    """Return the country prefix of a key."""
    return F.substring_index(key, SEPARATOR, 1)


def depth(key: Column | str) -> Column:
    """Count the levels below the country; a national key has depth 0."""
    return F.length(key) - F.length(F.replace(key, F.lit(SEPARATOR)))


def parent(key: Column | str) -> Column:
    """Return the parent key, or null for a national key."""
    last_level = F.substring_index(key, SEPARATOR, -1)
    parent_key = F.left(key, F.length(key) - F.length(last_level) - 1)
    return F.when(F.contains(key, F.lit(SEPARATOR)), parent_key)


def path_from_country(key: Column | str) -> Column:
    """List a key's ancestors from the country down, ending with the key itself."""
    levels = F.split(key, SEPARATOR)
    return F.transform(
        levels, lambda _, i: F.array_join(F.slice(levels, 1, i + 1), SEPARATOR)
    )
