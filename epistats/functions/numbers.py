"""Numeric parsers for untrusted text, and ratio helpers. Invalid values yield null, not errors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
PADDED_DECIMAL_PATTERN = (
    r"\A\p{IsWhite_Space}*(-?[0-9]+([.,][0-9]+)?)\p{IsWhite_Space}*\z"
)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string, with no exponent or thousands separators, as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_part(text: Column) -> Column:
    """Parse the integer part of a plain decimal string as a bigint, with full 64-bit precision."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point, ignoring surrounding whitespace."""
    number = F.regexp_extract(text, PADDED_DECIMAL_PATTERN, 1)
    return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")


def _from_variant(
    value: Column, data_type: str, parse_text: Callable[[Column], Column]
) -> Column:
    variant_type = F.schema_of_variant(value)
    return F.when(
        ~variant_type.isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    ).when(variant_type == "STRING", parse_text(value.cast("string")))


def parse_json_number(value: Column) -> Column:
    """Parse a variant containing a JSON number or a plain decimal string as a double."""
    return _from_variant(value, "double", parse_decimal)


def parse_json_integer(value: Column) -> Column:
    """Parse a variant like :func:`parse_json_number`, but as a bigint truncated toward zero."""
    return _from_variant(value, "bigint", parse_whole_part)


def truncate_count(col_name: str) -> Column:
    """Truncate a reported count toward zero, defaulting to 0 if it is null or cannot be cast."""
    return F.coalesce(F.col(col_name).try_cast("bigint"), F.lit(0))


def multiply_exact(col_name: str, factor: int) -> Column:
    """Multiply a bigint column without overflow, for comparing ratios exactly."""
    return F.col(col_name).cast("decimal(19,0)") * factor


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return F.when(total > 0, part * 100.0 / total)


def per_100k(count: Column, population: Column) -> Column:
    """Return the count per 100,000 people, or null if the population is not positive."""
    return F.when(population > 0, count * 100_000.0 / population)
