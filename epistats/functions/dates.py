"""Helpers for the feed's week calendar and for timestamps independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_YEAR_WEEK = r"\A[12][0-9]{3}-[0-9]{1,2}\z"

# Consecutive weeks are 7 days apart, or up to 8 across a year boundary.
MAX_WEEK_STEP = 8


def week_date(year_week: Column) -> Column:
    """Convert a ``YYYY-WW`` label to 1 January plus that many weeks, or null if it is invalid.

    These are not ISO weeks: 2020-01 is 8 January 2020 and 2020-53 is 6 January 2021.
    """
    year = F.substring(year_week, 1, 4).try_cast("int")
    week = F.substring(year_week, 6, 2).try_cast("int")
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(year_week.rlike(VALID_YEAR_WEEK), F.date_add(year_start, week * 7))


def is_week_date(day: Column) -> Column:
    """Check whether :func:`week_date` can produce this date from its year or the previous one."""
    year_start = F.trunc(day, "year")
    prev_year_start = F.add_months(year_start, -12)
    return (F.datediff(day, year_start) % 7 == 0) | (
        F.datediff(day, prev_year_start) % 7 == 0
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def timestamp_text(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` as a string with six fractional digits.

    ``date_format`` would convert via the session time zone and shift times in a DST gap.
    """
    parts = F.split(moment.cast("string"), r"\.")
    fraction = F.coalesce(F.get(parts, 1), F.lit(""))
    return F.concat(parts[0], F.lit("."), F.rpad(fraction, 6, "0"))
