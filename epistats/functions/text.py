"""String cleaning helpers for names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def strip_columns(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that strips whitespace from the given columns."""
    return {col_name: strip(col_name) for col_name in col_names}
