"""Parsers for the vaccination feed, whose CSV columns vary from file to file.

Spark's CSV reader binds columns by position and uses a single header for all files, so the files
are parsed with SQL functions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats import schemas
from epistats.functions.numbers import parse_whole_part
from epistats.operators.joins import lookup
from epistats.runtime import materialize

BYTE_ORDER_MARK = "\ufeff"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIELD_AFTER_COMMA = r',((?:"[^"]*+")*+[^,]*+)'


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA)
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _with_header_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count (``width``) and 1-based report column positions (``places``)."""
    column_names = F.lit(list(schemas.VACCINATION_REPORT))
    positions = F.transform(
        column_names, lambda name: F.array_position("header", name).cast("int")
    )
    with_header = df.withColumn("header", _split_fields(header))
    return with_header.withColumns(
        {"width": F.size("header"), "places": positions}
    ).drop("header")


def _parse_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each ``line`` into typed columns using its header layout.

    If the field count differs from the header's, the raw line is stored in ``malformed``.
    """

    def get_field(name: str) -> Column:
        return F.get(
            "fields", F.col("places")[list(schemas.VACCINATION_REPORT).index(name)] - 1
        )

    raw_date = get_field("date")
    has_expected_width = F.size("fields").eqNullSafe(F.col("width"))
    return lines.withColumn("fields", _split_fields(F.col("line"))).select(
        *passthrough_cols,
        F.when(~has_expected_width, F.col("line")).alias("malformed"),
        F.when(raw_date.rlike(ISO_DATE), raw_date.try_cast("date")).alias("date"),
        F.nullif(get_field("location_key"), F.lit("")).alias("location_key"),
        *(
            parse_whole_part(get_field(name)).alias(name)
            for name in schemas.VACCINATION_MEASURES
        ),
    )


def parse_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each data line using its file's header, preserving the file's ``passthrough_cols``."""
    file_cols = ("file_id", *passthrough_cols)
    text = F.regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", "")
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    exploded = _with_header_layout(
        files.select(*file_cols, lines.alias("lines")), F.get("lines", 0)
    ).select(
        *file_cols, "width", "places", F.posexplode_outer("lines").alias("pos", "line")
    )
    return _parse_fields(exploded.filter(F.col("pos") > 0), *file_cols, "pos")


def parse_split_lines(lines: DataFrame) -> DataFrame:
    """Parse files too large for a single task, given as rows of ``file_path`` and ``line``.

    The lines are unordered, so a header is identified by the column name ``location_key``.
    """
    is_header = F.col("line").contains("location_key")
    headers = (
        lines.filter(is_header).groupBy("file_path").agg(F.min("line").alias("line"))
    )
    layouts = materialize(_with_header_layout(headers, F.col("line")).drop("line"))
    data_lines = lookup(
        lines.filter(~is_header & (F.col("line") != "")), layouts, ["file_path"]
    )
    return _parse_fields(data_lines, *lines.drop("line").columns)


def reports(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines as typed reports, with their ``file_id`` and ``pos``."""
    return lines.filter(F.col("malformed").isNull()).drop("malformed")


def rejects(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that :func:`reports` filters out, with a rejection ``reason``."""
    return lines.filter(F.col("malformed").isNotNull()).select(
        "file_id",
        "pos",
        F.col("malformed").alias("line"),
        F.lit("wrong_field_count").alias("reason"),
    )
