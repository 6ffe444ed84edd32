"""Readers that load downloaded files with the same columns as the Parquet inputs.

``folder`` must be a fully qualified URI. All subfolders are read recursively, regardless of name.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from epistats import schemas
from epistats.sources.json_documents import parse_json_strict
from epistats.sources.vaccination_feed import BYTE_ORDER_MARK, parse_split_lines

# Kosovo's user-assigned codes, which the feeds use although ISO 3166-1 doesn't list them.
EXTRA_ISO_CODES = [("XK", "XKX")]


def _to_utc(timestamp_col: str) -> Column:
    since_epoch = F.unix_micros(timestamp_col) * F.expr("INTERVAL 1 MICROSECOND")
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def archives(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read whole files as binary, using the modification time as ``fetched_at``.

    The ID is a hash of the file's relative path and content, so new content under an existing name
    gets a new ID, while moving the whole folder leaves IDs unchanged.
    """
    binary_reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    relative_path = F.substr("path", F.lit(len(folder) + 1))
    return binary_reader.load(folder, recursiveFileLookup=True).select(
        F.xxhash64(relative_path, "content").alias("archive_id"),
        _to_utc("modificationTime").alias("fetched_at"),
        "content",
    )


def documents(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read whole files as UTF-8 text."""
    return archives(reader, folder).select(
        F.col("archive_id").alias("file_id"),
        "fetched_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def vaccination_lines(reader: DataFrameReader, folder: str) -> DataFrame:
    """Read CSV files of any size, using each file's own header.

    Lines with the wrong field count are captured in ``malformed``.
    """
    received_at = _to_utc("_metadata.file_modification_time").alias("received_at")
    lines_df = reader.text(folder, recursiveFileLookup=True)
    return parse_split_lines(
        lines_df.select("_metadata.file_path", received_at, lines_df[0].alias("line"))
    )


def shapes(reader: DataFrameReader, folder: str) -> DataFrame:
    """Read GeoJSON feature collections whose features have an ``iso_a3`` property.

    An invalid file produces a single row with null geometry, which is quarantined on load.
    """
    schema = "struct<features array<struct<properties struct<iso_a3 string>, geometry string>>>"
    collection = parse_json_strict(F.ltrim("body", F.lit(BYTE_ORDER_MARK)), schema)
    features_df = documents(reader, folder).select(
        "file_id", F.posexplode_outer(collection.features)
    )
    return features_df.select(
        (F.shiftright("file_id", 1) + F.zeroifnull("pos")).alias("shape_id"),
        F.coalesce("col.properties.iso_a3", F.lit(schemas.UNCODED_SHAPE)).alias(
            "iso_a3"
        ),
        "col.geometry",
    )


def standard_iso_codes(spark: SparkSession) -> DataFrame:
    """Return the JVM's ISO 3166-1 alpha-2 and alpha-3 codes, plus ``EXTRA_ISO_CODES``."""
    locale = spark._jvm.java.util.Locale
    codes = [
        (iso2, locale("", iso2).getISO3Country()) for iso2 in locale.getISOCountries()
    ]
    return spark.createDataFrame(
        codes + EXTRA_ISO_CODES, schemas.to_ddl(schemas.ISO_CODES)
    )
