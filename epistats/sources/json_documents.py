"""Strict parsing of whole JSON documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random sentinel key, so that input text can't spoof the end of its envelope.
CLOSING_KEY = uuid4().hex


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as JSON, returning null unless the entire string matches ``schema``.

    ``from_json`` alone ignores trailing content and accepts a single object as a one-element
    array. To reject both, the text is wrapped in an envelope that must parse back to one object
    with exactly its two original keys.
    """
    envelope = F.concat(
        F.lit('[{"document":'), text, F.lit(f',"{CLOSING_KEY}":null}}]')
    )
    parsed = F.from_json(envelope, f"array<map<string, {schema}>>", STRICT_JSON)
    expected_keys = F.lit(["document", CLOSING_KEY])
    valid_envelopes = F.filter(
        parsed, lambda x, i: (i == 0) & (F.map_keys(x) == expected_keys)
    )
    return F.get(valid_envelopes, 0)["document"]


def explode_objects(files_df: DataFrame, schema: str) -> DataFrame:
    """Explode each landed JSON array into one row per object, as ``record`` at index ``pos``.

    A file with no objects produces one row with a null ``pos``. ``readable`` distinguishes an
    empty array from a body that isn't an array of objects.
    """
    parsed_df = files_df.withColumn(
        "records", parse_json_strict(F.col("body"), f"array<{schema}>")
    )
    is_readable = F.coalesce(F.forall("records", F.isnotnull), F.lit(False))
    return parsed_df.withColumn("readable", is_readable).select(
        "file_id",
        "fetched_at",
        "readable",
        F.posexplode_outer(F.when(F.col("readable"), F.col("records"))).alias(
            "pos", "record"
        ),
    )
