"""Fuzzy matching that finds the true closest string within two edits, without a cross join.

Two strings within edit distance 2 become equal after deleting at most two characters from each
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007), so candidates come
from an equi-join on these deletion variants. Unlike a prefix or an n-gram, a variant retains almost
the whole string, so common substrings don't create hot join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.operators.joins import join_exploded
from epistats.operators.keys import first_per_key

MAX_EDITS = 2

# The variant count is quadratic in length, so longer strings are joined on three segments instead.
MAX_LENGTH_FOR_DELETION_VARIANTS = 160


def _delete_one_char(
    df: DataFrame, max_position: Column, position_col: str
) -> DataFrame:
    """Emit one row per character deletion up to ``max_position``; position 0 deletes nothing."""
    position, key = F.col(position_col), F.col("key")
    variant = F.when(position == 0, key).otherwise(
        F.overlay(key, F.lit(""), position, 1)
    )
    positions = F.explode(F.sequence(F.lit(0), F.greatest(max_position, F.lit(0))))
    return df.withColumn(position_col, positions).withColumn("key", variant)


def _deletion_variants(df: DataFrame, max_length: int) -> DataFrame:
    originals = df.filter(F.length("form") <= max_length).withColumn(
        "key", F.col("form")
    )
    single_deletions = _delete_one_char(originals, F.length("key"), "first_place")
    return _delete_one_char(single_deletions, F.col("first_place") - 1, "second_place")


def _segment_hash(length: Column, segment_id: Column, shift: Column) -> Column:
    start, end = (
        F.floor(length * n / 3).cast("int") for n in (segment_id, segment_id + 1)
    )
    return F.xxhash64(
        length, segment_id, F.substring("form", start + shift + 1, end - start)
    )


def _join_on_deletion_variants(
    queries: DataFrame, dictionary: DataFrame, max_length: int
) -> DataFrame:
    # Entries that differ only in the deleted characters match equally well, so keep the smallest.
    # This bounds the number of entries per variant by the variant's length alone.
    variant_index = (
        _deletion_variants(dictionary, max_length + MAX_EDITS)
        .groupBy("key", "first_place", "second_place")
        .agg(F.min(F.struct("name", "form")).alias("offer"))
    )
    probes = _deletion_variants(queries, max_length)
    return join_exploded(probes, variant_index, ["key"]).select("name", "form", "offer")


def _join_on_segments(
    queries: DataFrame, dictionary: DataFrame, min_length: int
) -> DataFrame:
    """Join on segment hashes: two edits leave one of three intact, shifted by at most two."""
    segment_ids = F.explode(F.lit([0, 1, 2]))
    deltas = F.explode(F.lit(list(range(-MAX_EDITS, MAX_EDITS + 1))))
    length = F.length("form")
    segment_id = F.col("number")
    segment_index = (
        dictionary.filter(length >= min_length - MAX_EDITS)
        .withColumn("number", segment_ids)
        .withColumn("key", _segment_hash(length, segment_id, F.lit(0)))
        .select("key", F.struct("name", "form").alias("offer"))
    )
    probes = (
        queries.filter(length >= min_length)
        .select(
            "*",
            segment_ids.alias("number"),
            deltas.alias("growth"),
            deltas.alias("shift"),
        )
        .withColumn(
            "key", _segment_hash(length + F.col("growth"), segment_id, F.col("shift"))
        )
    )
    return join_exploded(probes, segment_index, ["key"]).select("name", "form", "offer")


def find_closest_spelling(
    queries: DataFrame,
    dictionary: DataFrame,
    length_threshold: int = MAX_LENGTH_FOR_DELETION_VARIANTS,
) -> DataFrame:
    """Return each query ``name`` with its closest ``match`` and edit ``distance``, or nulls.

    Both inputs have a unique ``name`` and a ``form`` column used for comparison. Ties are broken
    by the smallest name.
    """
    candidates = _join_on_deletion_variants(
        queries, dictionary, length_threshold
    ).union(_join_on_segments(queries, dictionary, length_threshold + 1))
    scored = candidates.distinct().select(
        "name",
        F.col("offer.name").alias("match"),
        F.levenshtein("form", "offer.form", MAX_EDITS).alias("distance"),
    )
    matches = first_per_key(
        scored.filter(F.col("distance") >= 0), ["name"], ["distance", "match"]
    )
    return queries.select("name").join(matches, "name", "left")
