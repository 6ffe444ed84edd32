"""Join coverage and country name matching between the weekly rows and the other tables."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.aggregates import sum_or_zero
from epistats.functions.text import strip
from epistats.operators.joins import lookup
from epistats.operators.spelling import find_closest_spelling
from epistats.plans import vaccinations, wide
from epistats.plans.rates import WEEK_KEY
from epistats.runtime import materialize, repartition_small_scan


def join_coverage(rates: DataFrame, context: wide.Context) -> DataFrame:
    """Count the matches for each of the wide table's three joins, per country name and code."""
    reports = context.needed_by(rates).vaccinations
    report_keys = (
        vaccinations.rollup(reports, context.iso_codes).select(*WEEK_KEY).distinct()
    )
    profile_counts = context.profiles.groupBy(strip("country").alias("country")).agg(
        F.count("*").alias("profile_matches")
    )
    shape_counts = context.shapes.groupBy(F.col("iso_a3").alias("country_code")).agg(
        F.count("*").alias("shape_matches")
    )
    coverage = (
        lookup(
            wide.with_stripped_keys(rates),
            report_keys.withColumn("found", F.lit(1)),
            WEEK_KEY,
        )
        .groupBy("country", "country_code")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("found").alias("rows_with_vaccinations"),
        )
    )
    with_profiles = lookup(coverage, profile_counts, ["country"], match_nulls=True)
    count_columns = [
        "row_count",
        "profile_matches",
        "shape_matches",
        "rows_with_vaccinations",
    ]
    with_shapes = lookup(with_profiles, shape_counts, ["country_code"])
    return with_shapes.fillna(0).select("country", "country_code", *count_columns)


def _normalize_name(name: Column) -> Column:
    """Strip accents from a name, lowercase it and replace "&" with "and"."""

    @F.pandas_udf("string")
    def normalize_nfd(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFD", text))

    unaccented = F.regexp_replace(normalize_nfd(name), r"\p{M}", "")
    return F.replace(F.lower(unaccented), F.lit("&"), F.lit("and"))


def suggest_profiles(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fuzzy-match each country name that has no profile to the closest unmatched profile name."""
    name = strip("country").alias("name")
    feed_names = rates.select(name, F.lit(True).alias("reports"))
    all_names = feed_names.union(profiles.select(name, F.lit(False)))
    unmatched = materialize(
        all_names.where(F.col("name") != "")
        .groupBy("name")
        .agg(F.every("reports").alias("wanted"), (~F.some("reports")).alias("offered"))
        .where("wanted OR offered")
        .withColumn("form", _normalize_name(F.col("name")))
    )
    unmatched = repartition_small_scan(unmatched, "name")
    matches = find_closest_spelling(
        unmatched.where("wanted"), unmatched.where("offered")
    )
    return matches.withColumnsRenamed({"name": "country", "match": "profile_country"})
