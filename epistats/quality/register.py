"""Entity resolution for the names, codes and location prefixes that identify each country."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.text import strip_to_null
from epistats.operators.graph import connected_components
from epistats.operators.joins import lookup
from epistats.quality.matching import suggest_profiles
from epistats.runtime import materialize
from epistats.schemas import AGGREGATE_COUNTRY, UNCODED_SHAPE

# For each kind of identifier, the sentinel value that doesn't refer to a country.
PLACEHOLDER_BY_KIND = {"name": AGGREGATE_COUNTRY, "code": UNCODED_SHAPE, "prefix": ""}


def _node_id(kind: str, column: str) -> Column:
    return F.concat(
        F.lit(f"{kind}:"),
        F.nullif(strip_to_null(column), F.lit(PLACEHOLDER_BY_KIND[kind])),
    )


def country_register(
    rates: DataFrame, profiles: DataFrame, iso_codes: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Assign a shared ``entity_key`` to identifiers that are linked directly or transitively.

    A weekly row links a name to a code, an ``iso_codes`` row links a prefix to a code, and a fuzzy
    match links two names. An entity with multiple codes may have been merged incorrectly and is
    flagged as a ``conflict``.
    """
    null_target = F.lit(None)
    fuzzy_matches = suggest_profiles(rates, profiles)
    feed_countries = rates.select("country", "country_code").distinct()
    edge_lists = (
        feed_countries.select(
            _node_id("name", "country"), _node_id("code", "country_code")
        ),
        iso_codes.select(_node_id("prefix", "iso2"), _node_id("code", "iso3")),
        fuzzy_matches.select(
            _node_id("name", "country"), _node_id("name", "profile_country")
        ),
        profiles.select(_node_id("name", "country"), null_target),
        shapes.select(_node_id("code", "iso_a3"), null_target),
    )
    edges = materialize(
        reduce(DataFrame.union, edge_lists).toDF("source", "target").distinct()
    )
    symmetric_edges = edges.union(edges.select("target", "source"))
    nodes = materialize(
        symmetric_edges.select(F.col("source").alias("node"))
        .dropna()
        .distinct()
        .join(connected_components(symmetric_edges.dropna()), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    kind, identifier = (F.split("node", ":", 2)[index] for index in (0, 1))
    entities = nodes.groupBy("component").agg(
        F.min("node").alias("entity_key"),
        F.count_if(kind == "name").alias("names"),
        F.count_if(kind == "code").alias("codes"),
        F.count_if(kind == "prefix").alias("prefixes"),
    )
    identifiers = nodes.select(
        kind.alias("kind"), identifier.alias("identifier"), "component"
    )
    resolved = lookup(identifiers, entities, ["component"]).drop("component")
    return resolved.withColumn("conflict", F.col("codes") > 1)
