"""Nearest-neighbour search and shared-border detection for countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.functions.geometry import next_vertices, z_order
from epistats.operators.joins import join_exploded
from epistats.operators.nearest import nearest_neighbours
from epistats.plans.centroids import country_points
from epistats.schemas import UNCODED_SHAPE
from epistats.sources.shapes import parse_outlines, explode_rings

SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]


def nearest_countries(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Find each country's ``k`` nearest neighbours by great-circle distance between centroids."""
    centroids = country_points(shapes).toDF("id", "longitude", "latitude")
    column_mapping = {"id": "country_code", "neighbour": "neighbour_code"}
    return nearest_neighbours(centroids, k).withColumnsRenamed(column_mapping)


def _extract_segments(shapes: DataFrame) -> DataFrame:
    """Return each country's distinct outline segments, with the smaller endpoint first."""
    rings = explode_rings(
        parse_outlines(shapes.filter(F.col("iso_a3") != UNCODED_SHAPE))
    )
    ring = F.col("ring")
    vertex_pairs = F.inline(F.arrays_zip(ring, next_vertices(ring))).alias(
        "start", "end"
    )
    first = F.least("start", "end")
    last = F.greatest("start", "end")
    endpoints = rings.select("iso_a3", vertex_pairs).select(
        "iso_a3", first[0], first[1], last[0], last[1]
    )
    return (
        endpoints.toDF("country_code", *SEGMENT_COLUMNS)
        .filter("x1 != x2 OR y1 != y2")
        .distinct()
    )


def find_borders(shapes: DataFrame) -> DataFrame:
    """Return the country pairs whose outlines share a segment, in both directions.

    Pairs are matched by an equi-join on segment coordinates. ``locality`` is a Z-order sort key
    that keeps nearby borders together.
    """
    segments = _extract_segments(shapes)
    neighbour_segments = segments.withColumnRenamed("country_code", "neighbour_code")
    return (
        join_exploded(segments, neighbour_segments, SEGMENT_COLUMNS)
        .filter(F.col("country_code") != F.col("neighbour_code"))
        .groupBy("country_code", "neighbour_code")
        .agg(
            F.count("*").alias("shared_segments"),
            z_order(F.min("x1"), F.min("y1")).alias("locality"),
        )
    )
