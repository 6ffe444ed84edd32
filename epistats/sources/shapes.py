"""Parser for country outlines stored as GeoJSON polygons and multipolygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.sources.json_documents import parse_json_strict

POLYGON_SCHEMA = "array<array<array<double>>>"


def _is_valid_position(vertex: Column) -> Column:
    magnitude = F.abs(F.get(vertex, 0)) + F.abs(F.get(vertex, 1))
    return F.coalesce(magnitude < float("inf"), F.lit(False))


def parse_outlines(shapes_df: DataFrame) -> DataFrame:
    """Parse ``geometry`` into a ``polygons`` array, which has a single element for a Polygon.

    ``polygons`` is null unless the geometry is a well-formed Polygon or MultiPolygon with at least
    one vertex.
    """
    geometry = F.col("geometry")
    geometry_type = F.get_json_object(geometry, "$.type")
    polygon = parse_json_strict(
        geometry, f"struct<coordinates {POLYGON_SCHEMA}>"
    ).coordinates
    multipolygon = parse_json_strict(
        geometry, f"struct<coordinates array<{POLYGON_SCHEMA}>>"
    ).coordinates
    polygons = F.when(geometry_type == "Polygon", F.array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )
    vertices = F.flatten(F.flatten("polygons"))
    is_valid = (F.size(vertices) > 0) & F.forall(vertices, _is_valid_position)
    parsed_df = shapes_df.select("shape_id", "iso_a3", polygons.alias("polygons"))
    return parsed_df.withColumn("polygons", F.when(is_valid, F.col("polygons")))


def explode_rings(outlines_df: DataFrame) -> DataFrame:
    """Return one row per ring. Ring 0 is the polygon's exterior ring and the rest are holes.

    A shape with no polygons produces one row with a null ``ring``.
    """
    polygons_df = outlines_df.select(
        "*", F.posexplode_outer("polygons").alias("polygon_no", "polygon")
    )
    return polygons_df.select(
        "shape_id",
        "iso_a3",
        "polygon_no",
        F.posexplode_outer("polygon").alias("ring_no", "ring"),
    )


def explode_vertices(outlines_df: DataFrame) -> DataFrame:
    """Return one row per vertex, numbered in source order, with ``x`` and ``y`` coordinates."""
    vertices_df = explode_rings(outlines_df).select(
        "*", F.posexplode("ring").alias("vertex_no", "vertex")
    )
    coordinates = {"x": F.col("vertex")[0], "y": F.col("vertex")[1]}
    return vertices_df.withColumns(coordinates).drop("ring", "vertex")


def rejects(outlines_df: DataFrame) -> DataFrame:
    """Return the shapes with empty or invalid geometry, with a ``reason``."""
    invalid_df = outlines_df.filter(F.col("polygons").isNull())
    return invalid_df.select("shape_id", "iso_a3", F.lit("no_vertices").alias("reason"))
