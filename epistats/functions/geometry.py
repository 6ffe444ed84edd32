"""Planar and spherical geometry. Polygons are arrays of rings; rings are arrays of ``[x, y]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
Z_ORDER_STEPS = 2**30


def next_vertices(ring: Column) -> Column:
    """Return the successor of each vertex in a ring, wrapping from the last to the first."""
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def ring_moments(ring_col: str) -> Column:
    """Compute a ring's ``area`` and first moments ``x`` and ``y``, regardless of winding order.

    Fan triangulation from the first vertex preserves precision for small shapes far from the
    origin. ``scale`` is the magnitude of the terms summed to get the area, which lets callers
    distinguish a real area from floating-point error.
    """
    x0 = f"get(`{ring_col}`, 0)[0]"
    y0 = f"get(`{ring_col}`, 0)[1]"
    x = f"(vertex[0] - {x0})"
    y = f"(vertex[1] - {y0})"
    triangle_area = f"(sums.last_x * {y} - {x} * sums.last_y) / 2"
    return F.expr(f"""
        aggregate(
            `{ring_col}`,
            struct(0D AS area, 0D AS x, 0D AS y, 0D AS scale, 0D AS last_x, 0D AS last_y),
            (sums, vertex) -> struct(
                sums.area + {triangle_area} AS area,
                sums.x + {triangle_area} * (sums.last_x + {x}) / 3 AS x,
                sums.y + {triangle_area} * (sums.last_y + {y}) / 3 AS y,
                sums.scale + abs(sums.last_x * {y}) AS scale,
                {x} AS last_x,
                {y} AS last_y
            ),
            sums -> struct(
                abs(sums.area) AS area,
                sign(sums.area) * (sums.x + sums.area * {x0}) AS x,
                sign(sums.area) * (sums.y + sums.area * {y0}) AS y,
                sums.scale AS scale
            )
        )
    """)


def unit_vector(longitude: Column, latitude: Column) -> Column:
    """Convert coordinates in degrees to a unit vector, as a struct of ``x``, ``y`` and ``z``."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two unit vectors."""
    return _vector_norm(a.x - b.x, a.y - b.y, a.z - b.z)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance on Earth between two unit vectors, in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(chord_distance(a, b), _vector_norm(a.x + b.x, a.y + b.y, a.z + b.z))
    )


def z_order(longitude: Column, latitude: Column) -> Column:
    """Return a Z-order (Morton) sort key, which approximately preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        grid_index = F.floor(F.pmod(degrees + 180, F.lit(360.0)) / 360 * Z_ORDER_STEPS)
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return F.conv(F.bin(grid_index), 4, 10).cast("bigint")

    return spread_bits(longitude) * 2 + spread_bits(latitude)
