"""Exact k-nearest-neighbour search on a sphere, without a cross join.

Adjacent points on a space-filling curve give an upper bound on the distance to a point's true
neighbours. Each point then searches that radius in a 3D grid whose cell size matches the radius.
Dense areas therefore use small cells, and the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions.geometry import (
    chord_distance,
    great_circle_km,
    unit_vector,
    z_order,
)
from epistats.operators.joins import join_exploded
from epistats.operators.keys import top_n_per_key
from epistats.operators.ranking import with_position
from epistats.runtime import materialize

AXES = ("x", "y", "z")
POINTS_PER_STRETCH = 4096
CELL_GROWTH_FACTOR = 4.0
UNIT_SPHERE_DIAMETER = 2.0

CELL_KEY = ("size", *AXES)
POINTS_PER_KEY = 2048
CELL_COUNTERS = 4096

# Floating-point tolerances: padding for the search radius, and precision for comparing distances.
RADIUS_TOLERANCE = 1e-12
KM_DECIMALS = 9


def _with_search_radius(points: DataFrame, count: int) -> DataFrame:
    """Add a ``radius`` covering at least ``count`` other points, and a cell ``size`` no smaller."""
    sorted_points = with_position(points, ["curve", "id"])
    segment_id = F.expr(f"position * ceil(total / {POINTS_PER_STRETCH}) div total")
    window = Window.partitionBy(segment_id).orderBy("position")
    adjacent = F.array(
        *(F.lag("point", i).over(window) for i in range(-count, count + 1) if i)
    )
    distances = F.transform(
        "beside", lambda other: chord_distance(F.col("point"), other)
    )
    radius = (
        F.coalesce(F.array_sort(distances)[count - 1], F.lit(UNIT_SPHERE_DIAMETER))
        + RADIUS_TOLERANCE
    )
    cell_size = F.pow(CELL_GROWTH_FACTOR, F.ceil(F.log(CELL_GROWTH_FACTOR, "radius")))
    with_radius = sorted_points.withColumn("beside", adjacent).withColumn(
        "radius", radius
    )
    return with_radius.select("id", "point", "radius", cell_size.alias("size"))


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("size"))


def _salt_skewed_cells(
    probes: DataFrame, grid_index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the points in skewed cells and replicate their probes across all ``salt`` values.

    A single outlier introduces a cell size at which most other points share a cell. Points are
    counted by cell in a fixed number of hash buckets, and buckets far above the average are salted.
    """
    bucket = F.pmod(F.hash(*CELL_KEY), F.lit(CELL_COUNTERS))
    bucket_counts = dict(grid_index.groupBy(bucket).count().collect())
    skew_threshold = max(
        POINTS_PER_KEY, 2 * sum(bucket_counts.values()) // CELL_COUNTERS
    )
    salts_per_bucket = [
        bucket_counts.get(i, 0) // skew_threshold + 1 for i in range(CELL_COUNTERS)
    ]
    num_salts = F.from_json(F.lit(str(salts_per_bucket)), "array<int>")[bucket]
    return (
        probes.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        grid_index.withColumn("salt", F.pmod(F.hash("neighbour"), num_salts)),
    )


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest neighbours of each point (``id``, ``longitude``, ``latitude``).

    The result has ``id``, ``place`` (1-based rank), ``neighbour`` and ``distance_km``. Ties are
    broken by the smaller id.
    """
    lon_lat = F.col("longitude"), F.col("latitude")
    projected = points.select(
        "id", unit_vector(*lon_lat).alias("point"), z_order(*lon_lat).alias("curve")
    )
    query_points = materialize(_with_search_radius(projected, count))
    point = F.col("point")
    other = F.col("other")
    radius = F.col("radius")

    probes = query_points
    for axis in AXES:
        cells = F.sequence(
            _cell_index(point[axis] - radius), _cell_index(point[axis] + radius)
        )
        probes = probes.withColumn(axis, F.explode(cells))

    # Among points with identical coordinates, only the first count + 1 can be a neighbour. Index
    # each of those at every cell size in use, of which there are at most about twenty.
    cell_sizes = query_points.agg(F.collect_set("size")).scalar()
    grid_index = (
        top_n_per_key(query_points, ["point"], ["id"], count + 1)
        .select(
            F.col("id").alias("neighbour"),
            point.alias("other"),
            cell_sizes.alias("sizes"),
        )
        .select("neighbour", "other", F.explode_outer("sizes").alias("size"))
        .withColumns({axis: _cell_index(other[axis]) for axis in AXES})
    )

    is_candidate = (F.col("id") != F.col("neighbour")) & (
        chord_distance(point, other) <= radius
    )
    pairs = join_exploded(
        *_salt_skewed_cells(probes, grid_index), [*CELL_KEY, "salt"]
    ).filter(is_candidate)
    distances = pairs.select(
        "id", "neighbour", great_circle_km(point, other).alias("distance_km")
    )
    order_by = [F.round("distance_km", KM_DECIMALS), "neighbour"]
    nearest = top_n_per_key(distances, ["id"], order_by, count)
    return nearest.select("id", "place", "neighbour", "distance_km")
