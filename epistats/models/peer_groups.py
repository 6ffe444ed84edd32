"""Clustering of countries into peer groups with similar profiles.

Uses k-means initialized from equal-sized GDP per capita buckets, which MLlib's estimator does not
support. Since k-means never increases within-cluster variance, the clusters are at least as compact
as the GDP buckets. The result is deterministic, and cluster IDs roughly increase with wealth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.aggregates import has_multiple_values
from epistats.operators.ranking import quantile_bucket, with_position
from epistats.plans.profiles import with_numeric_measures

MEASURES = (
    "gpd_per_capita",
    "infant_mortality_per_1000_births",
    "literacy_percentage",
    "phones_per_1000",
    "birth_rate",
    "agriculture_rate",
)
MAX_ITERATIONS = 100
DISTANCE_TOLERANCE = 1e-12

# Stop iterating once at most this fraction of profiles is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.02

Point = list[float]


def _standardize(df: DataFrame) -> Column:
    """Return an array expression of the measures scaled to zero mean and unit variance."""
    scale_exprs = (
        F.when(has_multiple_values(name), F.stddev_pop(name)).otherwise(1.0)
        for name in MEASURES
    )
    means, stddevs = df.agg(
        F.array(*map(F.avg, MEASURES)), F.array(*scale_exprs)
    ).first()
    return F.array(
        *((F.col(name) - m) / s for name, m, s in zip(MEASURES, means, stddevs))
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and ``cluster`` ID of the centroid nearest to ``point``."""

    def build_candidate_sql(cluster: int, centroid: Point) -> str:
        distance = " + ".join(
            f"pow(point[{i}] - {x:.17e}, 2)" for i, x in enumerate(centroid)
        )
        return f"struct({distance} AS distance, {cluster} AS cluster)"

    return F.expr(
        f"array_min(array({', '.join(build_candidate_sql(*pair) for pair in enumerate(centroids))}))"
    )


def _compute_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[list[Point], float]:
    """Return the centroids of non-empty clusters and the fraction of points reassigned."""
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in range(len(MEASURES))))
    assignments = points.select(
        "point", cluster.alias("cluster"), previous_cluster.alias("before")
    )
    summary = assignments.groupBy("cluster").agg(
        centroid, F.count("*"), F.count_if(F.col("cluster") != F.col("before"))
    )
    _, centroids, sizes, reassigned_counts = zip(*sorted(summary.collect()))
    return list(centroids), sum(reassigned_counts) / sum(sizes)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from the existing centroids."""
    while len(centroids) < num_clusters:
        farthest = F.max(F.struct(_nearest_centroid(centroids).distance, "point"))
        distance, point = points.agg(farthest).first()[0]
        if distance < DISTANCE_TOLERANCE:
            break
        centroids = [*centroids, point]
    return centroids


def _run_kmeans(
    points: DataFrame, initial_cluster: Column, num_clusters: int, max_steps: int
) -> Column:
    """Run k-means until convergence and return the cluster assignment expression."""
    means, _ = _compute_centroids(points, initial_cluster, initial_cluster)
    cluster = initial_cluster
    for step in range(max_steps):
        centroids = _reseed_empty_clusters(points, means, num_clusters)
        can_stop = step > 0 and centroids == means
        next_cluster = _nearest_centroid(centroids).cluster
        means, reassigned_fraction = _compute_centroids(points, next_cluster, cluster)
        if can_stop and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return cluster
        cluster = next_cluster
    raise RuntimeError(f"The peer groups haven't settled after {max_steps} steps")


def assign_peer_groups(
    profiles: DataFrame, num_clusters: int = 4, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each profile a ``cluster``, or null if any clustering measure is missing.

    Raises ``RuntimeError`` if k-means does not converge within ``max_steps`` iterations.
    """
    numeric_df = with_numeric_measures(profiles).select(
        "profile_id", "country", *MEASURES
    )
    complete_df = with_position(
        numeric_df.drop("country").dropna(), ["gpd_per_capita", "profile_id"]
    )
    if complete_df.isEmpty():
        return numeric_df.select(
            "profile_id", "country", F.lit(None).cast("int").alias("cluster")
        )
    point = _standardize(complete_df)
    cluster = _run_kmeans(
        complete_df.withColumn("point", point),
        quantile_bucket(num_clusters),
        num_clusters,
        max_steps,
    )
    cluster_or_null = F.when(F.forall("point", F.isnotnull), cluster).alias("cluster")
    return numeric_df.withColumn("point", point).select(
        "profile_id", "country", cluster_or_null
    )
