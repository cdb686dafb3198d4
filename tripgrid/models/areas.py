"""Cluster trip endpoints into a small set of destination areas."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.literals import explode_records
from tripgrid.operators.spreading import run_concurrently
from tripgrid.sources.storage import materialize

Centroids = list[tuple[float, float]]

CENTROID_FIELDS = "cluster_id int, centre_lat double, centre_lon double"
CONVERGENCE_TOLERANCE_DEGREES = 1e-5


def fit_centroids(endpoints: DataFrame, k: int = 20, n_starts: int = 4) -> Centroids:
    """Fit `k` centroids to `last_lat` and `last_lon`, keeping the best of `n_starts` k-means runs.

    If there are at most `k` distinct points, return those points instead.
    """
    points = materialize(
        endpoints.groupBy("last_lat", "last_lon")
        .count()
        .sortWithinPartitions("last_lat", "last_lon")
    )
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return sorted((point.last_lat, point.last_lon) for point in first_points)
    weighted = points.select(
        array_to_vector(F.array("last_lat", "last_lon")).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            weightCol="count",
            tol=CONVERGENCE_TOLERANCE_DEGREES,
            maxIter=100,
            seed=seed,
        ).fit(weighted)

    best_model = min(
        run_concurrently(endpoints.sparkSession, fit_kmeans, range(n_starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return _reseed_empty_clusters(
        points,
        [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()],
        k,
    )


def with_nearest_centroid(endpoints: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `CENTROID_FIELDS` of the centroid nearest to `last_lat` and `last_lon`, by Euclidean distance in degrees."""
    if not centroids:
        return endpoints.select("*", explode_records([], CENTROID_FIELDS))
    candidates = [
        F.struct(
            F.hypot(F.col("last_lat") - lat, F.col("last_lon") - lon).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(lat).alias("centre_lat"),
            F.lit(lon).alias("centre_lon"),
        )
        for cluster_id, (lat, lon) in enumerate(centroids)
    ]
    return endpoints.select(
        "*", F.inline(F.array(F.array_min(F.array(*candidates))))
    ).drop("distance")


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed clusters that k-means left empty with the points farthest from their centroids, until all `k` converge."""
    means = [
        F.sum(F.col(name) * F.col("count")) / F.sum("count")
        for name in ("last_lat", "last_lon")
    ]
    distance = F.hypot(
        F.col("last_lat") - F.col("centre_lat"), F.col("last_lon") - F.col("centre_lon")
    )
    while True:
        assigned = with_nearest_centroid(points, centroids)
        clusters = assigned.groupBy("centre_lat", "centre_lon").agg(*means).collect()
        max_shift = max(
            max(abs(row[0] - row[2]), abs(row[1] - row[3])) for row in clusters
        )
        if len(clusters) == k and max_shift <= 10 * CONVERGENCE_TOLERANCE_DEGREES:
            return sorted(centroids)
        farthest_points = assigned.orderBy(
            distance.desc(), "last_lat", "last_lon"
        ).take(k - len(clusters))
        centroids = [tuple(row[2:]) for row in clusters] + [
            (row.last_lat, row.last_lon) for row in farthest_points
        ]
