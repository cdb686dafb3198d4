"""Approximate medoids: trips whose total DTW distance to the rest of their group is close to the minimum."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import STUDY_GRID, Grid, zone_columns
from tripgrid.functions.measures import floor_div
from tripgrid.functions.warping import cross_costs
from tripgrid.operators.medoid_proof import find_better_medoids
from tripgrid.operators.paths import Paths, is_path_inside_grid
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import skew_join, spread
from tripgrid.operators.templates import cross_join_routes, with_nearest_route
from tripgrid.operators.trips import MIN_PATH_LENGTH
from tripgrid.operators.warping import with_dtw_distances
from tripgrid.settings import SHARD_ROWS
from tripgrid.sources.storage import materialize

PANEL_SIZE = 32
N_FINALISTS = 8
SEED_TRIPS_PER_CLUSTER = 10


def find_representative_routes(
    paths: Paths, grid: Grid = STUDY_GRID, min_trips: int = 3
) -> DataFrame:
    """Return an approximate medoid `order_id` per start/end zone pair with at least `min_trips` trips in the grid."""
    zones = {**zone_columns("first_", "from_"), **zone_columns("last_", "to_")}
    trips = (
        paths.trips.where(is_path_inside_grid(grid))
        .withColumns(zones)
        .select(*zones, "path")
    )
    groups = trips.groupBy(*zones).agg(
        F.count("*").alias("n_trips"),
        F.min_by("path", _deterministic_uniform(0)).alias("other"),
    )
    members = _compute_pair_distances(
        skew_join(trips, groups.where(F.col("n_trips") >= min_trips), list(zones)),
        paths,
    )
    medoids = find_approximate_medoids(
        materialize(members.select(*zones, "path", "distance")), list(zones), paths
    )
    return medoids.select(*zones, "n_trips", "order_id")


def find_approximate_medoids(
    members: DataFrame, keys: Sequence[str], paths: Paths
) -> DataFrame:
    """Return `n_trips`, an approximate medoid's `order_id` and its exact summed distance `total` for each group.

    `members` must be materialized and contain each trip's `path` and its `distance` to an arbitrary reference trip in
    its group. Every member is scored against a small random sample, and only the top candidates against the full
    group, so the cost is linear. Outliers dominate the sums, so the sample is drawn by priority sampling on that
    distance (Duffield, Lund and Thorup, 2007). The medoid is exact for groups of at most `PANEL_SIZE` trips.
    """
    keys = list(keys)
    group_stats = members.groupBy(*keys).agg(
        F.count("*").alias("n_trips"), F.avg("distance").alias("mean_distance")
    )
    weighted = skew_join(members, group_stats, keys).withColumn(
        "importance", F.col("distance") + F.col("mean_distance") + 1
    )
    prioritized = weighted.withColumn(
        "priority", F.col("importance") / _deterministic_uniform(1)
    )
    top_priority = top_k_per_group(
        prioritized, keys, [F.desc("priority"), "path.id"], PANEL_SIZE + 1
    )
    threshold = F.max(F.when(F.col("place") > PANEL_SIZE, F.col("priority"))).over(
        Window.partitionBy(*keys)
    )
    sample = (
        top_priority.withColumn(
            "stands_for", F.greatest(threshold / F.col("importance"), F.lit(1.0))
        )
        .where(F.col("place") <= PANEL_SIZE)
        .select(*keys, F.col("path").alias("other"), "stands_for")
    )
    trips = weighted.select(*keys, "n_trips", "path")
    all_inline = paths.all_inline or members.where(F.col("path.lat").isNull()).isEmpty()

    def sum_weighted_distances(others: DataFrame, candidate_col: str) -> DataFrame:
        distances = _compute_distances_in_blocks(trips, others, keys)
        if not all_inline:
            pairs = skew_join(trips, others, keys).where(
                F.col("path.lat").isNull() | F.col("other.lat").isNull()
            )
            long_path_distances = _compute_pair_distances(pairs, paths).withColumns(
                {"path_id": F.col("path.id"), "other_id": F.col("other.id")}
            )
            distances = distances.union(long_path_distances.select(distances.columns))
        by_candidate = distances.groupBy(
            *keys, "n_trips", F.col(candidate_col).alias("order_id")
        )
        return by_candidate.agg(
            F.sum(F.col("distance") * F.col("stands_for")).alias("total")
        )

    estimated_totals = sum_weighted_distances(sample, "path_id")
    candidates = materialize(
        top_k_per_group(
            estimated_totals, keys, ["total", "order_id"], N_FINALISTS
        ).drop("place")
    )
    is_exact = F.col("n_trips") <= PANEL_SIZE
    paths_by_id = members.select(
        F.col("path.id").alias("order_id"), F.col("path").alias("other")
    )
    to_rescore = (
        candidates.where(~is_exact).join(paths_by_id, "order_id").select(*keys, "other")
    )
    exact_totals = candidates.where(is_exact).unionByName(
        sum_weighted_distances(
            to_rescore.withColumn("stands_for", F.lit(1.0)), "other_id"
        )
    )
    return top_k_per_group(exact_totals, keys, ["total", "order_id"]).drop("place")


def route_clusters(
    paths: Paths,
    k: int = 12,
    grid: Grid = STUDY_GRID,
    min_length: int = MIN_PATH_LENGTH,
    tolerance: float = 1.1,
    approximation_ratio: float = 1.25,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster the long trips inside the grid around `k` distinct medoids, or fewer if too few paths are distinct.

    Returns one row per trip with `path_length`, its nearest `medoid_order_id` and the `distance` to it. Assignment and
    medoid updates alternate until each medoid's total distance is at most `tolerance` times the best found in its
    cluster and provably at most `approximation_ratio` times the true minimum. Raises `RuntimeError` if this does not
    converge within `max_iterations`.
    """
    trips = paths.trips.where(
        is_path_inside_grid(grid) & (F.col("path.length") >= min_length)
    ).select("path")
    members, cluster_costs = _assign_to_medoids(
        trips, _choose_seeds(trips, k, paths), k, paths
    )
    for _ in range(max_iterations):
        approximate_medoids = find_approximate_medoids(
            members, ["medoid_order_id"], paths
        )
        candidates = approximate_medoids.select(
            "medoid_order_id", "order_id", "total"
        ).collect()
        replacements = {
            medoid: candidate
            for medoid, candidate, total in candidates
            if total < cluster_costs[medoid]
        }
        if all(
            cluster_costs[medoid] <= tolerance * total
            for medoid, _, total in candidates
        ):
            replacements = find_better_medoids(members, approximation_ratio, paths)
        if not replacements:
            trip_cols = F.col("path.id").alias("order_id"), F.col("path.length").alias(
                "path_length"
            )
            return members.select(*trip_cols, "medoid_order_id", "distance")
        next_medoids = trips.where(
            F.col("path.id").isin(
                [replacements.get(medoid, medoid) for medoid in cluster_costs]
            )
        )
        members, cluster_costs = _assign_to_medoids(
            trips, _choose_seeds(next_medoids, k, paths), k, paths
        )
    raise RuntimeError(
        f"the {k} route clusters did not settle within {max_iterations} iterations"
    )


def _deterministic_uniform(seed: int) -> Column:
    """Hash the trip ID to a uniform value in (0, 1] that is reproducible across runs."""
    return (F.shiftrightunsigned(F.xxhash64("path.id", F.lit(seed)), 11) + 1) / float(
        2**53
    )


def _compute_pair_distances(pairs: DataFrame, paths: Paths) -> DataFrame:
    return with_dtw_distances(spread(pairs, "path.id"), paths, paths)


def _compute_distances_in_blocks(
    trips: DataFrame, others: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the `distance` from each trip (`path_id`) to its group's few `others` (`other_id`), for inline paths only.

    Each row pairs a bounded block of trips with all of those `others`, so paths are not shuffled or converted per pair.
    """
    n_blocks = F.ceil(F.col("n_trips") / SHARD_ROWS.get(trips.sparkSession))
    inline_trips = trips.where(F.col("path.lat").isNotNull()).withColumn(
        "block", F.pmod(F.xxhash64("path.id"), n_blocks)
    )
    blocks = inline_trips.groupBy(*keys, "n_trips", "block").agg(
        F.collect_list("path").alias("paths")
    )
    sorted_others = F.sort_array(
        F.collect_list(F.struct("other.*", "stands_for"))
    ).alias("others")
    others_by_group = (
        others.where(F.col("other.lat").isNotNull()).groupBy(*keys).agg(sorted_others)
    )
    id_cols = F.col("paths.id").alias("path_id"), F.col("others.id").alias("other_id")
    costs = cross_costs(F.col("paths"), F.col("others")).alias("costs")
    trip_index = floor_div(F.col("pair"), F.size("other_id"))
    other_index = F.col("pair") % F.size("other_id")
    indices = {
        "path_id": trip_index,
        "other_id": other_index,
        "stands_for": other_index,
    }
    return (
        spread(skew_join(blocks, others_by_group, keys), *keys, "block")
        .select(*keys, "n_trips", *id_cols, "others.stands_for", costs)
        .select("*", F.posexplode_outer("costs").alias("pair", "distance"))
        .select(
            *keys,
            "n_trips",
            "distance",
            *(F.col(name)[index].alias(name) for name, index in indices.items()),
        )
    )


def _compute_route_distances(
    trips: DataFrame, routes: DataFrame, n_routes: int, paths: Paths
) -> DataFrame:
    """Compute the distances from `trips` to `routes`, a subset of at most `n_routes` trips."""
    pairs = cross_join_routes(
        trips,
        routes.select(F.col("path").alias("other")),
        n_routes,
        paths.max_bytes(n_routes),
    )
    return with_dtw_distances(pairs, paths, paths)


def _assign_to_medoids(
    trips: DataFrame, medoids: list[str], k: int, paths: Paths
) -> tuple[DataFrame, dict[str, int]]:
    """Return each trip's nearest medoid and each medoid's total distance, adding medoids up to `k` where possible."""
    while True:
        routes = trips.where(F.col("path.id").isin(medoids)).select(
            F.col("path").alias("other")
        )
        assignments = with_nearest_route(trips, routes, len(medoids), paths, paths)
        members = materialize(
            assignments.withColumnRenamed("route_id", "medoid_order_id")
        )
        cluster_costs = dict(
            members.groupBy("medoid_order_id").agg(F.sum("distance")).collect()
        )
        if len(medoids) == k or not any(cluster_costs.values()):
            return members, cluster_costs
        seed_candidates = members.where(F.col("distance") > 0).select("path")
        medoids = medoids + _choose_seeds(seed_candidates, k - len(medoids), paths)


def _choose_seeds(trips: DataFrame, k: int, paths: Paths) -> list[str]:
    """Greedily select up to `k` distinct trips to minimize total distance over a sample sized by `k` alone."""
    sampled_rows = (
        trips.select(_deterministic_uniform(2).alias("lot"), "path.id")
        .orderBy("lot", "id")
        .take(SEED_TRIPS_PER_CLUSTER * k)
    )
    ids = sorted(row.id for row in sampled_rows)
    sample = trips.where(F.col("path.id").isin(ids))
    pairs = sorted(
        _compute_route_distances(sample, sample, len(ids), paths)
        .select("path.id", "other.id", "distance")
        .collect()
    )
    distances = np.array([pair[2] for pair in pairs], dtype=float).reshape(
        len(ids), len(ids)
    )
    seeds = []
    min_distances = np.full(len(ids), np.inf)
    while len(seeds) < k and min_distances.any():
        best_index = np.where(
            min_distances > 0, np.minimum(distances, min_distances).sum(axis=1), np.inf
        ).argmin()
        seeds.append(ids[best_index])
        min_distances = np.minimum(min_distances, distances[best_index])
    return seeds
