"""Compare trips with template routes using dynamic time warping (DTW), which tolerates differences in speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, cell_to_degrees
from tripgrid.functions.nearest import nearest_route
from tripgrid.operators.paths import Paths
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import (
    broadcast_if_small,
    aggregate_within_partitions,
    spread,
)
from tripgrid.operators.warping import (
    compute_dtw_alignments,
    with_best_prefix_match,
    with_dtw_distances,
)
from tripgrid.sources.storage import materialize

# Maximum number of routes to collect and ship with the search tasks. Larger sets are joined to the trips instead.
MAX_INLINE_ROUTES = 1024


def cross_join_routes(
    trips: DataFrame, routes: DataFrame, n_routes: int, n_bytes: int
) -> DataFrame:
    """Cross join `trips` (path struct `path`) with the `n_routes` rows of `routes` (path struct `other`).

    Routes are hashed into buckets and each trip is replicated to every bucket, which provides a join key to shuffle
    on when the routes are too large to broadcast.
    """
    n_buckets = max(n_routes, 1)
    bucketed_routes = routes.withColumn(
        "_slot", F.pmod(F.hash("other.id"), F.lit(n_buckets))
    )
    replicated_trips = spread(trips, "path.id").withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return replicated_trips.join(
        broadcast_if_small(bucketed_routes, n_bytes), "_slot"
    ).drop("_slot")


def with_nearest_route(
    df: DataFrame, routes: DataFrame, n_routes: int, trips: Paths, route_paths: Paths
) -> DataFrame:
    """Return each `path` in `df` with the `route_id` of its nearest route and the `distance` to it.

    `routes` holds `n_routes` path structs in `other`. Ties go to the lowest id. Paths and routes must be non-empty
    and come from `trips` and `route_paths` respectively.
    """

    def search_by_cross_join(paths: DataFrame) -> DataFrame:
        pairs = cross_join_routes(
            paths,
            routes,
            n_routes,
            min(route_paths.max_bytes(n_routes), route_paths.n_bytes),
        )
        candidates = with_dtw_distances(pairs, trips, route_paths).withColumn(
            "route_id", F.col("other.id")
        )
        candidates = candidates.select("path.id", "path", "route_id", "distance")
        return top_k_per_group(candidates, ["id"], ["distance", "route_id"]).drop(
            "id", "place"
        )

    paths = df.select("path")
    is_inline = F.col("path.length") <= trips.inline_cells
    collected_routes = (
        sorted(routes.select("other.*").collect())
        if n_routes <= MAX_INLINE_ROUTES
        else []
    )
    if not collected_routes or any(route.lat is None for route in collected_routes):
        return search_by_cross_join(paths)
    route_ids = F.lit([route.id for route in collected_routes]).cast(
        f"array<{dict(routes.select('other.*').dtypes)['id']}>"
    )
    matches = spread(paths.where(is_inline), "path.id").withColumn(
        "found", nearest_route(F.col("path"), collected_routes)
    )
    nearest = matches.select(
        "path", route_ids[F.col("found.number")].alias("route_id"), "found.distance"
    )
    long_paths = paths.where(~is_inline)
    return (
        nearest
        if trips.all_inline or long_paths.isEmpty()
        else nearest.union(search_by_cross_join(long_paths))
    )


def compute_dtw_distances(trips: Paths, templates: Paths) -> DataFrame:
    """Compute DTW distances between all trips and templates with non-empty paths, with each trip's `path_length`."""
    pairs = _cross_join_templates(trips.moving_trips, templates.moving_trips, templates)
    return (
        with_dtw_distances(pairs, trips, templates)
        .withColumn("path_length", F.col("path.length"))
        .drop("path", "other")
    )


def compute_template_distances(trips: Paths, templates: Paths) -> DataFrame:
    """Compute `lat_distance` and `lon_distance` for every trip-template pair; null if either path is empty."""

    def select_path_lengths(paths: Paths) -> DataFrame:
        return paths.trips.select(
            paths.key, F.struct("path.id", "path.length").alias("path")
        )

    pairs = _cross_join_templates(
        select_path_lengths(trips), select_path_lengths(templates), templates
    )
    empty_path_pairs = pairs.where(F.least("path.length", "other.length") == 0).select(
        "order_id", "template_id"
    )
    distances = compute_dtw_distances(trips, templates).unionByName(
        empty_path_pairs, allowMissingColumns=True
    )
    return distances.select("order_id", "template_id", "lat_distance", "lon_distance")


def find_nearest_templates(trips: Paths, templates: Paths) -> DataFrame:
    """Return each trip's two nearest templates by total distance. Ties go to the lowest template id."""
    ranked = top_k_per_group(
        compute_dtw_distances(trips, templates),
        ["order_id"],
        ["distance", "template_id"],
        2,
    )
    all_trip_ids = trips.trips.select("order_id")
    pivot_columns = [
        F.max(F.when(F.col("place") == rank, F.col(name))).alias(prefix + name)
        for rank, prefix in ((1, ""), (2, "second_"))
        for name in ("template_id", "distance")
    ]
    return (
        ranked.unionByName(all_trip_ids, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*pivot_columns)
    )


def with_pair_paths(
    assignments: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Add the trip (`path`) and template (`other`) path structs by joining on `order_id` and `template_id`."""
    routes = broadcast_if_small(
        _templates_to_routes(templates.trips), templates.n_bytes
    )
    with_paths = assignments.join(trips.trips.select("order_id", "path"), "order_id")
    return spread(with_paths, "order_id", "template_id").join(routes, "template_id")


def align_to_templates(
    assignments: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Return the DTW-aligned cells for each `order_id`, `axis` and `template_id` in the materialized `assignments`."""
    return compute_dtw_alignments(
        with_pair_paths(assignments, trips, templates), trips, templates
    )


def align_to_nearest_templates(trips: Paths, templates: Paths) -> DataFrame:
    """Align each trip, per axis, to the nearest template on that axis and return the aligned cells."""
    nearest_per_axis = [
        F.min(
            F.struct(
                F.col(f"{axis}_distance").alias("distance"),
                "template_id",
                F.lit(axis).alias("axis"),
            )
        )
        for axis in AXES
    ]
    assignments = (
        compute_dtw_distances(trips, templates)
        .groupBy("order_id")
        .agg(F.inline(F.array(*nearest_per_axis)))
    )
    return align_to_templates(
        materialize(assignments.select("order_id", "axis", "template_id")),
        trips,
        templates,
    )


def warp_onto_templates(alignments: DataFrame) -> DataFrame:
    """Compute the mean, in degrees, of each trip's cells aligned to each template position.

    Expects the output of `align_to_nearest_templates`. Partial sums are partitioned by trip rather than by position,
    which keeps a trip's rows adjacent so that its id compresses well. Even a very long trip has only a few rows per
    template position.
    """
    keys = ["order_id", "axis", "template_id", "template_pos"]
    aggregates = [("trip_cell", "count"), ("trip_cell", "sum")]
    partial_sums = spread(
        aggregate_within_partitions(
            alignments, keys, aggregates, "trip_cell_count bigint, trip_cell_sum bigint"
        ),
        "order_id",
    )
    n_matched = F.sum("trip_cell_count")
    mean = cell_to_degrees(F.sum("trip_cell_sum") / n_matched)
    return partial_sums.groupBy(keys).agg(
        n_matched.alias("n_matched"), mean.alias("warped_degrees")
    )


def deviation_profile(alignments: DataFrame) -> DataFrame:
    """Summarize the offset of aligned trips from their template, in cells, per template position and axis.

    Expects the output of `align_to_nearest_templates`.
    """
    offset = (F.col("trip_cell") - F.col("template_cell")).cast("bigint")
    return alignments.groupBy("template_id", "axis", "template_pos").agg(
        F.count_distinct("order_id").alias("n_trips"),
        F.count("*").alias("n_pairs"),
        F.sum(offset).alias("sum_offset"),
        F.sqrt(F.avg(offset * offset)).alias("rms_offset"),
    )


def match_open_trips(trips: Paths, templates: Paths) -> DataFrame:
    """Match each in-progress trip to its nearest template prefix, with the route's remaining length and destination."""
    pairs = _cross_join_templates(
        trips.moving_trips, templates.moving_trips, templates, "last_lat", "last_lon"
    )
    n_matched = F.col("n_cells").cast("int")
    candidates = with_best_prefix_match(pairs, trips, templates).select(
        "order_id",
        "template_id",
        n_matched.alias("matched_cells"),
        (F.col("other.length") - n_matched).cast("int").alias("remaining_cells"),
        "distance",
        *(F.col(f"last_{axis}").alias(f"dest_{axis}") for axis in AXES),
    )
    return top_k_per_group(candidates, ["order_id"], ["distance", "template_id"]).drop(
        "place"
    )


def _templates_to_routes(template_rows: DataFrame, *columns: str) -> DataFrame:
    return template_rows.select("template_id", F.col("path").alias("other"), *columns)


def _cross_join_templates(
    trip_rows: DataFrame, template_rows: DataFrame, templates: Paths, *columns: str
) -> DataFrame:
    routes = _templates_to_routes(template_rows, *columns)
    return cross_join_routes(
        trip_rows.select("order_id", "path"),
        routes,
        templates.n_paths,
        templates.n_bytes,
    )
