"""Test trip similarity searches against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import product
from math import ceil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import naive
from tests.support import assert_rows_equal, create_valid_fixes_df, collect_tuples
from tests.town import interpolate_cells, make_trip_fixes
from tripgrid.functions.block_search import _value_lower_bounds
from tripgrid.functions.bounds import (
    endpoint_costs,
    envelope_lower_bound,
    interior_lower_bound,
    summarize_path,
)
from tripgrid.functions.travel import compute_travel
from tripgrid.functions.warping import Sequences
from tripgrid.operators.medoid_proof import find_better_medoids
from tripgrid.operators.medoids import PANEL_SIZE, route_clusters
from tripgrid.operators.neighbours import find_nearest_paths
from tripgrid.operators.paths import Paths
from tripgrid.operators.peers import find_most_similar_peers
from tripgrid.operators.warping import with_inline_distances
from tripgrid.plans import prefixes, routes
from tripgrid.settings import CHUNK_CELLS, SHARD_ROWS, SLICE_ROWS
from tripgrid.sources.storage import materialize


def expected_peers(trips):
    groups = defaultdict(list)
    for trip in (trip for trip in trips if trip.path):
        groups[trip.fixes[0][0].date(), trip.zones].append(trip)
    for group in groups.values():
        for trip in group:
            peers = [
                (naive.dtw_distance(trip.path, peer.path), peer.id)
                for peer in group
                if peer is not trip
            ]
            yield trip.id, len(peers), *min(peers, default=(None, None))[::-1]


def summed_distances(group):
    return {
        trip.id: sum(naive.dtw_distance(trip.path, other.path) for other in group)
        for trip in group
    }


def filter_trips_in_grid(trips):
    return [trip for trip in trips if trip.path and all(map(naive.in_grid, trip.path))]


def test_lower_bounds_never_exceed_distance_and_are_often_tight(spark):
    rng = random.Random(5)

    def generate_path(radius):
        return tuple(
            (rng.randint(-radius, radius), 64 + rng.randint(-radius, radius))
            for _ in range(rng.randint(1, 6))
        )

    pairs = [
        (generate_path(radius), generate_path(radius))
        for radius in (1, 3, 8, 70, 90_000)
        for _ in range(600)
    ]
    rows = [
        (
            *((*naive.split_by_axis(path).values(), len(path)) for path in pair),
            naive.dtw_distance(*pair),
        )
        for pair in pairs
    ]
    path_type = "struct<lat array<int>, lon array<int>, length int>"
    pairs_df = spark.createDataFrame(
        rows, f"a {path_type}, b {path_type}, distance bigint"
    )
    pairs_df = pairs_df.withColumns(
        {f"outline_{side}": summarize_path(side) for side in "ab"}
    )
    interior_bound = interior_lower_bound("outline_a", "outline_b")
    results = collect_tuples(
        pairs_df.select(
            endpoint_costs("outline_a", "outline_b", "a.length"),
            interior_bound,
            "distance",
        )
    )
    assert all(
        endpoint_cost + interior_cost <= distance
        for endpoint_cost, interior_cost, distance in results
    )

    def compute_axis_bounds(axis):
        sides = (
            Sequences.of(pa.array([naive.split_by_axis(path)[axis] for path in side]))
            for side in zip(*pairs)
        )
        return _value_lower_bounds(*sides).diagonal()

    block_results = [
        (endpoint_cost, bound, distance)
        for (endpoint_cost, _, distance), bound in zip(
            results, compute_axis_bounds("lat") + compute_axis_bounds("lon")
        )
    ]
    assert all(bound <= distance for _, bound, distance in block_results)
    assert (
        sum(
            endpoint_cost < bound == distance
            for endpoint_cost, bound, distance in block_results
        )
        > 100
    )


def test_travel_lower_bound_for_paths_with_equal_endpoints_and_extrema(spark):
    rng = random.Random(6)

    def generate_path():
        lat_cells = [
            step
            for cell in range(-20, 21)
            for step in rng.choice([[cell]] * 9 + [[cell, cell - 1, cell]])
        ]
        return tuple((cell, 0) for cell in [-21, *lat_cells, 21])

    pairs = [(generate_path(), generate_path()) for _ in range(200)]
    rows = [
        (
            *((*naive.split_by_axis(path).values(), len(path)) for path in pair),
            naive.dtw_distance(*pair),
        )
        for pair in pairs
    ]
    path_type = "struct<lat array<int>, lon array<int>, length int>"
    pairs_df = spark.createDataFrame(
        rows, f"a {path_type}, b {path_type}, distance bigint"
    )
    for side in "ab":
        pairs_df = pairs_df.withColumns(
            {"outline": summarize_path(side), "travel": compute_travel(side)}
        )
        pairs_df = pairs_df.withColumn(f"of_{side}", F.struct("outline.*", "travel.*"))
    fields = pairs_df.schema["of_b"].dataType.names
    pairs_df = pairs_df.withColumns(
        {
            f"{prefix}_{name}": F.col("of_b")[name]
            for prefix in ("low", "high")
            for name in fields
        }
    )
    bounds, distances = zip(
        *collect_tuples(
            pairs_df.select(envelope_lower_bound("of_a", "a.length"), "distance")
        )
    )
    assert (
        all(bound <= distance for bound, distance in zip(bounds, distances))
        and sum(bounds) > sum(distances) / 2
    )


def test_knn_pruning_keeps_true_neighbours_of_random_paths(spark, cut_small):
    rng = random.Random(3)
    paths = {}
    for n in range(260):
        centre, radius = rng.choice([0, 0, 9, -40, 80_000]), rng.choice([1, 1, 3, 30])
        cells = [
            (centre + rng.randint(-radius, radius), rng.randint(-radius, radius))
            for _ in range(rng.randint(1, 5))
        ]
        paths[f"path-{n:03}"] = tuple(cells)
    rows = [
        ((path_id, len(path), *naive.split_by_axis(path).values()),)
        for path_id, path in paths.items()
    ]
    paths_df = spark.createDataFrame(
        rows, "path struct<id string, length int, lat array<int>, lon array<int>>"
    )
    paths_df = materialize(paths_df.withColumn("outline", summarize_path("path")))
    is_query = F.col("path.id") < "path-130"
    expected = [
        (query_id, item_id, distance, rank)
        for query_id in list(paths)[:130]
        for rank, (distance, item_id) in enumerate(
            sorted(
                (naive.dtw_distance(paths[query_id], paths[item_id]), item_id)
                for item_id in list(paths)[130:]
            )[:3],
            1,
        )
    ]
    assert_rows_equal(
        find_nearest_paths(
            paths_df.where(is_query),
            paths_df.where(~is_query),
            with_inline_distances,
            k=3,
        ),
        expected,
    )


def test_most_similar_peers(spark, town, town_trips, cut_small):
    assert_rows_equal(routes.dtw_similar_trips(spark, town), expected_peers(town_trips))


@pytest.mark.parametrize("block_size", [9, 24, 256])
def test_peers_in_large_group_of_random_paths(spark, configure, block_size):
    configure({SHARD_ROWS: block_size, SLICE_ROWS: 3 * block_size})
    rng, rows = random.Random(block_size), []
    for n in range(200):
        max_offset = rng.choice([1, 1, 3, 9, 50_000])
        detour = [
            (rng.randint(0, max_offset), rng.randint(0, max_offset))
            for _ in range(rng.randint(0, 6))
        ]
        rows += make_trip_fixes(
            f"trip-{n}", [(5, 5), *detour, (rng.randint(0, 4), rng.randint(0, 4))]
        )
    assert_rows_equal(
        find_most_similar_peers(Paths.from_fixes(create_valid_fixes_df(spark, rows))),
        expected_peers(naive.trips(rows)),
    )


def test_peers_with_chunked_paths(spark, configure):
    configure({CHUNK_CELLS: 6})
    tracks = {
        "a-long": [(0, 0), (1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4)],
        "b-long": [
            (0, 0),
            (1, 1),
            (5, 1),
            (5, 7),
            (2, 7),
            (2, 2),
            (6, 2),
            (6, 6),
            (4, 4),
        ],
        "c-short": [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)],
        "d-short": [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)],
    }
    rows = [
        row for name, cells in tracks.items() for row in make_trip_fixes(name, cells)
    ]
    assert_rows_equal(
        find_most_similar_peers(Paths.from_fixes(create_valid_fixes_df(spark, rows))),
        expected_peers(naive.trips(rows)),
    )


def test_predicts_destination_from_most_similar_prefix(spark, town, town_trips):
    expected = []
    for trip in naive.filter_long_trips(town_trips, "holdout"):
        candidates = [
            (
                naive.dtw_distance(trip.path[:10], train_trip.path[:10]),
                train_trip.id,
                *train_trip.label,
            )
            for train_trip in naive.filter_long_trips(town_trips, "train")
            if all(abs(a - b) <= 3 for a, b in zip(trip.path[0], train_trip.path[0]))
        ]
        distance, neighbour_id, *prediction = min(candidates, default=[None] * 4)
        expected.append((trip.id, neighbour_id, distance, *prediction, *trip.label))
    assert_rows_equal(prefixes.dtw_prefix_destinations(spark, town), expected)


def test_representative_routes_approximate_exact_medoids(spark, town, town_trips):
    groups = defaultdict(list)
    for trip in filter_trips_in_grid(town_trips):
        groups[trip.zones].append(trip)
    representatives = collect_tuples(routes.approx_representative_routes(spark, town))
    assert sorted(row[:5] for row in representatives) == sorted(
        (*key, len(v)) for key, v in groups.items() if len(v) >= 3
    )
    assert max(row[4] for row in representatives) > PANEL_SIZE
    for *zones, n_trips, order_id in representatives:
        distance_sums = summed_distances(groups[tuple(zones)])
        assert distance_sums[order_id] <= (1.1 if n_trips > PANEL_SIZE else 1) * min(
            distance_sums.values()
        )


def generate_scattered_road_fixes(n_roads, n_trips):
    rng, rows = random.Random(5), []
    for road, n in product(range(n_roads), range(n_trips)):
        waypoints = [
            (
                road // 4 * 28 + offset + rng.randrange(4),
                road % 4 * 22 + offset + rng.randrange(4),
            )
            for offset in (0, 6)
        ]
        rows += make_trip_fixes(f"trip-{road}-{n}", interpolate_cells(waypoints))
    return rows


def test_large_cluster_medoids_are_within_approximation_bound(spark):
    rows = generate_scattered_road_fixes(12, PANEL_SIZE + 4)
    trips = {trip.id: trip for trip in naive.trips(rows)}
    clusters = defaultdict(list)
    for order_id, _, medoid, _ in collect_tuples(
        route_clusters(
            Paths.from_fixes(create_valid_fixes_df(spark, rows)), min_length=1
        )
    ):
        clusters[medoid].append(trips[order_id])
    assert len(clusters) == 12 and max(map(len, clusters.values())) > PANEL_SIZE
    for medoid, distance_sums in zip(
        clusters, map(summed_distances, clusters.values())
    ):
        assert distance_sums[medoid] <= 1.25 * min(distance_sums.values())


def test_replaces_only_medoids_exceeding_approximation_bound(spark):
    rows = generate_scattered_road_fixes(3, 30) + make_trip_fixes(
        "trip-0-far", interpolate_cells([(80, 80), (70, 85)])
    )
    members, expected = [], {}
    for road in range(3):
        group = {
            trip.id: trip
            for trip in naive.trips(rows)
            if trip.id.startswith(f"trip-{road}")
        }
        distance_sums = summed_distances(group.values())
        ranked = sorted(
            distance_sums, key=lambda order_id: (distance_sums[order_id], order_id)
        )
        n_within_bound = sum(
            total <= 1.25 * distance_sums[ranked[0]] for total in distance_sums.values()
        )
        medoid = ranked[n_within_bound - road % 2]
        members += [
            (order_id, medoid, naive.dtw_distance(trip.path, group[medoid].path))
            for order_id, trip in group.items()
        ]
        expected |= {} if road % 2 else {medoid: ranked[0]}
    paths = Paths.from_fixes(create_valid_fixes_df(spark, rows))
    assignments_df = spark.createDataFrame(
        members, ["order_id", "medoid_order_id", "distance"]
    ).join(paths.trips, "order_id")
    assert find_better_medoids(materialize(assignments_df), 1.25, paths) == expected


def test_rare_routes_get_own_clusters_among_many_duplicates(spark):
    lat_offsets = [10] * 400 + [20, 30]
    rows = [
        row
        for n, north in enumerate(lat_offsets)
        for row in make_trip_fixes(f"trip-{n}", [(north, 0), (north, 1), (north, 2)])
    ]
    clusters_df = route_clusters(
        Paths.from_fixes(create_valid_fixes_df(spark, rows)), k=4, min_length=1
    )
    sizes_df = (
        clusters_df.groupBy("medoid_order_id")
        .agg(F.count("*"), F.max("distance"))
        .drop("medoid_order_id")
    )
    assert_rows_equal(sizes_df, [(400, 0), (1, 0), (1, 0)])


def test_route_overlap_has_no_false_positives_and_high_recall(
    spark, town, town_trips, cut_small
):
    cells = {trip.id: set(trip.path) for trip in naive.filter_long_trips(town_trips)}
    overlaps = {
        (a, b): len(cells[a] & cells[b]) / len(cells[a] | cells[b])
        for a in cells
        for b in cells
        if a != b
    }
    ids_with_match = {a for (a, _), overlap in overlaps.items() if overlap >= 0.6}
    rows = collect_tuples(routes.approx_route_overlap(spark, town))
    assert 0 < len(ids_with_match) < len(cells)
    assert (
        len({row[0] for row in rows})
        == len(rows)
        >= len(ids_with_match) - ceil(0.05 * len(ids_with_match))
    )
    assert all(
        overlap == pytest.approx(overlaps[a, b]) and overlap >= 0.6
        for a, b, overlap in rows
    )
