"""Test dynamic time warping (DTW) against a reference implementation, for whole and chunked paths."""

import random
from collections import defaultdict
from itertools import product
from statistics import fmean
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tests.support import assert_rows_equal, create_valid_fixes_df, collect_tuples
from tests.town import interpolate_cells, make_trip_fixes
from tripgrid.functions import warping
from tripgrid.operators import templates
from tripgrid.operators.paths import Paths
from tripgrid.operators.refinement import refine_templates
from tripgrid.plans import routes
from tripgrid.settings import BROADCAST_BYTES, CHUNK_CELLS, RELAY_CHUNKS

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14) | st.lists(
    st.integers(-180_000, 180_000), min_size=1, max_size=40
)


def arrays(sequences):
    return pa.array(sequences, pa.list_(pa.int32()))


def positions(matches):
    return sorted((match["template_pos"], match["trip_pos"]) for match in matches)


def create_paths(spark, rows, key_col="order_id"):
    fixes_df = create_valid_fixes_df(spark, [(str(row[0]), *row[1:]) for row in rows])
    keyed_df = fixes_df.withColumnRenamed("order_id", key_col)
    return Paths.from_fixes(
        (
            keyed_df
            if key_col == "order_id"
            else keyed_df.withColumn(key_col, keyed_df[key_col].cast("bigint"))
        ),
        key_col,
    )


def expected_distances(trips, template_trips):
    for trip, template in product(trips, template_trips):
        axis_pairs = zip(
            naive.split_by_axis(trip.path).values(),
            naive.split_by_axis(template.path).values(),
        )
        yield trip.id, template.id, *(
            naive.cost(x, y) if x and y else None for x, y in axis_pairs
        )


def expected_matches(trips, template_trips):
    for trip in (trip for trip in trips if trip.path):
        for axis, x in naive.split_by_axis(trip.path).items():
            candidates = [
                (template.id, naive.split_by_axis(template.path)[axis])
                for template in template_trips
                if template.path
            ]
            template_id, y = min(
                candidates, key=lambda candidate: naive.cost(x, candidate[1])
            )
            yield from (
                (trip.id, axis, template_id, i, j, y[i], x[j])
                for i, j in naive.dtw_alignment(x, y)
            )


def expected_prefix_matches(trips, template_trips):
    for trip in (trip for trip in trips if trip.path):
        distance, template_id, k, template = min(
            (naive.dtw_distance(trip.path, template.path[:k]), template.id, k, template)
            for template in template_trips
            for k in range(1, len(template.path) + 1)
        )
        yield trip.id, template_id, k, len(template.path) - k, distance, *template.label


@pytest.fixture(scope="module")
def drives(town_rows):
    return naive.trips(town_rows["template_fixes"])


@pytest.mark.parametrize(
    ("trip", "template", "cost", "path"),
    [
        ([1, 2, 3], [1, 2, 2, 3], 0, [(0, 0), (1, 1), (2, 1), (3, 2)]),
        ([1, 3, 4], [1, 2, 5], 2, [(0, 0), (1, 1), (2, 2)]),
        ([1], [2, 3], 5, [(0, 0), (1, 0)]),
        ([0, 0], [0, 0], 0, [(0, 0), (0, 1), (1, 1)]),
    ],
)
def test_alignments_match_hand_computed_values(trip, template, cost, path):
    x, y = arrays([trip]), arrays([template])
    assert warping._costs(x, y, y, x).to_pylist() == [
        {"lat_distance": cost, "lon_distance": cost}
    ]
    assert positions(warping._alignments_batch(x, y).to_pylist()[0]) == path


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=12))
def test_batches_of_mixed_lengths_and_ranges(pairs):
    x, y = map(arrays, zip(*pairs))
    null_boundary = pa.nulls(len(pairs), pa.list_(pa.int64()))
    prefix_costs = [[row[-1] for row in naive.cost_matrix(*pair)[1:]] for pair in pairs]
    paths = [naive.dtw_alignment(*pair) for pair in pairs]
    assert [
        tuple(costs.values()) for costs in warping._costs(x, x, y, x).to_pylist()
    ] == [(pair_costs[-1], 0) for pair_costs in prefix_costs]
    assert warping._open_ended_costs_batch(x, y).to_pylist() == prefix_costs
    assert [
        edges["along_template"][1:]
        for edges in warping._tile_edges_batch(
            x, y, null_boundary, null_boundary
        ).to_pylist()
    ] == prefix_costs
    assert list(map(positions, warping._alignments_batch(x, y).to_pylist())) == paths
    for step_bytes in (warping._STEP_BYTES, 5):
        with patch.object(warping, "_STEP_BYTES", step_bytes):
            assert (
                list(
                    map(
                        positions,
                        warping._tile_alignments_batch(x, y, null_boundary)
                        .field("matches")
                        .to_pylist(),
                    )
                )
                == paths
            )


def test_distances_to_all_templates(spark, town, town_trips, drives, cut_small):
    assert_rows_equal(
        routes.dtw_distance_join(spark, town), expected_distances(town_trips, drives)
    )


def test_nearest_templates_above_broadcast_threshold(
    spark, town, town_trips, drives, configure
):
    configure({BROADCAST_BYTES: 1})
    expected = []
    for trip in town_trips:
        ranked = sorted(
            (naive.dtw_distance(trip.path, template.path), template.id)
            for template in drives
            if template.path and trip.path
        )
        first, second = (ranked + [(None, None)] * 2)[:2]
        expected.append((trip.id, *first[::-1], *second[::-1]))
    assert_rows_equal(routes.nearest_template(spark, town), expected)


def test_alignments_warped_means_and_deviation_profiles(
    spark, town, town_trips, drives
):
    matches = list(expected_matches(town_trips, drives))
    assert_rows_equal(
        routes.dtw_alignment(spark, town),
        [(*match[:5], (match[5] - match[6]) ** 2) for match in matches],
    )

    cells = defaultdict(list)
    offsets = defaultdict(list)
    for order_id, axis, template_id, i, _, template_cell, trip_cell in matches:
        cells[order_id, axis, template_id, i].append(trip_cell)
        offsets[template_id, axis, i].append((order_id, trip_cell - template_cell))
    assert_rows_equal(
        routes.warp_to_template(spark, town),
        [(*key, len(v), fmean(v) / 1000) for key, v in cells.items()],
    )
    assert_rows_equal(
        routes.template_deviation_profile(spark, town),
        [
            (
                *key,
                len(dict(pairs)),
                len(pairs),
                sum(d for _, d in pairs),
                fmean(d * d for _, d in pairs) ** 0.5,
            )
            for key, pairs in offsets.items()
        ],
    )


def test_open_trips_match_template_prefixes(spark, town, town_rows, drives):
    expected = expected_prefix_matches(naive.trips(town_rows["open_fixes"]), drives)
    assert_rows_equal(routes.open_trip_template_match(spark, town), expected)


def generate_random_tracks(rng, lengths):
    """Generate random tracks on a tiny grid, so that alignments contain many ties."""
    cells = [(north, east) for north in range(4) for east in range(3)]
    return [
        row
        for key, n in lengths.items()
        for row in make_trip_fixes(key, rng.choices(cells, k=n))
    ]


def test_aligns_chunked_trips_via_relay_and_crossing_tables(spark, configure):
    configure({CHUNK_CELLS: 8, RELAY_CHUNKS: 2})
    rng = random.Random(1)
    trip_rows = generate_random_tracks(rng, {"whole": 6, "relayed": 16, "crossed": 41})
    template_rows = generate_random_tracks(rng, {1: 8, 2: 3})
    trips = create_paths(spark, trip_rows)
    short_templates = create_paths(spark, template_rows, "template_id")
    naive_inputs = naive.trips(trip_rows), naive.trips(template_rows)
    matches_df = templates.align_to_nearest_templates(trips, short_templates)
    assert_rows_equal(
        matches_df.select("order_id", "axis", "template_id", *warping.MATCH_FIELDS),
        expected_matches(*naive_inputs),
    )


def test_chunked_trips_with_chunked_templates(spark, configure):
    configure({CHUNK_CELLS: 8})
    rng = random.Random(2)
    trip_rows = generate_random_tracks(rng, {"short": 4, "long": 22, "still": 1})
    template_rows = generate_random_tracks(rng, {1: 15, 2: 2})
    trips = create_paths(spark, trip_rows)
    long_templates = create_paths(spark, template_rows, "template_id")
    naive_inputs = naive.trips(trip_rows), naive.trips(template_rows)
    assert_rows_equal(
        templates.compute_template_distances(trips, long_templates),
        expected_distances(*naive_inputs),
    )
    assert_rows_equal(
        templates.match_open_trips(trips, long_templates),
        expected_prefix_matches(*naive_inputs),
    )
    matches_df = templates.align_to_nearest_templates(trips, long_templates)
    assert_rows_equal(
        matches_df.select("order_id", "axis", "template_id", *warping.MATCH_FIELDS),
        expected_matches(*naive_inputs),
    )
    assert max(match[3] for match in expected_matches(*naive_inputs)) >= 8


def test_refinement_moves_template_toward_trips_and_optionally_excludes_outliers(spark):
    def make_route(north):
        return interpolate_cells([(north, 0), (north, 20)])

    trip_rows = [
        row
        for n, north in enumerate([9, 10, 10, 10, 11, 40])
        for row in make_trip_fixes(f"trip-{n}", make_route(north))
    ]
    initial_templates = create_paths(
        spark,
        make_trip_fixes(1, make_route(13))
        + make_trip_fixes(2, make_route(80))
        + make_trip_fixes(3, [(0, 0)]),
        "template_id",
    )
    with_outliers_df = refine_templates(
        create_paths(spark, trip_rows), initial_templates
    ).select("template_id", "refined_lat", "n_trips")
    assert set(collect_tuples(with_outliers_df)) == {(1, 34.215, 6), (2, 34.28, 0)}
    refined_df = refine_templates(
        create_paths(spark, trip_rows), initial_templates, max_offset_cells=5
    )
    lons = list(enumerate((108910 + east) / 1000 for east in range(1, 21)))
    assert sorted(collect_tuples(refined_df)) == [
        *(
            (1, pos, 34.21, lon, 34.213, lon, 5, 188.0, 8.0, 2, True)
            for pos, lon in lons
        ),
        *(
            (2, pos, 34.28, lon, 34.28, lon, 0, None, None, 2, True)
            for pos, lon in lons
        ),
    ]
