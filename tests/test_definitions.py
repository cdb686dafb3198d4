"""Compare reports with plain-Python reference implementations, using the synthetic dataset plus boundary-case trips."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from math import asin, ceil, cos, log2, radians, sin, sqrt
from statistics import fmean, pvariance

import pytest

from tests import naive
from tests.naive import cell, in_grid, sector, zone
from tests.support import assert_rows_equal, collect_tuples
from tests.town import timestamp_at, make_trip_fixes, make_fix, write_tables
from tripgrid.plans.catalogue import QUERIES
from tripgrid.sources.storage import materialize, get_shared_folder

GRIDS = [(1, 1000, 34200, 34290, 108910, 109000), (2, 100, 3420, 3424, 10891, 10895)]
PREFIX_LENGTHS = range(1, 50)
BOUNDARY_FIXES = [
    *(
        make_fix("stays", seconds, north, 1)
        for seconds, north in [(0, 1), (120, 1), (121, 2), (240.999999, 2), (241, 1)]
    ),
    *(make_fix("steps", seconds, 300, 300) for seconds in (0, 1, 61, 121.000001, 122)),
    *make_trip_fixes(
        "spikes", [(1, 1), (6, 1), (1, 1), (7, 1), (1, 1), (20, 1), (7, 1)]
    ),
    *make_trip_fixes(
        "edges", [(0, 90), (1, 0), (90, 90), (91, 90), (90, 89), (0, 0), (0, -1)]
    ),
]
REFERENCE_IMPLEMENTATIONS = {}


def definition(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def haversine_metres(a, b):
    lat_term, lon_term = (sin(radians(b[axis] - a[axis]) / 2) ** 2 for axis in (1, 2))
    return (
        2
        * 6_371_000
        * asin(
            min(1, sqrt(lat_term + lon_term * cos(radians(a[1])) * cos(radians(b[1]))))
        )
    )


def n_changes(values):
    return sum(a != b for a, b in pairwise(values))


def format_cells(cells):
    return ",".join(f"{lat}:{lon}" for lat, lon in cells)


def mean_label(trips):
    return map(fmean, zip(*(trip.label for trip in trips)))


def is_in_grid(grid_cell, grid):
    return grid[2] <= grid_cell[0] <= grid[3] and grid[4] <= grid_cell[1] <= grid[5]


@definition
def quantize_fixes(trips):
    for trip in trips:
        for fix in trip.fixes:
            yield trip.id, *fix, *cell(fix), *(
                index / 1000 for index in cell(fix)
            ), in_grid(cell(fix))


@definition
def trip_motion_summary(trips):
    for trip in trips:
        first, last, steps = trip.fixes[0], trip.fixes[-1], list(pairwise(trip.fixes))
        direct_m = haversine_metres(first, last)
        driven_m = float(sum(haversine_metres(*step) for step in steps))
        max_gap = max(((b[0] - a[0]).total_seconds() for a, b in steps), default=0.0)
        duration = (last[0] - first[0]).total_seconds()
        yield trip.id, len(trip.fixes), duration, direct_m, driven_m, max_gap, (
            driven_m / direct_m if direct_m else None
        )


@definition
def trip_stops(trips):
    for trip in trips:
        stays = [list(stay) for _, stay in groupby(trip.fixes, cell)]
        for stop_no, stay in enumerate(
            stay for stay in stays if (stay[-1][0] - stay[0][0]).total_seconds() >= 120
        ):
            yield trip.id, stop_no, *cell(stay[0]), stay[0][0], stay[-1][0], len(stay)


@definition
def path_noise_audit(trips):
    def is_jump(a, b):
        return max(abs(a[0] - b[0]), abs(a[1] - b[1])) > 5

    for trip in trips:
        cells = list(map(cell, sorted(set(trip.fixes))))
        triples = enumerate(zip(cells, cells[1:], cells[2:]), 1)
        spike_indices = {
            i
            for i, (a, b, c) in triples
            if is_jump(a, b) and is_jump(b, c) and not is_jump(a, c)
        }
        clean_length = n_changes(
            grid_cell for i, grid_cell in enumerate(cells) if i not in spike_indices
        )
        yield trip.id, len(trip.path), len(spike_indices), clean_length, sum(
            a == b for a, b in zip(trip.path, trip.path[2:])
        )


@definition
def zone_speed_by_hour(trips):
    steps = [
        (a, t.id, haversine_metres(a, b), (b[0] - a[0]).total_seconds())
        for t in trips
        for a, b in pairwise(t.fixes)
    ]
    valid_steps = [
        step for step in steps if 1 <= step[3] <= 60 and step[2] <= 50 * step[3]
    ]
    for key, group in group_by_key(
        ((*zone(start), start[0].hour), rest) for start, *rest in valid_steps
    ).items():
        order_ids, distances, durations = zip(*group)
        yield *key, len(order_ids), len(set(order_ids)), sum(distances) / sum(durations)


@definition
def min_length_tradeoff(trips):
    for min_length in range(max(len(trip.path) for trip in trips) + 1):
        retained = [trip for trip in trips if len(trip.path) >= min_length]
        yield min_length, len(retained), sum(len(trip.fixes) for trip in retained), len(
            {cell(trip.fixes[-1]) for trip in retained}
        )


@definition
def grid_resolution_profile(trips):
    for grid in GRIDS:
        tracks = [[cell(fix, grid[1]) for fix in trip.fixes] for trip in trips]
        lengths = list(map(n_changes, tracks))
        visited_cells = {
            grid_cell
            for track in tracks
            for grid_cell in track
            if is_in_grid(grid_cell, grid)
        }
        end_sectors = {
            track[-1][0] * (grid[5] - grid[4]) + track[-1][1]
            for track in tracks
            if is_in_grid(track[-1], grid)
        }
        yield grid[0], sum(lengths), max(lengths), sum(
            length >= 50 for length in lengths
        ), len(visited_cells), len(end_sectors)


@definition
def trip_grid_coverage(trips):
    for trip, grid in ((trip, grid) for trip in trips for grid in GRIDS):
        inside_mask = [is_in_grid(cell(fix, grid[1]), grid) for fix in trip.fixes]
        if times := [
            fix[0] for fix, is_inside in zip(trip.fixes, inside_mask) if is_inside
        ]:
            n_exits = sum(a > b for a, b in pairwise(inside_mask))
            yield trip.id, grid[0], len(times), len(inside_mask) - len(times), times[
                0
            ], times[-1], n_exits, inside_mask[-1]


@definition
def sector_alias_audit(trips):
    destination_counts = Counter(sector(cell(trip.fixes[-1])) for trip in trips)
    for sector_id, group in group_by_key(
        (sector(cell(fix)), (cell(fix), t.id)) for t in trips for fix in t.fixes
    ).items():
        cells, order_ids = map(set, zip(*group))
        if len(cells) > 1:
            yield sector_id, len(cells), sum(map(in_grid, cells)), len(group), len(
                order_ids
            ), destination_counts[sector_id]


@definition
def sector_transitions(trips):
    steps = [
        (a, b, trip.id)
        for trip in trips
        for a, b in pairwise(map(cell, trip.fixes))
        if in_grid(a) and in_grid(b)
    ]
    transitions = [
        ((sector(a), sector(b)), order_id)
        for a, b, order_id in steps
        if sector(a) != sector(b)
    ]
    outgoing_counts = Counter(transition[0] for transition, _ in transitions)
    for transition, order_ids in group_by_key(transitions).items():
        yield *transition, len(order_ids), len(set(order_ids)), len(
            order_ids
        ) / outgoing_counts[transition[0]]


@definition
def top_destinations_by_hour(trips):
    destinations = [(trip.fixes[0][0].hour, cell(trip.fixes[-1])) for trip in trips]
    for hour, sectors in group_by_key(
        (hour, sector(end_cell)) for hour, end_cell in destinations if in_grid(end_cell)
    ).items():
        for rank, (sector_id, count) in enumerate(
            Counter(sorted(sectors)).most_common(10), 1
        ):
            yield hour, rank, sector_id, count, count / len(sectors)


@definition
def origin_destination_flows(trips):
    origin_counts = Counter(trip.zones[:2] for trip in trips)
    for zones, lengths in group_by_key(
        (trip.zones, len(trip.path)) for trip in trips
    ).items():
        yield *zones, len(lengths), len(lengths) / origin_counts[zones[:2]], sorted(
            lengths
        )[ceil(len(lengths) / 2) - 1]


@definition
def cell_traffic_map(trips):
    for scale in (10, 100, 1000):
        start_counts, end_counts = (
            Counter(cell(trip.fixes[index], scale) for trip in trips)
            for index in (0, -1)
        )
        for grid_cell, order_ids in group_by_key(
            (cell(fix, scale), trip.id) for trip in trips for fix in trip.fixes
        ).items():
            yield scale, *grid_cell, len(order_ids), len(set(order_ids)), start_counts[
                grid_cell
            ], end_counts[grid_cell]


@definition
def frequent_subroutes(trips):
    traversals = group_by_key(
        (format_cells(t.path[start : start + 5]), t.id)
        for t in trips
        for start in range(len(t.path) - 4)
    )
    ranked = sorted(
        (-len(set(order_ids)), -len(order_ids), subroute)
        for subroute, order_ids in traversals.items()
    )
    return [
        (rank, subroute, -n_trips, -n_passes)
        for rank, (n_trips, n_passes, subroute) in enumerate(ranked[:100], 1)
    ]


@definition
def frequent_zone_sequences(trips):
    support = Counter()
    for trip in trips:
        patterns = {()}
        for visited_zone, _ in groupby(map(zone, trip.fixes)):
            patterns |= {
                (*pattern, visited_zone) for pattern in patterns if len(pattern) < 5
            }
        support.update(pattern for pattern in patterns if len(pattern) > 1)
    return [
        (format_cells(zones), len(zones), n)
        for zones, n in support.items()
        if n >= max(5, len(trips) / 50)
    ]


@definition
def markov_destination_odds(trips):
    sequences = (
        [*(visited_zone for visited_zone, _ in groupby(map(zone, trip.fixes))), None]
        for trip in trips
    )
    transition_counts = {
        key: Counter(group)
        for key, group in group_by_key(
            pair for seq in sequences for pair in pairwise(seq)
        ).items()
    }
    for start in transition_counts:
        state_probs, absorption_probs = {start: 1.0}, Counter()
        for _ in range(31):
            next_probs = Counter()
            for source, prob in state_probs.items():
                for target, count in transition_counts[source].items():
                    (next_probs if target else absorption_probs)[target or source] += (
                        prob * count / transition_counts[source].total()
                    )
            state_probs = next_probs
        yield from ((*start, *end, prob) for end, prob in absorption_probs.items())


@definition
def last_cell_baseline(trips):
    for split, group in group_by_key(
        (trip.split, trip) for trip in naive.filter_long_trips(trips)
    ).items():
        for prefix_length, axis in (
            (prefix_length, axis) for prefix_length in PREFIX_LENGTHS for axis in (0, 1)
        ):
            mse = fmean(
                (trip.path[prefix_length - 1][axis] / 1000 - trip.label[axis]) ** 2
                for trip in group
            )
            variance = pvariance(trip.label[axis] for trip in group)
            yield split, prefix_length, ("lat", "lon")[axis], len(group), sqrt(
                mse
            ), 1 - mse / variance


@definition
def remaining_distance_by_prefix(trips):
    for prefix_length in PREFIX_LENGTHS:
        distances = sorted(
            haversine_metres(trip.entries[prefix_length - 1], trip.fixes[-1])
            for trip in naive.filter_long_trips(trips)
        )
        median, p90 = (
            distances[ceil(decile * len(distances) / 10) - 1] for decile in (5, 9)
        )
        yield prefix_length, len(distances), median, p90, sum(
            distance <= 1000 for distance in distances
        )


@definition
def prefix_ambiguity(trips):
    for prefix_length in PREFIX_LENGTHS:
        groups = group_by_key(
            (trip.path[:prefix_length], trip.zones[2:])
            for trip in naive.filter_long_trips(trips)
        ).values()
        entropy = fmean(
            log2(len(end_zones) / end_zones.count(end_zone))
            for end_zones in groups
            for end_zone in end_zones
        )
        yield prefix_length, len(groups), sum(
            len(end_zones) == 1 for end_zones in groups
        ), sum(len(set(g)) > 1 for g in groups), entropy


@definition
def next_cell_accuracy(trips):
    for k in (1, 2, 3):
        train, holdout = (
            [
                (t.path[end - k : end], t.path[end])
                for t in trips
                if t.split == split
                for end in range(k, len(t.path))
            ]
            for split in ("train", "holdout")
        )
        predictions = {
            context: Counter(sorted(cells)).most_common(1)[0][0]
            for context, cells in group_by_key(train).items()
        }
        hits = [
            predictions[context] == next_cell
            for context, next_cell in holdout
            if context in predictions
        ]
        yield k, len(predictions), len(holdout), len(hits), sum(hits)


@definition
def prefix_lookup_destinations(trips):
    train = naive.filter_long_trips(trips, "train")
    for trip in naive.filter_long_trips(trips, "holdout"):
        matches = {
            k: [candidate for candidate in train if candidate.path[:k] == trip.path[:k]]
            for k in range(11)
        }
        match_length = max(k for k in matches if matches[k])
        yield trip.id, match_length, len(matches[match_length]), *mean_label(
            matches[match_length]
        ), *trip.label


@definition
def nearest_prefix_destinations(trips):
    def squared_distance(a, b):
        return sum(
            (x - y) ** 2
            for cell_a, cell_b in zip(a.path[:3], b.path)
            for x, y in zip(cell_a, cell_b)
        )

    for trip in naive.filter_long_trips(trips, "holdout"):
        neighbours = sorted(
            naive.filter_long_trips(trips, "train"),
            key=lambda t: (squared_distance(trip, t), t.id),
        )[:5]
        yield trip.id, len(neighbours), squared_distance(
            trip, neighbours[-1]
        ), *mean_label(neighbours), *trip.label


@pytest.fixture(scope="module")
def feed(town_rows):
    return town_rows["gps_fixes"] + BOUNDARY_FIXES


@pytest.fixture(scope="module")
def results(spark, feed, tmp_path_factory):
    """Run all report queries concurrently, since a single query leaves most cores idle."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("boundaries"), gps_fixes=feed, grid_specs=GRIDS
    )
    get_shared_folder(spark)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda key: materialize(QUERIES[key](spark, data_dir)), name
            )
            for name in REFERENCE_IMPLEMENTATIONS
        }


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_report_matches_reference_implementation(results, feed, name):
    assert_rows_equal(
        results[name].result(), REFERENCE_IMPLEMENTATIONS[name](naive.trips(feed))
    )
