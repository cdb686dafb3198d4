"""Tests that the nearest-route search is exact and prunes candidate routes. All paths are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tripgrid.functions import nearest
from tripgrid.functions.warping import Sequences, pair_costs


def random_walks(rng, n_paths, width):
    paths = [
        rng.randrange(width) + np.cumsum(rng.choices((-1, 0, 1), k=rng.randint(1, 9)))
        for _ in range(n_paths)
    ]
    return Sequences.of(
        pa.array([path.tolist() for path in paths], pa.list_(pa.int32()))
    )


@pytest.mark.parametrize(("width", "most_per_trip"), [(2, 8), (90, 2), (300_000, 2)])
def test_nearest_route_matches_brute_force_with_few_comparisons(
    monkeypatch, width, most_per_trip
):
    rng, pair_counts = random.Random(width), []
    trips, routes = (
        [random_walks(rng, n_paths, width) for _ in range(2)] for n_paths in (500, 12)
    )
    trip_indices, route_indices = np.divmod(np.arange(500 * 12), 12)
    costs = sum(
        pair_costs(a.take(trip_indices), b.take(route_indices))
        for a, b in zip(trips, routes)
    ).reshape(500, 12)

    def counting_pair_costs(left, right):
        pair_counts.append(len(left.lengths))
        return pair_costs(left, right)

    monkeypatch.setattr(nearest, "pair_costs", counting_pair_costs)
    assert np.array_equal(
        nearest.find_nearest_routes(trips, routes),
        (costs.argmin(axis=1), costs.min(axis=1)),
    )
    assert sum(pair_counts) < 2 * 500 * most_per_trip
