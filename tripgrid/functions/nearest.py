"""Nearest-neighbor search over a small set of routes by DTW distance, with lower-bound pruning.

Each cell of one path that lies outside the range of the other costs at least its squared distance from that range.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.warping import Sequences, pair_costs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_AT_ONCE = 2**18


def nearest_route(path: Column, routes: Sequence[Row]) -> Column:
    """Return a struct with the nearest route's index (`number`) and `distance`. Ties go to the first route.

    The path and all routes must have non-empty `lat` and `lon`.
    """
    route_cells = [
        Sequences.of(pa.array([route[axis] for route in routes], pa.list_(pa.int32())))
        for axis in AXES
    ]
    n_rows = max(_PAIRS_AT_ONCE // len(routes), 1)

    def search_batch(lat: pa.Array, lon: pa.Array) -> pa.Array:
        chunks = (
            [Sequences.of(axis.slice(i, n_rows)) for axis in (lat, lon)]
            for i in range(0, len(lat), n_rows)
        )
        matches = np.hstack(
            [find_nearest_routes(trips, route_cells) for trips in chunks]
        )
        return pa.StructArray.from_arrays(list(matches), ["number", "distance"])

    return F.arrow_udf(search_batch, "number bigint, distance bigint")(
        path["lat"], path["lon"]
    )


def find_nearest_routes(
    trips: Sequence[Sequences], routes: Sequence[Sequences]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trip's nearest route index and distance, given per-axis cells. Ties go to the first route."""
    lower_bounds = sum(map(_axis_lower_bounds, trips, routes))
    distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)

    def evaluate_pairs(mask: np.ndarray) -> None:
        trip_idx, route_idx = mask.nonzero()
        distances[mask] = sum(
            pair_costs(a.take(trip_idx), b.take(route_idx))
            for a, b in zip(trips, routes)
        )

    has_min_bound = np.arange(lower_bounds.shape[1]) == lower_bounds.argmin(
        axis=1, keepdims=True
    )
    evaluate_pairs(has_min_bound)
    evaluate_pairs(
        ~has_min_bound & (lower_bounds <= distances.min(axis=1, keepdims=True))
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def _axis_lower_bounds(trips: Sequences, routes: Sequences) -> np.ndarray:
    """Compute a lower bound on the single-axis DTW cost of every trip-route pair."""
    cells, columns = trips.values.astype(np.int64), []
    (lows, low_idx), (highs, high_idx) = (
        np.unique(limit, return_inverse=True) for limit in (trips.low, trips.high)
    )
    for start, length, low, high in zip(*routes[1:]):
        route = routes.values[start : start + length].astype(np.int64)
        trip_bound = np.add.reduceat((cells - cells.clip(low, high)) ** 2, trips.starts)
        below, above = (
            (gaps.clip(0) ** 2).sum(axis=1)
            for gaps in (lows[:, None] - route, route - highs[:, None])
        )
        first = cells[trips.starts] - route[0]
        last = cells[trips.starts + trips.lengths - 1] - route[-1]
        endpoint_bound = first**2 + last**2 * (trips.lengths > 1)
        columns.append(
            np.maximum.reduce(
                [trip_bound, below[low_idx] + above[high_idx], endpoint_bound]
            )
        )
    return np.column_stack(columns)
