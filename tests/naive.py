"""Brute-force reference implementations of the library's algorithms, kept simple so they are easy to verify."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from hashlib import md5
from itertools import pairwise
from math import inf


def cell(fix, scale=1000):
    return int(fix[1] * scale), int(fix[2] * scale)


def zone(fix):
    return cell(fix, 100)


def in_grid(place):
    return 34200 <= place[0] <= 34290 and 108910 <= place[1] <= 109000


def sector(place):
    return (place[0] - 34200) * 90 + place[1] - 108910


@dataclass(frozen=True)
class Trip:
    id: object
    fixes: list

    @cached_property
    def entries(self):
        return [
            fix for prev_fix, fix in pairwise(self.fixes) if cell(fix) != cell(prev_fix)
        ]

    @cached_property
    def path(self):
        return tuple(cell(fix) for fix in self.entries)

    @property
    def label(self):
        return self.fixes[-1][1:]

    @property
    def zones(self):
        return *zone(self.fixes[0]), *zone(self.fixes[-1])

    @property
    def lot(self):
        return int(md5(f"6:{self.id}".encode()).hexdigest()[:8], 16)

    @property
    def split(self):
        return (
            "train"
            if self.lot % 100 < 70
            else "validation" if self.lot % 100 < 90 else "holdout"
        )


def trips(rows):
    """Group valid (trip ID, timestamp, latitude, longitude, ...) rows into trips, sorted by ID."""
    fixes_by_trip = defaultdict(list)
    for trip_id, ts, lat, lon, *_ in rows:
        if None not in (trip_id, ts, lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            fixes_by_trip[trip_id].append((ts, lat, lon))
    return [
        Trip(trip_id, sorted(fixes_by_trip[trip_id]))
        for trip_id in sorted(fixes_by_trip)
    ]


def filter_long_trips(all_trips, split=None):
    return [
        trip
        for trip in all_trips
        if len(trip.path) >= 50 and split in (None, trip.split)
    ]


def split_by_axis(path):
    return {
        "lat": tuple(grid_cell[0] for grid_cell in path),
        "lon": tuple(grid_cell[1] for grid_cell in path),
    }


def cost_matrix(trip, template):
    """Return the DTW cost matrix, where `matrix[i][j]` is the cost of aligning `template[:i]` with `trip[:j]`."""
    matrix = [[0] + [inf] * len(trip)]
    for template_value in template:
        prev_row, row = matrix[-1], [inf]
        for j, trip_value in enumerate(trip):
            row.append(
                (template_value - trip_value) ** 2
                + min(prev_row[j], prev_row[j + 1], row[j])
            )
        matrix.append(row)
    return matrix


@cache
def cost(trip, template):
    return cost_matrix(trip, template)[-1][-1]


def dtw_distance(path, other_path):
    return sum(
        cost(*sorted(pair))
        for pair in zip(
            split_by_axis(path).values(), split_by_axis(other_path).values()
        )
    )


def dtw_alignment(trip, template):
    """Return the DTW warping path as (template index, trip index) pairs, ordered from start to end."""
    matrix = cost_matrix(trip, template)
    i = len(template)
    j = len(trip)
    matches = []
    while i:
        matches.append((i - 1, j - 1))
        i, j = min(
            [(i - 1, j), (i, j - 1), (i - 1, j - 1)],
            key=lambda step: matrix[step[0]][step[1]],
        )
    return matches[::-1]
