"""Dynamic time warping (DTW) of integer arrays, as Arrow UDFs.

The cost of matching two cells is their squared difference. A warping path runs from the first pair of cells to the
last, each step advancing the trip, the template or both, and the DTW cost is that of the cheapest path. During
traceback, ties prefer a step in the template, then in the trip, then in both.

The recurrence is sequential, so built-in expressions could only evaluate it cell by cell. Here NumPy fills one
anti-diagonal of many pairs' cost matrices at a time. Pairing and partitioning are left to Spark.
"""

import sys
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_FIELDS = ("template_pos", "trip_pos", "template_cell", "trip_cell")
_MATCHES = f"array<struct<{', '.join(f'{name} int' for name in MATCH_FIELDS)}>>"
_DIAGONAL_VALUES = 2**15
_TABLE_VALUES = 2**22
_STEP_BYTES = 2**26
_CROSSED_PAIRS = 2**18
_UNREACHABLE = 2**62
_TEMPLATE_STEP, _TRIP_STEP = 1, 2


class Sequences(NamedTuple):
    """Non-empty sequences stored as slices of one flat array, with the minimum and maximum of each."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(lists: pa.Array) -> "Sequences":
        values = lists.flatten().to_numpy()
        lengths = lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        return Sequences(
            values,
            starts,
            lengths,
            *(ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum)),
        )

    def take(self, rows: np.ndarray) -> "Sequences":
        return Sequences(
            self.values,
            self.starts[rows],
            self.lengths[rows],
            self.low[rows],
            self.high[rows],
        )

    def padded(self, rows: np.ndarray | slice, dtype: type) -> np.ndarray:
        """Return the selected sequences as matrix columns, each padded with its last value."""
        lengths = self.lengths[rows]
        offsets = np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
        return self.values[self.starts[rows] + offsets].astype(dtype, copy=False)


def _iter_padded_blocks(
    trips: Sequences, templates: Sequences, keep_table: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices and padded sequences for cache-sized blocks of similar-length pairs, as int32 where safe."""
    high = np.maximum(trips.high, templates.high)
    low = np.minimum(trips.low, templates.low)
    needs_int64 = (high.astype(float) - low) ** 2 * (
        trips.lengths + templates.lengths
    ) >= 2**30
    trip_bucket, template_bucket = (
        (2 * np.log2(seqs.lengths)).astype(int) for seqs in (trips, templates)
    )
    bucket_keys = (trip_bucket * 64 + template_bucket) * 2 + needs_int64
    for key in np.unique(bucket_keys):
        rows = np.flatnonzero(bucket_keys == key)
        dtype = np.int64 if key % 2 else np.int32
        n = trips.lengths[rows].max()
        m = templates.lengths[rows].max()
        block_size = max(
            1,
            (
                _TABLE_VALUES // ((n + m) * m)
                if keep_table
                else _DIAGONAL_VALUES // min(n, m)
            ),
        )
        for block in np.array_split(rows, -(-len(rows) // block_size)):
            yield block, trips.padded(block, dtype), templates.padded(block, dtype)


def _allocate_cost_table(
    trip: np.ndarray, template: np.ndarray, depth: int
) -> np.ndarray:
    return np.full(
        (depth, len(template) + 1, trip.shape[1]), np.iinfo(trip.dtype).max, trip.dtype
    )


def _fill_antidiagonals(
    trip: np.ndarray, template: np.ndarray, table: np.ndarray
) -> Iterator[np.ndarray]:
    """Fill and yield each anti-diagonal. The cost of i template and j trip cells is `table[(i + j) % len(table), i]`."""
    n = len(trip)
    m = len(template)
    reversed_trip = trip[::-1].copy()
    for k in range(n + m - 1):
        prev2, prev, curr = (table[(k + offset) % len(table)] for offset in range(3))
        low, high = max(0, k - n + 1), min(m, k + 1)
        costs = np.subtract(
            template[low:high],
            reversed_trip[n - 1 - k + low : n - 1 - k + high],
            curr[low + 1 : high + 1],
        )
        costs *= costs
        if k:
            min_prev = np.minimum(prev[low:high], prev[low + 1 : high + 1])
            costs += np.minimum(min_prev, prev2[low:high], out=min_prev)
        yield curr


def _compute_cost_table(trip: np.ndarray, template: np.ndarray) -> np.ndarray:
    table = _allocate_cost_table(trip, template, len(trip) + len(template) + 1)
    for _ in _fill_antidiagonals(trip, template, table):
        pass
    return table


def _choose_traceback_step(
    template_cost: np.ndarray, trip_cost: np.ndarray, diagonal_cost: np.ndarray
) -> np.ndarray:
    """Return the preferred traceback step as bit flags, given the cumulative costs of the three predecessors."""
    fallback = np.where(
        trip_cost <= diagonal_cost,
        np.int8(_TRIP_STEP),
        np.int8(_TEMPLATE_STEP | _TRIP_STEP),
    )
    return np.where(
        template_cost <= np.minimum(trip_cost, diagonal_cost),
        np.int8(_TEMPLATE_STEP),
        fallback,
    )


def _build_match_lists(
    trips: Sequences,
    templates: Sequences,
    row: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
) -> pa.Array:
    fields = (
        i,
        j,
        templates.values[templates.starts[row] + i],
        trips.values[trips.starts[row] + j],
    )
    order = np.argsort(row, kind="stable")
    matches = pa.StructArray.from_arrays(
        [field[order].astype(np.int32) for field in fields], MATCH_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row[order], np.arange(len(trips.lengths) + 1)), matches
    )


def pair_costs(trips: Sequences, templates: Sequences) -> np.ndarray:
    """Compute the DTW cost of each trip against the template at the same index."""
    costs = np.empty(len(trips.lengths), np.int64)
    for rows, trip, template in _iter_padded_blocks(trips, templates, keep_table=False):
        last_diagonal = trips.lengths[rows] + templates.lengths[rows] - 2
        pairs_ending_at = {
            k: np.flatnonzero(last_diagonal == k)
            for k in np.unique(last_diagonal).tolist()
        }
        for k, diagonal in enumerate(
            _fill_antidiagonals(trip, template, _allocate_cost_table(trip, template, 3))
        ):
            if k in pairs_ending_at:
                costs[rows[pairs_ending_at[k]]] = diagonal[
                    templates.lengths[rows[pairs_ending_at[k]]], pairs_ending_at[k]
                ]
    return costs


def _costs(
    trip_lat: pa.Array,
    trip_lon: pa.Array,
    template_lat: pa.Array,
    template_lon: pa.Array,
) -> pa.Array:
    trips = Sequences.of(pa.concat_arrays([trip_lat, trip_lon]))
    templates = Sequences.of(pa.concat_arrays([template_lat, template_lon]))
    return pa.StructArray.from_arrays(
        np.split(pair_costs(trips, templates), 2), ["lat_distance", "lon_distance"]
    )


def _cross_costs_batch(
    trip_lat: pa.Array,
    trip_lon: pa.Array,
    template_lat: pa.Array,
    template_lon: pa.Array,
) -> pa.Array:
    n, m = (
        lists.value_lengths().to_numpy().astype(np.int64)
        for lists in (trip_lat, template_lat)
    )
    offsets = np.append(0, np.cumsum(n * m))
    costs = np.zeros(offsets[-1], np.int64)
    for axis in ((trip_lat, template_lat), (trip_lon, template_lon)):
        trips, templates = (Sequences.of(lists.flatten()) for lists in axis)
        for start in range(0, len(costs), _CROSSED_PAIRS):
            pair = np.arange(start, min(start + _CROSSED_PAIRS, len(costs)))
            row = offsets.searchsorted(pair, side="right") - 1
            i, j = np.divmod(pair - offsets[row], m[row])
            costs[pair] += pair_costs(
                trips.take((n.cumsum() - n)[row] + i),
                templates.take((m.cumsum() - m)[row] + j),
            )
    return pa.ListArray.from_arrays(offsets, costs)


def _open_ended_costs_batch(trip_cells: pa.Array, template_cells: pa.Array) -> pa.Array:
    trips = Sequences.of(trip_cells)
    templates = Sequences.of(template_cells)
    costs = np.empty(len(templates.values), np.int64)
    for rows, trip, template in _iter_padded_blocks(trips, templates, keep_table=True):
        i, pair = np.nonzero(
            np.arange(len(template))[:, None] < templates.lengths[rows]
        )
        table = _compute_cost_table(trip, template)
        costs[templates.starts[rows[pair]] + i] = table[
            trips.lengths[rows[pair]] + i + 1, i + 1, pair
        ]
    return pa.ListArray.from_arrays(np.append(templates.starts, len(costs)), costs)


def _alignments_batch(trip_cells: pa.Array, template_cells: pa.Array) -> pa.Array:
    trips = Sequences.of(trip_cells)
    templates = Sequences.of(template_cells)
    matches = []
    for rows, trip, template in _iter_padded_blocks(trips, templates, keep_table=True):
        table = _compute_cost_table(trip, template)
        pair = np.arange(len(rows))
        i = templates.lengths[rows]
        j = trips.lengths[rows]
        while len(pair):
            matches.append((rows[pair], i - 1, j - 1))
            step = _choose_traceback_step(
                table[i + j - 1, i - 1, pair],
                table[i + j - 1, i, pair],
                table[i + j - 2, i - 1, pair],
            )
            i = i - (step & _TEMPLATE_STEP > 0)
            j = j - (step & _TRIP_STEP > 0)
            pair, i, j = pair[i > 0], i[i > 0], j[i > 0]
    return _build_match_lists(trips, templates, *map(np.concatenate, zip(*matches)))


def _unpack_tile(
    trip: pa.Scalar,
    template: pa.Scalar,
    along_template: pa.Scalar,
    along_trip: pa.Scalar = pa.NA,
) -> tuple[np.ndarray, ...]:
    """Convert one cost matrix tile to NumPy arrays: the trip cells, the template cells and the two input edges."""
    row, side = (
        (
            edge.values.to_numpy()
            if edge.is_valid
            else np.full(len(edge_cells) + 1, _UNREACHABLE)
        )
        for edge, edge_cells in ((along_trip, trip), (along_template, template))
    )
    if not along_trip.is_valid and not along_template.is_valid:
        row[0] = 0
    return (
        trip.values.to_numpy().astype(np.int64),
        template.values.to_numpy(),
        side,
        row,
    )


def _iter_tile_rows(
    cells: np.ndarray, template: np.ndarray, side: np.ndarray, row: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the input edge `row`, then one row of costs per template cell, each starting with its value in `side`."""
    yield row
    prefix_sums = np.zeros_like(row)
    cached_cell = None
    for cell, edge_cost in zip(template, side[1:]):
        if cell != cached_cell:
            np.square(
                np.subtract(cells, cell, out=prefix_sums[1:]), out=prefix_sums[1:]
            )
            prefix_sums = np.cumsum(prefix_sums)
            cached_cell = cell
        # Steps along the trip only add a prefix sum, so the best entry point into the row is a cumulative minimum.
        prev_row, row = row, np.empty_like(row)
        row[0] = edge_cost
        np.minimum(prev_row[:-1], prev_row[1:], out=row[1:])
        row[1:] -= prefix_sums[:-1]
        row = np.minimum.accumulate(row)
        row += prefix_sums
        yield row


def _tile_edges_batch(*columns: pa.Array) -> pa.Array:
    last_columns, last_rows = [], []
    for tile in map(_unpack_tile, *columns):
        last_columns.append([])
        for row in _iter_tile_rows(*tile):
            last_columns[-1].append(row[-1])
        last_rows.append(row)
    edges = [pa.array(edge, pa.list_(pa.int64())) for edge in (last_columns, last_rows)]
    return pa.StructArray.from_arrays(edges, ["along_template", "along_trip"])


def _iter_tile_steps(tile: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
    return (
        _choose_traceback_step(prev_row[1:], row[:-1], prev_row[:-1])
        for prev_row, row in pairwise(_iter_tile_rows(*tile))
    )


def _tile_exits_batch(*columns: pa.Array) -> pa.Array:
    exits = []
    for tile in map(_unpack_tile, *columns):
        exits.append([])
        positions = np.arange(len(tile[0]) + 1)
        row = np.full_like(positions, -1)
        for i, step in enumerate(_iter_tile_steps(tile)):
            prev_row_exits = np.append(
                i, np.where(step == _TEMPLATE_STEP, row[1:], row[:-1])
            )
            row = prev_row_exits[
                np.maximum.accumulate(positions * np.append(True, step != _TRIP_STEP))
            ]
            exits[-1].append(row[-1])
    return pa.array(exits, pa.list_(pa.int32()))


def _trace_back(
    trip: np.ndarray, template: np.ndarray, side: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Return the (template, trip) positions from a tile's last cell back to the first pair outside the tile.

    A tile whose steps exceed the memory budget is split in two, at the cost of computing its first half twice.
    """
    half = len(template) // 2
    if half and len(trip) * len(template) > _STEP_BYTES:
        (middle_row,) = deque(
            _iter_tile_rows(trip, template[:half], side, row), maxlen=1
        )
        second_half_path = _trace_back(
            trip, template[half:], side[half:], middle_row
        ) + (half, 0)
        n_remaining = second_half_path[-1, 1] + 1
        if not n_remaining:
            return second_half_path
        return np.concatenate(
            [
                second_half_path[:-1],
                _trace_back(
                    trip[:n_remaining], template[:half], side, row[: n_remaining + 1]
                ),
            ]
        )
    steps = [step.tobytes() for step in _iter_tile_steps((trip, template, side, row))]
    i, j, path = len(template) - 1, len(trip) - 1, []
    while i >= 0 and j >= 0:
        path.append((i, j))
        i, j = i - bool(steps[i][j] & _TEMPLATE_STEP), j - bool(
            steps[i][j] & _TRIP_STEP
        )
    return np.array([*path, (i, j)])


def _tile_alignments_batch(*columns: pa.Array) -> pa.Array:
    paths = [_trace_back(*tile) for tile in map(_unpack_tile, *columns)]
    tile_indices = np.repeat(np.arange(len(paths)), [len(path) - 1 for path in paths])
    match_positions = np.concatenate([path[:-1] for path in paths]).T
    matches = _build_match_lists(
        Sequences.of(columns[0]),
        Sequences.of(columns[1]),
        tile_indices,
        *match_positions,
    )
    exits = np.transpose([path[-1] for path in paths])
    return pa.StructArray.from_arrays(
        [matches, *exits], ["matches", "template_exit", "trip_exit"]
    )


def warping_costs(trip: Column, template: Column) -> Column:
    """Compute the DTW `lat_distance` and `lon_distance` between two structs of non-empty `lat` and `lon` arrays."""
    udf = F.arrow_udf(_costs, "lat_distance bigint, lon_distance bigint")
    return udf(trip["lat"], trip["lon"], template["lat"], template["lon"])


def cross_costs(trips: Column, templates: Column) -> Column:
    """Compute the summed `lat` and `lon` DTW cost of every pair from two arrays of structs, in trip-major order."""
    return F.arrow_udf(_cross_costs_batch, "array<bigint>")(
        trips["lat"], trips["lon"], templates["lat"], templates["lon"]
    )


def open_ended_costs(trip: Column, template: Column) -> Column:
    """Compute the DTW cost of a whole trip against each non-empty prefix of a template, on one axis."""
    return F.arrow_udf(_open_ended_costs_batch, "array<bigint>")(trip, template)


def warping_matches(trip: Column, template: Column) -> Column:
    """Return the matched cells (`MATCH_FIELDS`) of the optimal alignment on one axis."""
    return F.arrow_udf(_alignments_batch, _MATCHES)(trip, template)


def tile_edges(
    trip: Column, template: Column, along_template: Column, along_trip: Column
) -> Column:
    """Compute the output edges (last column and row) of one tile of a large cost matrix from its input edges.

    Input edges are null at the matrix boundary. An edge starts with the preceding corner, so it has one more element
    than the cells it spans.
    """
    udf = F.arrow_udf(
        _tile_edges_batch, "along_template array<bigint>, along_trip array<bigint>"
    )
    return udf(trip, template, along_template, along_trip)


def boundary_edge(costs: Column) -> Column:
    """Build an edge from `costs` whose corner lies on the matrix boundary and is therefore unreachable."""
    return F.array_prepend(costs, F.lit(_UNREACHABLE))


def entry_edge(n_cells: Column) -> Column:
    """Build an edge of `n_cells` cells in which the first has zero cost and the rest are unreachable."""
    return boundary_edge(
        F.array_prepend(
            F.array_repeat(F.lit(_UNREACHABLE), n_cells - 1), F.lit(0).cast("bigint")
        )
    )


def tile_exits(trip: Column, template: Column, along_template: Column) -> Column:
    """Map each template position on a tile's output edge to the position its traceback reaches on the input edge."""
    return F.arrow_udf(_tile_exits_batch, "array<int>")(trip, template, along_template)


def tile_alignment(
    trip: Column, template: Column, along_template: Column, along_trip: Column
) -> Column:
    """Return the `matches` from a tile's last cell back to an input edge, and the positions of the next match outside."""
    udf = F.arrow_udf(
        _tile_alignments_batch,
        f"matches {_MATCHES}, template_exit bigint, trip_exit bigint",
    )
    return udf(trip, template, along_template, along_trip)
