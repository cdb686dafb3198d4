"""Array representation of paths, for operators that need a path's cells in sequence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.bounds import summarize_path
from tripgrid.functions.grid import (
    AXES,
    Grid,
    cell_columns,
    cell_index,
    packed_cell_from_coords,
    degrees_to_cell,
    has_cell_changed,
)
from tripgrid.functions.measures import floor_div
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.spreading import narrow_batches
from tripgrid.operators.stretches import split_into_segments
from tripgrid.operators.trips import (
    ENDPOINT_COLUMNS,
    Fixes,
    endpoint_aggregates,
    order_by_trip,
    is_packable,
    build_trip_prefixes,
    with_previous_fix,
)
from tripgrid.operators.validation import FIX_SORT_COLUMNS
from tripgrid.settings import CHUNK_CELLS
from tripgrid.sources.storage import materialize

# Paths up to this length are stored inline in pair rows. Longer ones are looked up by id.
MAX_INLINE_CELLS = 4096

_BYTES_PER_PATH, _BYTES_PER_CELL = 256, 9
_UNSLICED_PART = 2**31
_TRIP_COLUMNS = ("path_length", "n_fixes", *ENDPOINT_COLUMNS)


@dataclass(frozen=True)
class Paths:
    """Materialized paths and their size statistics.

    `pieces` stores each path in rows of up to `piece_cells` cells: the `key`, a zero-based `piece` index, the cell
    arrays `lat` and `lon`, and the trip-level `path_length`, `n_fixes` and `ENDPOINT_COLUMNS`. A typical trip has one
    piece, even if its path is empty.
    """

    pieces: DataFrame
    key: str
    piece_cells: int
    n_paths: int
    n_cells: int
    longest: int

    @classmethod
    def from_fixes(cls, fixes: Fixes, key: str = "order_id") -> Paths:
        """Build the paths of trips or recorded drives from valid `fixes`."""
        if is_packable(fixes):
            chunks = _build_packed_chunks(
                order_by_trip(fixes, [key]), CHUNK_CELLS.get(fixes.sparkSession)
            )
            with narrow_batches(fixes.sparkSession):
                return cls._from_chunks(chunks, key)
        return cls._from_steps(
            with_previous_fix(fixes, [key]).with_columns(
                {"entered": has_cell_changed(), **cell_columns()}
            )
        )

    @classmethod
    def from_cells(cls, cells: DataFrame, key: str) -> Paths:
        """Load already compressed paths from rows of `key`, `pos`, `path_lat` and `path_lon` (both in degrees)."""
        steps = with_previous_fix(
            cells.select(key, "pos", "path_lat", "path_lon").toDF(
                key, *FIX_SORT_COLUMNS
            ),
            [key],
        )
        indices = {f"{axis}_cell": degrees_to_cell(F.col(axis)) for axis in AXES}
        return cls._from_steps(steps.with_columns({"entered": F.lit(True), **indices}))

    @classmethod
    def _from_steps(cls, steps: OrderedGroups) -> Paths:
        return cls._from_chunks(
            _build_chunks(steps, CHUNK_CELLS.get(steps.rows.sparkSession)),
            steps.keys[0],
        )

    @classmethod
    def _from_chunks(cls, chunks: DataFrame, key: str) -> Paths:
        chunks, piece_cells = materialize(chunks), CHUNK_CELLS.get(chunks.sparkSession)
        has_start = F.col("first_ts").isNotNull()
        length = F.size("lat").cast("bigint")
        is_complete = has_start & F.col("last_ts").isNotNull()
        stats = chunks.agg(
            F.count_if(has_start),
            F.sum(length),
            F.max(length),
            F.count_if(~is_complete),
        ).first()
        n_paths, n_cells, max_length, n_partial = (value or 0 for value in stats)
        complete_paths = chunks.where(is_complete).withColumns(
            {"piece": F.lit(0).cast("bigint"), "path_length": length}
        )
        pieces = complete_paths.select(key, "piece", *AXES, *_TRIP_COLUMNS)
        if n_partial:
            rechunked = materialize(
                _rechunk(chunks.where(~is_complete), key, piece_cells)
            )
            pieces = pieces.unionByName(rechunked)
            max_length = max(max_length, rechunked.agg(F.max("path_length")).first()[0])
        return cls(pieces, key, piece_cells, n_paths, n_cells, max_length)

    @property
    def n_bytes(self) -> int:
        """An upper bound on the size of `trips` in bytes, excluding its key strings."""
        return _BYTES_PER_PATH * self.n_paths + _BYTES_PER_CELL * self.n_cells

    def max_bytes(self, n_paths: int) -> int:
        """Return an upper bound on the size in bytes of any `n_paths` rows of `trips`, excluding key strings."""
        return n_paths * (
            _BYTES_PER_PATH + _BYTES_PER_CELL * min(self.longest, self.inline_cells)
        )

    @property
    def inline_cells(self) -> int:
        return min(MAX_INLINE_CELLS, self.piece_cells)

    @property
    def all_inline(self) -> bool:
        return self.longest <= self.inline_cells

    @property
    def trips(self) -> DataFrame:
        """One row per path: its key, `ENDPOINT_COLUMNS`, and two structs.

        `path` has `id`, `length` and the arrays `lat` and `lon`, which are null for paths longer than `inline_cells`.
        `outline` has the `first_`, `last_`, `min_` and `max_` cell of each axis, all null for an empty path.
        """
        length = F.col("path_length")
        path = F.struct(F.col(self.key).alias("id"), length.alias("length"), *AXES)
        inline_pieces = self.pieces.where(length <= self.inline_cells).withColumn(
            "path", path
        )
        inline_paths = inline_pieces.select(
            self.key, *ENDPOINT_COLUMNS, "path", summarize_path("path").alias("outline")
        )
        if self.all_inline:
            return inline_paths
        summary_aggregates = [
            value.alias(f"{name}_{axis}")
            for axis in AXES
            for name, value in (
                ("first", F.min_by(F.element_at(axis, 1), "piece")),
                ("last", F.max_by(F.element_at(axis, -1), "piece")),
                ("min", F.min(F.array_min(axis))),
                ("max", F.max(F.array_max(axis))),
            )
        ]
        long_paths = (
            self.pieces.where(length > self.inline_cells)
            .groupBy(self.key, *_TRIP_COLUMNS)
            .agg(
                F.struct(*summary_aggregates).alias("outline"),
                *(F.lit(None).cast("array<int>").alias(axis) for axis in AXES),
            )
            .withColumn("path", path)
        )
        return inline_paths.union(long_paths.select(inline_paths.columns))

    @property
    def moving_trips(self) -> DataFrame:
        """The rows of `trips` whose path is not empty."""
        return self.trips.where(F.col("path.length") > 0)


def summarize_path_prefixes(fixes: Fixes, prefix_length: int) -> DataFrame:
    """Return each trip's `path_length`, `ENDPOINT_COLUMNS`, and first `prefix_length` cells as `lat`/`lon` arrays."""
    if not is_packable(fixes):
        cells = {
            axis: F.transform(f"prefix.{axis}", lambda degrees: cell_index(degrees))
            for axis in AXES
        }
        return (
            build_trip_prefixes(fixes, prefix_length).withColumns(cells).drop("prefix")
        )
    trips = order_by_trip(fixes)
    prefixes = {axis: F.slice(axis, 1, prefix_length) for axis in AXES}
    chunks = _build_packed_chunks(trips, _UNSLICED_PART).withColumns(
        {"path_length": F.size("lat").cast("bigint"), **prefixes}
    )
    if not trips.is_sliced:
        return chunks.drop("chunk", "n_fixes")
    cells = (
        F.flatten(F.sort_array(F.collect_list(F.struct("chunk", axis)))[axis]).alias(
            axis
        )
        for axis in AXES
    )
    trip_aggregates = F.sum("path_length").alias("path_length"), *(
        F.max(name).alias(name) for name in ENDPOINT_COLUMNS
    )
    return (
        chunks.groupBy("order_id").agg(*trip_aggregates, *cells).withColumns(prefixes)
    )


def is_path_inside_grid(grid: Grid) -> Column:
    """Return a predicate on `Paths.trips` that matches non-empty paths lying entirely inside `grid`."""
    corners_inside = [
        grid.contains_cell(
            F.col(f"outline.{corner}_lat"), F.col(f"outline.{corner}_lon")
        )
        for corner in ("min", "max")
    ]
    return corners_inside[0] & corners_inside[1]


def axis_column(name_template: str) -> Column:
    """Select the column named by formatting `name_template` with the row's `axis`."""
    return F.when(F.col("axis") == "lat", F.col(name_template.format("lat"))).otherwise(
        F.col(name_template.format("lon"))
    )


def _build_chunks(steps: OrderedGroups, piece_cells: int) -> DataFrame:
    """Collect each partition's path cells into arrays of bounded size. `chunk` orders the arrays within a trip."""
    running_count = F.count_if("entered").over(
        steps.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    entered_cell = F.when(
        F.col("entered"),
        F.struct("so_far", *(F.col(f"{axis}_cell").alias(axis) for axis in AXES)),
    )
    cells = F.sort_array(F.collect_list(entered_cell)).alias("cells")
    n_fixes = F.sum("copies").alias("n_fixes")
    chunk = F.struct(*steps.part[1:], "in_part").alias("chunk")
    return (
        steps.rows.withColumn("so_far", running_count)
        .groupBy(*steps.part, floor_div(F.col("so_far"), piece_cells).alias("in_part"))
        .agg(cells, n_fixes, *endpoint_aggregates())
        .select(
            *steps.keys, chunk, "cells.lat", "cells.lon", "n_fixes", *ENDPOINT_COLUMNS
        )
    )


def _build_packed_chunks(trips: OrderedGroups, piece_cells: int) -> DataFrame:
    """Build chunks like `_build_chunks`, but shuffle the fixes in packs.

    A slice's first cell is dropped if the fix at the slice boundary (`_cut`) is in the same cell.
    """
    segments, is_first, is_last = (
        split_into_segments(trips, piece_cells),
        F.col("stretch") == 0,
        F.col("closes"),
    )
    keep_first_cell = ~is_first
    if trips.is_sliced:
        segments = segments.join(F.broadcast(trips.slices), "slice", "left")
        keep_first_cell |= packed_cell_from_coords("_cut.") != packed_cell_from_coords(
            "first_"
        )
        is_first, is_last = is_first & F.col("_cut.ts").isNull(), is_last & F.coalesce(
            "_is_final", F.lit(True)
        )
    cells = (
        F.when(keep_first_cell, F.col(axis))
        .otherwise(F.slice(axis, 2, F.size(axis)))
        .alias(axis)
        for axis in AXES
    )
    endpoints = (
        F.when(is_first if name.startswith("first") else is_last, F.col(name)).alias(
            name
        )
        for name in ENDPOINT_COLUMNS
    )
    return segments.select(
        *trips.keys,
        F.struct(*trips.part[1:], "stretch").alias("chunk"),
        *cells,
        "n_fixes",
        *endpoints,
    )


def _rechunk(chunks: DataFrame, key: str, piece_cells: int) -> DataFrame:
    """Regroup the uneven chunks of the few multi-chunk trips into evenly sized pieces.

    The per-trip window runs on chunk metadata only, so no single task has to hold all of a trip's cells.
    """
    trip_window = Window.partitionBy(key)
    size = F.col("size")
    trip_aggregates = {"path_length": F.sum(size), "n_fixes": F.sum("n_fixes")} | {
        name: F.max(name) for name in ENDPOINT_COLUMNS
    }
    chunk_metadata = (
        chunks.withColumn("size", F.size("lat"))
        .drop(*AXES)
        .withColumn("offset", F.sum(size).over(trip_window.orderBy("chunk")) - size)
        .withColumns(
            {
                name: aggregate.over(trip_window)
                for name, aggregate in trip_aggregates.items()
            }
        )
    )
    pos = F.col("offset") + F.col("pos")
    return (
        chunks.select(key, "chunk", *AXES)
        .join(chunk_metadata, [key, "chunk"])
        .select(
            key,
            *_TRIP_COLUMNS,
            "offset",
            F.posexplode_outer(F.arrays_zip(*AXES)).alias("pos", "cell"),
        )
        .groupBy(
            key,
            floor_div(F.coalesce(pos, F.lit(0)), piece_cells).alias("piece"),
            *_TRIP_COLUMNS,
        )
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(pos.isNotNull(), F.struct(pos, "cell.lat", "cell.lon"))
                )
            ).alias("all")
        )
        .select(key, "piece", "all.lat", "all.lon", *_TRIP_COLUMNS)
    )
