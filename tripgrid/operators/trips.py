"""Build trips from validated GPS fixes.

A trip consists of the fixes of one order, sorted by timestamp and then by position. Its path lists the cell entered
at each cell change: the starting cell is excluded, revisited cells are repeated, and a stationary trip has an empty
path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    AXES,
    CELLS_PER_DEGREE,
    STUDY_GRID,
    Grid,
    cell_columns,
    cell_to_degrees,
    has_cell_changed,
)
from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import floor_div
from tripgrid.operators.ordering import OrderedGroups, order_rows
from tripgrid.operators.packing import can_pack
from tripgrid.operators.spreading import expand_range
from tripgrid.operators.validation import FIX_SORT_COLUMNS
from tripgrid.settings import CHUNK_CELLS

# Trips with shorter paths are excluded from model training and its baselines.
MIN_PATH_LENGTH = 50
ENDPOINT_COLUMNS = tuple(
    f"{end}_{name}" for end in ("first", "last") for name in FIX_SORT_COLUMNS
)

# Valid fixes, either as a DataFrame or as groups from `sources.sorted_fixes` that are already sorted by trip.
Fixes = DataFrame | OrderedGroups


def order_by_trip(fixes: Fixes, keys: Sequence[str] = ("order_id",)) -> OrderedGroups:
    if not isinstance(fixes, OrderedGroups):
        return order_rows(fixes, keys, FIX_SORT_COLUMNS)
    if (fixes.keys, fixes.order) != (tuple(keys), FIX_SORT_COLUMNS):
        raise ValueError(
            f"these rows are ordered by {fixes.keys + fixes.order}, not as trips of {tuple(keys)}"
        )
    return fixes


def is_packable(fixes: Fixes) -> bool:
    """Return whether the fixes still need a shuffle and their timestamp type supports packing them for it."""
    return not isinstance(fixes, OrderedGroups) and can_pack(fixes, FIX_SORT_COLUMNS)


def with_previous_fix(
    fixes: Fixes, keys: Sequence[str] = ("order_id",)
) -> OrderedGroups:
    """Add the trip's previous fix (`prev_ts`, `prev_lat`, `prev_lon`) and an `is_last` flag to each fix."""
    return order_by_trip(fixes, keys).with_previous()


def is_first_fix() -> Column:
    """Return whether a `with_previous_fix` row is the first fix of its trip."""
    return F.col("prev_ts").isNull()


def is_duplicate_fix() -> Column:
    """Return whether a `with_previous_fix` row duplicates the previous fix."""
    same_ts, same_lat, same_lon = (
        F.col(name).eqNullSafe(F.col(f"prev_{name}")) for name in FIX_SORT_COLUMNS
    )
    return same_ts & same_lat & same_lon


def endpoint_aggregates() -> list[Column]:
    """Return `ENDPOINT_COLUMNS` aggregates over `with_previous_fix` rows; null if a group lacks that endpoint."""
    endpoint_flags = {"first": is_first_fix(), "last": F.col("is_last")}
    return [
        F.max(F.when(endpoint_flags[end], F.col(name))).alias(f"{end}_{name}")
        for end in endpoint_flags
        for name in FIX_SORT_COLUMNS
    ]


def number_fixes(fixes: Fixes) -> DataFrame:
    """Add each fix's zero-based `pos` in its trip and the trip's `n_fixes`. Duplicates get consecutive positions."""
    ordered = order_by_trip(fixes)
    running_counts = ordered.with_running_total(
        "_through", F.col("copies"), total="n_fixes"
    ).rows
    last_pos = F.col("_through") - 1
    if ordered.has_copies:
        numbered = expand_range(
            running_counts, "pos", F.col("_through") - F.col("copies"), last_pos
        )
    else:
        numbered = running_counts.withColumn("pos", last_pos)
    return numbered.select(
        "order_id",
        "pos",
        *ordered.rows.drop(*ordered.part, "copies").columns,
        "n_fixes",
    )


def assemble_trips(fixes: DataFrame) -> DataFrame:
    """Collect each trip's raw coordinates into time-ordered `lat` and `lon` arrays, including duplicates.

    A typical trip fits in one row with `piece` 0. Oversized trips are split into multiple pieces.
    """
    piece_index = floor_div(F.col("pos"), CHUNK_CELLS.get(fixes.sparkSession))
    return (
        number_fixes(fixes)
        .groupBy("order_id", piece_index.alias("piece"), "n_fixes")
        .agg(F.sort_array(F.collect_list(F.struct("pos", *AXES))).alias("fixes"))
        .select("order_id", "piece", "n_fixes", "fixes.lat", "fixes.lon")
    )


def trip_endpoints(fixes: DataFrame) -> DataFrame:
    """Return each trip's first and last fix. Partial aggregation shuffles only one row per trip and task."""
    fix = F.struct(*FIX_SORT_COLUMNS)
    endpoints = fixes.groupBy("order_id").agg(
        F.min(fix).alias("first"), F.max(fix).alias("last")
    )
    return endpoints.select("order_id", "first.*", "last.*").toDF(
        "order_id", *ENDPOINT_COLUMNS
    )


def quantize(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Add each fix's cell indices, the cell's coordinates in degrees, and an `in_grid` flag."""
    degrees = {
        f"cell_{axis}": cell_to_degrees(F.col(f"{axis}_cell"), grid.cells_per_degree)
        for axis in AXES
    }
    snapped = fixes.withColumns(cell_columns(cells_per_degree=grid.cells_per_degree))
    return snapped.withColumns(
        {**degrees, "in_grid": grid.contains_cell(F.col("lat_cell"), F.col("lon_cell"))}
    )


def path_cells(
    fixes: Fixes, cells_per_degree: int = CELLS_PER_DEGREE, keep_first: bool = False
) -> DataFrame:
    """Return one row per path cell with `pos`, `entered_at`, `lat_cell`, `lon_cell` and the trip's `path_length`.

    Set `keep_first` to include the starting cell in the path.
    """
    is_cell_entry = has_cell_changed(cells_per_degree) | (
        is_first_fix() & F.lit(keep_first)
    )
    entries = (
        with_previous_fix(fixes)
        .where(is_cell_entry)
        .with_position("pos", total="path_length")
        .rows
    )
    cell_cols = alias_columns(cell_columns(cells_per_degree=cells_per_degree))
    return entries.select(
        "order_id", "pos", F.col("ts").alias("entered_at"), *cell_cols, "path_length"
    )


def summarize_trips(
    fixes: Fixes, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return one row per trip with `n_fixes` (including duplicates), `path_length` and `ENDPOINT_COLUMNS`."""
    return (
        with_previous_fix(fixes)
        .rows.groupBy("order_id")
        .agg(
            F.sum("copies").alias("n_fixes"),
            F.count_if(has_cell_changed(cells_per_degree)).alias("path_length"),
            *endpoint_aggregates(),
        )
    )


def build_trip_prefixes(
    fixes: Fixes, prefix_length: int, is_cell_entry: Column | None = None
) -> DataFrame:
    """Return one row per trip with `path_length`, `ENDPOINT_COLUMNS` and `prefix`.

    `prefix` holds the fixes that enter the first `prefix_length` path cells; no row ever collects more than that
    many fixes. `is_cell_entry` overrides the predicate that selects the fixes on the path.
    """
    steps = with_previous_fix(fixes).with_columns(
        {"_entered": has_cell_changed() if is_cell_entry is None else is_cell_entry}
    )
    running_count = F.count_if("_entered").over(
        steps.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_prefixes = (
        steps.rows.where(F.col("_entered") | is_first_fix() | F.col("is_last"))
        .withColumns(
            {
                "_so_far": running_count,
                "_ends_part": F.lead("ts").over(steps.window).isNull(),
            }
        )
        .where((F.col("_so_far") <= prefix_length) | F.col("_ends_part"))
        .groupBy(*steps.part)
        .agg(
            F.max("_so_far").alias("path_length"),
            *endpoint_aggregates(),
            F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("_entered") & (F.col("_so_far") <= prefix_length),
                        F.struct(*FIX_SORT_COLUMNS),
                    )
                )
            ).alias("prefix"),
        )
    )
    if not steps.is_sliced:
        return partial_prefixes
    slice_offset = F.sum("path_length").over(
        Window.partitionBy("order_id").orderBy("slice")
    ) - F.col("path_length")
    return (
        partial_prefixes.withColumn(
            "prefix",
            F.slice(
                "prefix",
                1,
                F.greatest(prefix_length - slice_offset, F.lit(0)).cast("int"),
            ),
        )
        .groupBy("order_id")
        .agg(
            F.sum("path_length").alias("path_length"),
            *(F.max(name).alias(name) for name in ENDPOINT_COLUMNS),
            F.sort_array(
                F.flatten(F.collect_list(F.when(F.size("prefix") > 0, F.col("prefix"))))
            ).alias("prefix"),
        )
    )


def build_prefix_tracks(fixes: Fixes, prefix_length: int) -> DataFrame:
    """Return each trip's `path_length` and the minimal track that reproduces its first `prefix_length` path cells.

    The `lat` and `lon` arrays hold the raw coordinates of the first fix and of the fixes that enter those cells,
    so row size is bounded regardless of trip length.
    """
    track = {
        axis: F.array_prepend(f"prefix.{axis}", F.col(f"first_{axis}")) for axis in AXES
    }
    return build_trip_prefixes(fixes, prefix_length).select(
        "order_id", "path_length", *alias_columns(track)
    )


def filter_long_trips(trips: DataFrame, min_length: int = MIN_PATH_LENGTH) -> DataFrame:
    """Return the rows whose `path_length` is at least `min_length`."""
    return trips.where(F.col("path_length") >= min_length)
