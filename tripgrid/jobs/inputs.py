"""Readers for job inputs: a table of fixes, or the output folder of a job that wrote fixes or trips.

Sorted fixes avoid a shuffle. Precomputed trips, a trip store and the paths maintained by a streaming query avoid
reading the fixes at all.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.functions.splits import assign_split
from tripgrid.operators.features import (
    build_destination_examples,
    labels,
    build_layout_examples,
)
from tripgrid.operators.spreading import expand_range
from tripgrid.operators.trips import (
    MIN_PATH_LENGTH,
    Fixes,
    filter_long_trips,
    path_cells,
    summarize_trips,
    trip_endpoints,
)
from tripgrid.operators.validation import FIX_COLUMNS
from tripgrid.sources.sorted_fixes import has_sorted_fixes, read_sorted_fixes
from tripgrid.sources.storage import has_files, table_exists, read_current_version
from tripgrid.sources.tables import read_fixes_at
from tripgrid.sources.trip_store import TripStore
from tripgrid.streaming.trips import TripPaths

_EXAMPLE_COLUMNS = [
    "order_id",
    "split",
    "path_length",
    "lat_features",
    "lon_features",
    "label_lat",
    "label_lon",
]


def read_valid_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid fixes from a table, a trip store, or the output of a job that sorted or cleaned them."""
    if (store := TripStore.open(spark, source)).versions:
        return store.fixes()
    if has_sorted_fixes(spark, source):
        sorted_fixes = read_sorted_fixes(spark, source)
        range_start = F.lit(1).cast("bigint")
        fixes = (
            expand_range(sorted_fixes.rows, "copy", range_start, F.col("copies"))
            if sorted_fixes.has_copies
            else sorted_fixes.rows
        )
        return fixes.select(*FIX_COLUMNS)
    return (
        read_current_version(spark, source, "fixes")
        if table_exists(spark, source, "fixes")
        else read_fixes_at(spark, source)
    )


def read_trip_fixes(spark: SparkSession, source: str) -> Fixes:
    """Read the valid fixes for ordered per-trip processing, reusing the stored sort order if there is one."""
    return (
        read_sorted_fixes(spark, source)
        if has_sorted_fixes(spark, source)
        else read_valid_fixes(spark, source)
    )


def find_stored_paths(spark: SparkSession, source: str) -> TripStore | TripPaths | None:
    """Return the trip store or streaming output that maintains `trips` and `path_cells` in `source`, if any."""
    if (store := TripStore.open(spark, source)).versions:
        return store
    return (
        TripPaths(spark, source)
        if has_files(spark, source, TripPaths.legs_table)
        else None
    )


def read_trip_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per trip with at least `order_id`, `n_fixes` and `path_length`."""
    if stored_paths := find_stored_paths(spark, source):
        return stored_paths.trips()
    if table_exists(spark, source, "trips"):
        return read_current_version(spark, source, "trips")
    return summarize_trips(read_trip_fixes(spark, source))


def read_trip_examples(
    spark: SparkSession, source: str, layout: FeatureLayout
) -> DataFrame:
    """Return one example per long trip: its split, `path_length`, the layout's features per axis, and its labels."""
    if stored_paths := find_stored_paths(spark, source):
        cells = stored_paths.path_cells(
            None if layout.needs_finished_trip else layout.front
        )
        examples = build_layout_examples(
            cells, stored_paths.trips().select("order_id", *labels()), {0: layout}
        )
    elif table_exists(spark, source, "trips"):
        trips = filter_long_trips(
            read_current_version(spark, source, "trips"),
            max(MIN_PATH_LENGTH, layout.min_length),
        )
        features = {
            f"{axis}_features": layout.cut(F.col(f"path_{axis}")) for axis in AXES
        }
        examples = trips.withColumns({"split": assign_split(), **features})
    elif layout.needs_finished_trip:
        trip_labels = trip_endpoints(read_valid_fixes(spark, source)).select(
            "order_id", *labels()
        )
        examples = build_layout_examples(
            path_cells(read_trip_fixes(spark, source)), trip_labels, {0: layout}
        )
    else:
        examples = build_destination_examples(
            read_trip_fixes(spark, source), layout.front
        )
    return examples.select(_EXAMPLE_COLUMNS)
