"""Features and labels for the destination models."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, STUDY_GRID, Grid, cell_to_degrees, cell_index
from tripgrid.functions.layouts import FeatureLayout, window_anchor
from tripgrid.functions.literals import explode_records
from tripgrid.functions.splits import assign_split
from tripgrid.operators.paths import summarize_path_prefixes
from tripgrid.operators.sectors import changed_sector, filter_fixes_in_grid
from tripgrid.operators.trips import (
    MIN_PATH_LENGTH,
    Fixes,
    filter_long_trips,
    trip_endpoints,
    build_trip_prefixes,
)

DEFAULT_FRONT = FeatureLayout().front


def labels() -> list[Column]:
    """Return the `label_lat` and `label_lon` columns, which hold the raw coordinates of the last fix."""
    return [F.col(f"last_{axis}").alias(f"label_{axis}") for axis in AXES]


def prefix_feature_columns() -> dict[str, Column]:
    """Return `lat_features` and `lon_features`, the prefix cells in degrees. Expects `build_trip_prefixes` output."""
    return {
        f"{axis}_features": F.transform(
            f"prefix.{axis}", lambda degrees: cell_to_degrees(cell_index(degrees))
        )
        for axis in AXES
    }


def build_destination_examples(
    fixes: Fixes, front: int = DEFAULT_FRONT, min_length: int = MIN_PATH_LENGTH
) -> DataFrame:
    """Build one example per long trip, with its split, first `front` path cells per axis, labels and `end_date`."""
    trips = filter_long_trips(
        summarize_path_prefixes(fixes, front), max(min_length, front)
    )
    return trips.select(
        "order_id",
        assign_split().alias("split"),
        "path_length",
        *(
            F.transform(axis, lambda cell: cell_to_degrees(cell)).alias(
                f"{axis}_features"
            )
            for axis in AXES
        ),
        *labels(),
        F.col("last_ts").cast("date").alias("end_date"),
    )


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    """Convert `lat_features` and `lon_features` to dense ML vectors. Rows without features are dropped."""
    vectors = {
        f"{axis}_features": array_to_vector(F.col(f"{axis}_features")) for axis in AXES
    }
    return examples.where(F.size("lat_features") > 0).withColumns(vectors)


def build_sector_prefixes(
    fixes: DataFrame, grid: Grid = STUDY_GRID, front: int = DEFAULT_FRONT
) -> DataFrame:
    """Return `path_length` in sectors and the first `front` sectors (`sector_features`) of each trip in `grid`.

    A trip is included if at least one of its fixes lies in the grid.
    """

    def to_sector(fix: Column) -> Column:
        return grid.sector_of_cell(
            *(cell_index(fix[axis], grid.cells_per_degree) for axis in AXES)
        ).cast("double")

    prefixes = build_trip_prefixes(
        filter_fixes_in_grid(fixes, grid), front, changed_sector(grid)
    )
    return prefixes.select(
        "order_id",
        "path_length",
        F.transform("prefix", to_sector).alias("sector_features"),
    )


def build_sector_examples(
    fixes: DataFrame,
    label_grid: Grid = STUDY_GRID,
    grid: Grid = STUDY_GRID,
    front: int = DEFAULT_FRONT,
    min_length: int = MIN_PATH_LENGTH,
) -> DataFrame:
    """Build one example per trip that enters at least `min_length` sectors of `grid` and ends inside it.

    `sector_features` holds the first `front` sectors entered, and `label_sector` is the destination in `label_grid`.
    """
    prefixes = filter_long_trips(
        build_sector_prefixes(fixes, grid, front), max(min_length, front)
    )
    features = prefixes.select(
        "order_id", assign_split().alias("split"), "sector_features"
    )
    trips_ending_in_grid = trip_endpoints(fixes).where(grid.contains("last_"))
    return features.join(
        trips_ending_in_grid.select(
            "order_id", label_grid.sector("last_").alias("label_sector")
        ),
        "order_id",
    )


def build_layout_features(
    cells: DataFrame, layouts: Mapping[int, FeatureLayout]
) -> DataFrame:
    """Build one row per trip, layout and feature from `path_cells` output, skipping paths too short for a layout.

    Window membership is computed independently for each cell, which avoids collecting paths and needs no shuffle.
    """
    segments = [
        {"spec_id": spec_id, "min_length": layout.min_length, **segment._asdict()}
        for spec_id, layout in layouts.items()
        for segment in layout.stretches
    ]
    schema = "spec_id bigint, min_length bigint, window_name string, offset bigint, size bigint, pos bigint, lean int"
    anchor = window_anchor(F.col("window_name"), F.col("path_length"), F.col("lean"))
    pos_in_segment = F.col("path_pos") - anchor - F.col("offset")
    return (
        cells.withColumnRenamed("pos", "path_pos")
        .select("*", explode_records(segments, schema))
        .where(
            (F.col("path_length") >= F.col("min_length"))
            & pos_in_segment.between(0, F.col("size") - 1)
        )
        .select(
            "order_id",
            "spec_id",
            (F.col("pos") + pos_in_segment).cast("int").alias("pos"),
            "window_name",
            *(
                cell_to_degrees(F.col(f"{axis}_cell")).alias(f"feature_{axis}")
                for axis in AXES
            ),
            "path_length",
        )
    )


def build_layout_examples(
    cells: DataFrame,
    trip_labels: DataFrame,
    layouts: Mapping[int, FeatureLayout],
    min_length: int = MIN_PATH_LENGTH,
) -> DataFrame:
    """Build one example per long trip and layout (`spec_id`) from `path_cells` output and per-trip `labels`."""
    features = (
        build_layout_features(filter_long_trips(cells, min_length), layouts)
        .groupBy("order_id", "spec_id", "path_length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pos", "feature_lat", "feature_lon"))
            ).alias("features")
        )
        .withColumns(
            {f"{axis}_features": F.col(f"features.feature_{axis}") for axis in AXES}
        )
        .withColumn("split", assign_split())
    )
    return features.drop("features").join(
        trip_labels.select("order_id", "label_lat", "label_lon"), "order_id"
    )
