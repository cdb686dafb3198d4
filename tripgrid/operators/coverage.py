"""Trip coverage metrics for candidate grids. All grids are evaluated in the same pass over the fixes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, STUDY_GRID, Grid
from tripgrid.functions.literals import explode_records
from tripgrid.operators.trips import MIN_PATH_LENGTH, with_previous_fix

_GRID_FIELDS = (
    "grid_id bigint, cells_per_degree double, lat_min bigint, lat_max bigint, lon_min bigint, lon_max bigint,"
    " row_length bigint"
)


def _cross_join_grids(df: DataFrame, grids: Mapping[int, Grid]) -> DataFrame:
    records = [
        {"grid_id": grid_id, "row_length": grid.row_length, **asdict(grid)}
        for grid_id, grid in grids.items()
    ]
    return df.select("*", explode_records(records, _GRID_FIELDS))


def _to_cell_index(column: str) -> Column:
    return (F.col(column) * F.col("cells_per_degree")).try_cast("bigint")


def _is_inside_grid(prefix: str = "") -> Column:
    lat_in_range, lon_in_range = (
        _to_cell_index(prefix + axis).between(
            F.col(f"{axis}_min"), F.col(f"{axis}_max")
        )
        for axis in AXES
    )
    return lat_in_range & lon_in_range


def is_near_any_grid(grids: Sequence[Grid]) -> Column:
    """Return a pushdown-compatible predicate for positions inside any of the grids, with a two-cell margin."""
    if len(grids) > 1:
        return is_near_any_grid(grids[::2]) | is_near_any_grid(grids[1::2])
    if not grids or not grids[0].cells_per_degree:
        return F.lit(bool(grids))
    (grid,) = grids
    lat_in_range, lon_in_range = (
        F.col(axis).between(
            *sorted(cell / grid.cells_per_degree for cell in (low - 2, high + 2))
        )
        for axis, low, high in (
            ("lat", grid.lat_min, grid.lat_max),
            ("lon", grid.lon_min, grid.lon_max),
        )
    )
    return lat_in_range & lon_in_range


def join_fixes_to_grids(fixes: DataFrame, grids: Mapping[int, Grid]) -> DataFrame:
    """Return one row per fix and containing grid, with its `grid_id`. Predicate pushdown skips other regions."""
    candidate_fixes = fixes.where(is_near_any_grid(list(grids.values())))
    return (
        _cross_join_grids(candidate_fixes, grids)
        .where(_is_inside_grid())
        .select("grid_id", *fixes.columns)
    )


def resolution_profile(
    fixes: DataFrame, grids: Mapping[int, Grid], min_length: int = MIN_PATH_LENGTH
) -> DataFrame:
    """Compute path lengths at each grid's resolution, and count its distinct visited cells and destination sectors."""
    changed_cell = (_to_cell_index("lat") != _to_cell_index("prev_lat")) | (
        _to_cell_index("lon") != _to_cell_index("prev_lon")
    )
    sector = (
        (_to_cell_index("lat") - F.col("lat_min")) * F.col("row_length")
        + _to_cell_index("lon")
        - F.col("lon_min")
    )
    trip_stats = (
        _cross_join_grids(with_previous_fix(fixes).rows, grids)
        .groupBy("order_id", "grid_id")
        .agg(
            F.count_if(changed_cell).alias("length"),
            F.max(F.when(F.col("is_last") & _is_inside_grid(), sector)).alias("sector"),
        )
        .groupBy("grid_id")
        .agg(
            F.sum("length").alias("total_length"),
            F.max("length").alias("max_length"),
            F.count_if(F.col("length") >= min_length).alias("n_long_trips"),
            F.count_distinct("sector").alias("n_destination_sectors"),
        )
    )
    cell_stats = (
        _cross_join_grids(fixes, grids)
        .where(_is_inside_grid())
        .groupBy("grid_id")
        .agg(
            F.count_distinct(_to_cell_index("lat"), _to_cell_index("lon")).alias(
                "n_cells_used"
            )
        )
    )
    all_grid_ids = _cross_join_grids(
        fixes.sparkSession.range(1, numPartitions=1), grids
    ).select("grid_id")
    measures = [
        "total_length",
        "max_length",
        "n_long_trips",
        "n_cells_used",
        "n_destination_sectors",
    ]
    return (
        all_grid_ids.unionByName(trip_stats, allowMissingColumns=True)
        .unionByName(cell_stats, allowMissingColumns=True)
        .groupBy("grid_id")
        .agg(
            *(
                F.coalesce(F.max(measure), F.lit(0)).alias(measure)
                for measure in measures
            )
        )
    )


def trip_coverage(fixes: DataFrame, grids: Mapping[int, Grid]) -> DataFrame:
    """Per trip and visited grid, compute fix counts inside and outside, the time range inside, and the exit count."""
    is_inside = F.col("inside")
    return (
        _cross_join_grids(with_previous_fix(fixes).rows, grids)
        .withColumn("inside", _is_inside_grid())
        .groupBy("order_id", "grid_id")
        .agg(
            F.sum(F.when(is_inside, F.col("copies")).otherwise(0)).alias("n_inside"),
            F.sum(F.when(is_inside, 0).otherwise(F.col("copies"))).alias("n_outside"),
            F.min(F.when(is_inside, F.col("ts"))).alias("first_inside_ts"),
            F.max(F.when(is_inside, F.col("ts"))).alias("last_inside_ts"),
            F.count_if(~is_inside & _is_inside_grid("prev_")).alias("n_exits"),
            F.bool_or(F.col("is_last") & is_inside).alias("ends_inside"),
        )
        .where(F.col("n_inside") > 0)
    )


def crossed_border(grid: Grid = STUDY_GRID) -> Column:
    """Return whether the trip crossed the grid border since the previous fix. Expects `with_previous_fix` output."""
    return F.coalesce(grid.contains() != grid.contains("prev_"), F.lit(False))


def border_crossings(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the fixes at which a trip enters or leaves the grid, numbered sequentially per trip."""
    crossings = (
        with_previous_fix(fixes)
        .where(crossed_border(grid))
        .with_position("crossing_no")
        .rows
    )
    direction = F.when(grid.contains(), "enter").otherwise("leave")
    return crossings.select(
        "order_id", "crossing_no", direction.alias("direction"), "ts", "lat", "lon"
    )
