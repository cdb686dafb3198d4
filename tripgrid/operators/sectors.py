"""Map trips to grid sectors and compute per-sector statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import STUDY_GRID, Grid, cell_columns
from tripgrid.functions.literals import alias_columns
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.trips import number_fixes, trip_endpoints, with_previous_fix

# 2^14 registers per sketch give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def filter_fixes_in_grid(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the fixes whose cell is inside the grid."""
    # The bounding box in degrees, padded by a cell, is redundant but enables predicate pushdown and data skipping.
    scale = grid.cells_per_degree
    in_lat_range = F.col("lat").between(
        (grid.lat_min - 2) / scale, (grid.lat_max + 2) / scale
    )
    in_lon_range = F.col("lon").between(
        (grid.lon_min - 2) / scale, (grid.lon_max + 2) / scale
    )
    return fixes.where(in_lat_range & in_lon_range & grid.contains())


def changed_sector(grid: Grid = STUDY_GRID) -> Column:
    """Return whether a fix's sector number differs from the previous fix's; false for a trip's first fix.

    Requires the columns added by `with_previous_fix`.
    """
    return F.coalesce(grid.sector() != grid.sector("prev_"), F.lit(False))


def sector_sequence(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the sector of every in-grid fix, numbered in trip order. Consecutive duplicates are kept."""
    return number_fixes(filter_fixes_in_grid(fixes, grid)).select(
        "order_id", "pos", "ts", grid.sector().alias("sector")
    )


def compress_sectors(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the sectors each trip enters after its starting sector. Fixes outside the grid are dropped first."""
    entries = (
        with_previous_fix(filter_fixes_in_grid(fixes, grid))
        .where(changed_sector(grid))
        .with_position("pos")
    )
    return entries.rows.select("order_id", "pos", grid.sector().alias("sector"))


def destination_sectors(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the cell and sector of each trip's `last_lat` and `last_lon`. The sector is only valid if `in_grid`."""
    cell_cols = alias_columns(cell_columns("last_", grid.cells_per_degree))
    return trips.select(
        "order_id",
        *cell_cols,
        grid.sector("last_").alias("sector"),
        grid.contains("last_").alias("in_grid")
    )


def find_sector_collisions(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the sector numbers shared by multiple visited cells, with their fix, trip and destination counts."""
    fix_points = fixes.select(
        "order_id", "lat", "lon", F.lit(False).alias("is_destination")
    )
    destinations = trip_endpoints(fixes).select(
        "order_id", "last_lat", "last_lon", F.lit(True)
    )
    points = fix_points.union(destinations).withColumns(
        cell_columns(cells_per_degree=grid.cells_per_degree)
    )
    cell_cols = F.col("lat_cell"), F.col("lon_cell")
    # Aggregate each sector by cell and by trip in a single pass. The per-cell rows have a null order_id.
    counts = (
        points.withColumn("sector", grid.sector_of_cell(*cell_cols))
        .groupingSets(
            [("sector", "lat_cell", "lon_cell"), ("sector", "order_id")],
            "sector",
            *cell_cols,
            "order_id"
        )
        .agg(
            F.count_if(~F.col("is_destination")).alias("fixes"),
            F.count_if("is_destination").alias("ends"),
        )
    )
    is_cell_row = F.col("order_id").isNull()
    return (
        counts.groupBy("sector")
        .agg(
            F.count_if(is_cell_row).alias("n_cells"),
            F.count_if(grid.contains_cell(*cell_cols)).alias("n_grid_cells"),
            F.sum(F.when(is_cell_row, F.col("fixes"))).alias("n_fixes"),
            F.count_if(~is_cell_row).alias("n_trips"),
            F.sum(F.when(is_cell_row, F.col("ends"))).alias("n_destinations"),
        )
        .where(F.col("n_cells") > 1)
    )


def sector_transitions(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Count sector transitions between consecutive in-grid fixes, with their probability given the origin sector."""
    transitions = with_previous_fix(fixes).rows.where(
        grid.contains() & grid.contains("prev_") & changed_sector(grid)
    )
    return (
        transitions.groupBy(
            grid.sector("prev_").alias("from_sector"), grid.sector().alias("to_sector")
        )
        .agg(
            F.count("*").alias("n_moves"), F.count_distinct("order_id").alias("n_trips")
        )
        .withColumn(
            "probability",
            F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_sector")),
        )
    )


def top_destinations_by_hour(
    trips: DataFrame, grid: Grid = STUDY_GRID, k: int = 10
) -> DataFrame:
    """Return the top `k` destination sectors per departure hour, counting only trips that end in the grid."""
    counts = (
        trips.where(grid.contains("last_"))
        .groupBy(
            F.hour("first_ts").alias("start_hour"), grid.sector("last_").alias("sector")
        )
        .agg(F.count("*").alias("n_trips"))
        .withColumn(
            "hour_share",
            F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("start_hour")),
        )
    )
    top_sectors = top_k_per_group(
        counts, ["start_hour"], [F.desc("n_trips"), "sector"], k
    )
    return top_sectors.select("start_hour", "place", "sector", "n_trips", "hour_share")


def daily_sector_sketches(fixes: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Compute the fix count and a HyperLogLog sketch of the trip ids per sector and date."""
    # Hash the id first because the sketch ignores empty strings, which are valid ids.
    trip_sketch = F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_PRECISION)
    return (
        filter_fixes_in_grid(fixes, grid)
        .groupBy(grid.sector().alias("sector"), F.col("ts").cast("date").alias("date"))
        .agg(F.count("*").alias("n_fixes"), trip_sketch.alias("trip_sketch"))
    )


def roll_up_sketches(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Compute fix counts and approximate distinct trip counts per sector and period.

    Each expression in `periods` derives a period label from `date`.
    """
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("sector", "period")
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.hll_sketch_estimate(F.hll_union_agg("trip_sketch")).alias("approx_trips"),
        )
    )
