"""Spatial joins between fixes and arbitrarily shaped areas, represented as tables of cells.

File scans can skip data based on comparisons with literals, but not on join conditions. The cells are therefore
covered with a few bounding rectangles that are pushed down as a coarse filter, followed by an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, CELLS_PER_DEGREE, Grid, cell_columns
from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import floor_div
from tripgrid.operators.coverage import is_near_any_grid
from tripgrid.operators.spreading import skew_join, materialize_lookup_table

MAX_RECTANGLES = 32

_CELL_COLUMNS = tuple(f"{axis}_cell" for axis in AXES)
_MAX_CELL_INDEX = 180 * CELLS_PER_DEGREE

# Candidate tile sizes, three per doubling so that most of the rectangle budget is used. The largest covers the map.
_SQUARE_SIZES = sorted(
    {
        round(2 ** (step / 3))
        for step in range(3 * (2 * _MAX_CELL_INDEX).bit_length() + 1)
    }
)


def corridor_cells(routes: DataFrame, key: str, radius: int = 1) -> DataFrame:
    """Return the distinct cells per `key` within `radius` cells, on both axes, of any of its valid fixes."""
    if radius < 0:
        raise ValueError(f"the reach of a corridor must not be negative: {radius}")
    cells = routes.select(key, *alias_columns(cell_columns())).distinct()
    # Expanding one axis at a time multiplies the row count by the corridor width rather than by its square.
    for name in _CELL_COLUMNS:
        cells = cells.withColumn(
            name, F.explode(F.sequence(F.col(name) - radius, F.col(name) + radius))
        ).distinct()
    return cells


def join_fixes_to_cells(fixes: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    """Return one row per fix and containing area, with its `key`. `cells` needs `key`, `lat_cell` and `lon_cell`."""
    return find_fixes_in_areas(fixes, cells, key)[1]


def find_fixes_in_areas(
    fixes: DataFrame, cells: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return both the fixes that lie in any area (a semi join) and the result of `join_fixes_to_cells`."""
    cells = materialize_lookup_table(
        cells.select(key, *(F.col(name).cast("int") for name in _CELL_COLUMNS))
        .dropna()
        .distinct()
    )
    candidate_fixes = fixes.where(
        is_near_any_grid(covering_rectangles(cells))
    ).withColumns(cell_columns())
    matched_fixes = skew_join(
        candidate_fixes, cells, _CELL_COLUMNS, "left_semi"
    ).select(fixes.columns)
    return matched_fixes, skew_join(candidate_fixes, cells, _CELL_COLUMNS).select(
        key, *fixes.columns
    )


def covering_rectangles(
    cells: DataFrame, max_rectangles: int = MAX_RECTANGLES
) -> list[Grid]:
    """Cover `cells` with one bounding box per tile, using the smallest tile size that fits within `max_rectangles`."""

    def tile_indices(tile_size: Column | int) -> list[Column]:
        clamped_indices = (
            F.least(F.greatest(name, F.lit(-_MAX_CELL_INDEX)), F.lit(_MAX_CELL_INDEX))
            for name in _CELL_COLUMNS
        )
        return [
            floor_div(index + _MAX_CELL_INDEX, tile_size) for index in clamped_indices
        ]

    by_tile_size = cells.withColumn("side", F.explode(F.lit(_SQUARE_SIZES))).groupBy(
        "side"
    )
    valid_sizes = by_tile_size.agg(
        F.count_distinct(*tile_indices(F.col("side"))).alias("n")
    ).where(F.col("n") <= max_rectangles)
    tile_size = valid_sizes.agg(F.min("side")).first()[0] or _SQUARE_SIZES[-1]
    bounds = F.struct(
        *(agg_func(name) for name in _CELL_COLUMNS for agg_func in (F.min, F.max))
    ).alias("bounds")
    return [
        Grid(*row.bounds)
        for row in cells.groupBy(tile_indices(tile_size)).agg(bounds).collect()
    ]
