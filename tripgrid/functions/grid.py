"""Spatial binning of coordinates into cells, zones and sectors."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("lat", "lon")
CELLS_PER_DEGREE = 1000
ZONES_PER_DEGREE = 100


def cell_index(
    degrees: Column | str, cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Return the cell index of a raw coordinate, truncating toward zero, so cell 0 is twice as wide as the others.

    Use `degrees_to_cell` for values derived from a cell index: in floating point, 32.001 * 1000 is just below 32001.
    """
    scaled = (F.col(degrees) if isinstance(degrees, str) else degrees) * float(
        cells_per_degree
    )
    return scaled.try_cast("int" if 180 * abs(cells_per_degree) < 2**31 else "bigint")


def cell_to_degrees(index: Column, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Convert a cell index to the coordinate of the cell's edge nearest to zero."""
    return index / float(cells_per_degree)


def degrees_to_cell(
    degrees: Column, cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Convert the output of `cell_to_degrees` back to a cell index."""
    return F.rint(degrees * cells_per_degree).cast("int")


def cell_columns(
    prefix: str = "", cells_per_degree: int = CELLS_PER_DEGREE
) -> dict[str, Column]:
    """Derive `lat_cell` and `lon_cell` from the columns `<prefix>lat` and `<prefix>lon`."""
    return {
        f"{axis}_cell": cell_index(prefix + axis, cells_per_degree) for axis in AXES
    }


def zone_columns(prefix: str = "", output_prefix: str = "") -> dict[str, Column]:
    """Derive `<output_prefix>lat_zone` and `<output_prefix>lon_zone` from `<prefix>lat` and `<prefix>lon`."""
    return {
        f"{output_prefix}{axis}_zone": cell_index(prefix + axis, ZONES_PER_DEGREE)
        for axis in AXES
    }


def has_cell_changed(cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Check whether a fix is in a different cell from `prev_lat` and `prev_lon`; false if there is no previous fix."""
    lat, lon = (
        cell_index(axis, cells_per_degree)
        != cell_index(f"prev_{axis}", cells_per_degree)
        for axis in AXES
    )
    return F.coalesce(lat | lon, F.lit(False))


def pack_cell(lat_cell: Column, lon_cell: Column) -> Column:
    """Pack a cell into a single bigint, which is a cheap grouping key and sorts by latitude, then longitude."""
    return F.shiftleft(lat_cell.cast("bigint"), 32) + lon_cell + 2**31


def unpack_cell(packed: Column, name_template: str = "{}_cell") -> list[Column]:
    """Unpack a cell into its two indices, aliased by formatting `name_template` with the axis."""
    lat_cell = F.shiftright(packed, 32)
    lon_cell = packed.bitwiseAND(2**32 - 1) - 2**31
    return [
        index.cast("int").alias(name_template.format(axis))
        for axis, index in zip(AXES, (lat_cell, lon_cell))
    ]


def packed_cell_from_coords(
    prefix: str = "", cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Return the packed cell for the columns `<prefix>lat` and `<prefix>lon`."""
    return pack_cell(**cell_columns(prefix, cells_per_degree))


def chebyshev_distance(a: Column, b: Column) -> Column:
    """Return the largest absolute per-axis difference between two packed cells."""
    return F.greatest(
        *(
            F.abs(a_index - b_index)
            for a_index, b_index in zip(unpack_cell(a), unpack_cell(b))
        )
    )


def cell_text(packed: Column) -> Column:
    """Format a packed cell as a string such as `34201:108910`."""
    return F.concat_ws(":", *unpack_cell(packed))


@dataclass(frozen=True)
class Grid:
    """A rectangle of cells with inclusive bounds, whose cells are numbered as sectors in row-major order.

    By default the row length is `lon_max - lon_min`, one less than the number of cells per row, so a cell on the east
    edge shares its sector ID with the west-edge cell of the next row. `unique_sectors` gives every cell its own ID.
    """

    lat_min: int
    lat_max: int
    lon_min: int
    lon_max: int
    cells_per_degree: int = CELLS_PER_DEGREE
    unique_sectors: bool = False

    @property
    def row_length(self) -> int:
        return self.lon_max - self.lon_min + int(self.unique_sectors)

    def contains_cell(self, lat_cell: Column, lon_cell: Column) -> Column:
        return lat_cell.between(self.lat_min, self.lat_max) & lon_cell.between(
            self.lon_min, self.lon_max
        )

    def sector_of_cell(self, lat_cell: Column, lon_cell: Column) -> Column:
        """Return the sector ID. Outside the grid it is negative, too large, or collides with that of a cell inside."""
        return (lat_cell.cast("bigint") - self.lat_min) * self.row_length + (
            lon_cell.cast("bigint") - self.lon_min
        )

    def contains(self, prefix: str = "") -> Column:
        """Check whether the position in the columns `<prefix>lat` and `<prefix>lon` is inside the grid."""
        return self.contains_cell(**cell_columns(prefix, self.cells_per_degree))

    def sector(self, prefix: str = "") -> Column:
        """Return the sector ID of the position in the columns `<prefix>lat` and `<prefix>lon`."""
        return self.sector_of_cell(**cell_columns(prefix, self.cells_per_degree))


# The study area, 34.20-34.29 north by 108.91-109.00 east, at cell and zone resolution.
STUDY_GRID = Grid(34200, 34290, 108910, 109000)
STUDY_ZONES = Grid(3420, 3429, 10891, 10900, ZONES_PER_DEGREE)
