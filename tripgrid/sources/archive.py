"""An archive of GPS fixes optimized for spatial and time range queries.

Fixes are Z-ordered by tiles of 4x4 cells, so each file and row group covers a small area and queries can skip the
others using Parquet statistics. Within a tile, fixes are clustered by trip, which keeps shuffles and files small. Each
fix stores its position in its trip, so query results can be sorted and checked for gaps without reading the rest of
the trip.
"""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import CELLS_PER_DEGREE, cell_columns
from tripgrid.functions.measures import time_bucket
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.packing import (
    GroupBatch,
    map_groups,
    positions_in_runs,
    sort_packed,
)
from tripgrid.operators.spreading import narrow_batches
from tripgrid.operators.trips import Fixes, order_by_trip, is_packable, number_fixes
from tripgrid.operators.validation import FIX_COLUMNS, FIX_SORT_COLUMNS
from tripgrid.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    read_current_version,
    write_table,
)

ROW_GROUP_BYTES = 16 * 2**20

_ARCHIVE_TABLE = "archive"
_SQUARE_BITS, _RUN_BITS = 4, 12


def write_archive(
    fixes: Fixes,
    folder: str,
    row_group_bytes: int = ROW_GROUP_BYTES,
    period_days: int = 0,
) -> DataFrame:
    """Write every valid fix with its `pos`. Smaller row groups improve data skipping but compress less well.

    With `period_days`, fixes are Z-ordered separately within each period. Queries can then also skip by time, but read
    at least one row group per requested period.
    """
    if period_days < 0:
        raise ValueError(f"a period must not be negative: {period_days}")
    period = (
        {"period": time_bucket(F.col("ts"), period_days * 86_400)}
        if period_days
        else {}
    )
    trips = order_by_trip(fixes)
    numbered = (
        _with_trip_position(trips)
        if is_packable(fixes) and not trips.has_copies
        else number_fixes(trips)
    )
    # Also sorting by trip and position range lets a skewed tile be split across many files.
    sort_keys = {
        **period,
        "z": F.shiftright("z", _SQUARE_BITS),
        "run": F.shiftright("pos", _RUN_BITS),
    }
    keyed_fixes = with_z_value(numbered.select(*FIX_COLUMNS, "pos")).withColumns(
        sort_keys
    )
    n_fixes = trips.estimated_rows or trips.rows.agg(F.sum("copies")).first()[0] or 0
    rows = sort_packed(keyed_fixes, [*period, "z", "order_id", "run"], n_fixes).select(
        *FIX_COLUMNS, "pos"
    )
    # Spark pushes date filters down to Parquet, but not timestamp_ntz filters.
    rows = rows.withColumn("day", F.col("ts").cast("date")) if period else rows
    # Row groups that span a jump in the Z-curve have wide bounds. Page statistics still prune most of their pages.
    size_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": max(row_group_bytes // 2**12, 100),
    }
    with narrow_batches(rows.sparkSession):
        return write_table(
            rows, folder, _ARCHIVE_TABLE, options=COMPACT_PARQUET_OPTIONS | size_options
        ).drop("day")


def read_archive(
    spark: SparkSession, folder: str, since: str = "", until: str = ""
) -> DataFrame:
    """Read the archived fixes in [`since`, `until`). Bounds are ISO dates or naive timestamps, or empty for none."""
    fixes = read_current_version(spark, folder, _ARCHIVE_TABLE)
    ts = F.col("ts")
    day = F.col("day") if "day" in fixes.columns else ts.cast("date")
    if since:
        min_ts = _timestamp_literal(since)
        fixes = fixes.where((day >= min_ts.cast("date")) & (ts >= min_ts))
    if until:
        max_ts = _timestamp_literal(until) - F.lit(timedelta.resolution)
        fixes = fixes.where((day <= max_ts.cast("date")) & (ts <= max_ts))
    return fixes.drop("day")


def with_z_value(fixes: DataFrame) -> DataFrame:
    """Add the Morton code `z`: the interleaved bits of the two cell indices, relative to the map's south-west corner."""
    indices = {
        name: (index + 180 * CELLS_PER_DEGREE).cast("bigint")
        for name, index in cell_columns().items()
    }
    rows = fixes.withColumns(indices)
    for width in (16, 8, 4, 2, 1):
        mask = (2**64 - 1) // (2**width + 1)
        spread_bits = {
            name: F.shiftleft(name, width).bitwiseOR(F.col(name)) for name in indices
        }
        rows = rows.withColumns(
            {name: bits.bitwiseAND(mask) for name, bits in spread_bits.items()}
        )
    return rows.select(
        *fixes.columns, (2 * F.col("lat_cell") + F.col("lon_cell")).alias("z")
    )


def _with_trip_position(trips: OrderedGroups) -> DataFrame:
    """Add `pos`, the position of each fix within its trip."""

    def add_positions(batch: GroupBatch) -> pa.RecordBatch:
        return batch.rows(
            slice(None), **batch.columns, pos=positions_in_runs(batch.group)
        )

    fields_ddl = ", ".join(map(" ".join, trips.rows.select(*FIX_SORT_COLUMNS).dtypes))
    numbered = map_groups(trips, add_positions, f"{fields_ddl}, pos bigint")
    if not trips.is_sliced:
        return numbered
    slice_sizes = (
        trips.rows.where(F.col("slice").isNotNull()).groupBy(*trips.part).count()
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy(*trips.keys).orderBy("slice")
    ) - F.col("count")
    offsets = F.broadcast(slice_sizes.select("slice", n_preceding.alias("before")))
    return numbered.join(offsets, "slice", "left").withColumn(
        "pos", F.col("pos") + F.coalesce("before", F.lit(0))
    )


def _timestamp_literal(text: str) -> Column:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError(
            f"fixes have no time zone, so give the time as their clocks show it, not as {text}"
        )
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
