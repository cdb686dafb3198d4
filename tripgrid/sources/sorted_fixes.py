"""Store fixes in trip order as a bucketed table, so downstream jobs do not each have to shuffle and sort them.

The table is bucketed by trip and slice (see `operators.ordering`), so an oversized trip is spread across all buckets.
Its slice boundaries are stored alongside the table. Spark reads bucketing metadata only from its catalog, so the table
is external and each session that reads it registers it under a name derived from its location.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.literals import create_literal_df
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.spreading import get_shuffle_partitions
from tripgrid.operators.trips import order_by_trip
from tripgrid.operators.validation import FIX_SORT_COLUMNS
from tripgrid.sources.storage import (
    qualify_location,
    table_exists,
    get_next_version,
    read_current_version,
    version_location,
    write_table,
)

_FIXES = "sorted_fixes"
_CUTS = "slice_cuts"
_LAYOUT = "sort_layout"
_LAYOUT_DDL = "number int, stamp string, columns string, bucketed_by array<string>, n_buckets int, has_copies boolean"


def write_sorted_fixes(
    fixes: DataFrame, folder: str, n_buckets: int | None = None
) -> None:
    """Write valid fixes as one sorted file per bucket. `n_buckets` defaults to the number of shuffle partitions.

    Downstream jobs read each bucket in one task. The layout is written last, so a failed rerun keeps the old table.
    """
    spark = fixes.sparkSession
    ordered = order_by_trip(fixes)
    n_buckets = n_buckets or get_shuffle_partitions(spark)
    version = get_next_version(spark, folder, _FIXES)
    location = qualify_location(spark, version_location(folder, _FIXES, version))
    write_id = uuid4().hex
    writer = ordered.rows.repartition(n_buckets, *ordered.part).write.bucketBy(
        n_buckets, *ordered.part
    )
    writer.sortBy(*ordered.part, *FIX_SORT_COLUMNS).saveAsTable(
        _build_table_name(location, write_id), "parquet", path=location
    )
    if ordered.is_sliced:
        write_table(ordered.slices, folder, _CUTS, version=version)
    layout = {
        "number": version,
        "columns": ", ".join(map(" ".join, ordered.rows.dtypes)),
        "bucketed_by": ordered.part,
    }
    layout |= {
        "stamp": write_id,
        "n_buckets": n_buckets,
        "has_copies": ordered.has_copies,
    }
    write_table(create_literal_df(spark, [layout], _LAYOUT_DDL), folder, _LAYOUT)


def has_sorted_fixes(spark: SparkSession, folder: str) -> bool:
    return table_exists(spark, folder, _LAYOUT)


def read_sorted_fixes(spark: SparkSession, folder: str) -> OrderedGroups:
    """Read the bucketed fixes. Operators that accept `Fixes` can use the result without sampling or shuffling."""
    layout = read_current_version(spark, folder, _LAYOUT).first()
    location = qualify_location(spark, version_location(folder, _FIXES, layout.number))
    table_name = _build_table_name(location, layout.stamp)
    bucket_columns = ", ".join(layout.bucketed_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout.columns}) USING parquet CLUSTERED BY ({bucket_columns})"
        f" SORTED BY ({bucket_columns}, {', '.join(FIX_SORT_COLUMNS)}) INTO {layout.n_buckets} BUCKETS LOCATION :location",
        {"location": location},
    )
    is_sliced = "slice" in layout.bucketed_by
    slices = (
        spark.read.parquet(version_location(folder, _CUTS, layout.number))
        if is_sliced
        else None
    )
    return OrderedGroups(
        spark.table(table_name),
        ("order_id",),
        FIX_SORT_COLUMNS,
        slices,
        layout.has_copies,
    )


def _build_table_name(location: str, write_id: str) -> str:
    """Build the catalog table name. `write_id` avoids a collision when an expired table's location is reused."""
    return f"sorted_fixes_{sha256((location + write_id).encode()).hexdigest()[:32]}"
