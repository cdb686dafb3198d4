"""Jobs that store fixes in a layout optimized for downstream reads: by trip or by area."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.inputs import read_valid_fixes, read_trip_fixes
from tripgrid.operators.corridors import corridor_cells
from tripgrid.operators.passages import clip_to_areas, clip_to_cells, summarize_passages
from tripgrid.operators.validation import filter_valid_fixes
from tripgrid.sources.archive import ROW_GROUP_BYTES, read_archive, write_archive
from tripgrid.sources.sorted_fixes import write_sorted_fixes
from tripgrid.sources.storage import COMPACT_PARQUET_OPTIONS, write_table
from tripgrid.sources.tables import SCHEMAS, read_grids_at


def sort_fixes(
    spark: SparkSession, source: str, output: str, n_buckets: int = 0
) -> None:
    """Write the valid fixes bucketed and sorted by trip, so jobs that read `output` can skip the shuffle.

    Each bucket is read by one task. If `n_buckets` is 0, the number of shuffle partitions is used.
    """
    write_sorted_fixes(read_valid_fixes(spark, source), output, n_buckets)


def archive_fixes(
    spark: SparkSession,
    source: str,
    output: str,
    row_group_bytes: int = ROW_GROUP_BYTES,
    period_days: int = 0,
) -> DataFrame:
    """Write `archive`: every valid fix with its position in its trip, clustered by area. A rerun overwrites it.

    If queries will filter by time, set `period_days` to their typical time range so they can skip other periods.
    """
    return write_archive(
        read_trip_fixes(spark, source), output, row_group_bytes, period_days
    )


def clip_trips(
    spark: SparkSession,
    source: str,
    output: str,
    areas: str,
    since: str = "",
    until: str = "",
) -> DataFrame:
    """Extract every contiguous passage through each area from an archive, and write `area_fixes` and `passages`.

    `areas` is a Parquet table with the `grid_specs` schema. Areas may overlap. Passages are also clipped to the ISO
    timestamps `since` and `until`, if given.
    """
    clipped = clip_to_areas(
        read_archive(spark, source, since, until), read_grids_at(spark, areas)
    )
    passages = summarize_passages(
        write_table(clipped, output, "area_fixes", options=COMPACT_PARQUET_OPTIONS)
    )
    return write_table(passages, output, "passages")


def clip_corridors(
    spark: SparkSession,
    source: str,
    output: str,
    routes: str,
    reach: int = 1,
    since: str = "",
    until: str = "",
) -> DataFrame:
    """Extract every contiguous passage along each route from an archive, and write `corridor_fixes` and `passages`.

    `routes` is a Parquet table with the `template_fixes` schema. A route's corridor is the set of cells within `reach`
    cells of its fixes. Passages are also clipped to the ISO timestamps `since` and `until`, if given.
    """
    route_fixes = filter_valid_fixes(
        spark.read.schema(SCHEMAS["template_fixes"]).parquet(routes), "template_id"
    )
    corridors = corridor_cells(route_fixes, "template_id", reach)
    clipped = clip_to_cells(
        read_archive(spark, source, since, until), corridors, "template_id"
    )
    passages = summarize_passages(
        write_table(clipped, output, "corridor_fixes", options=COMPACT_PARQUET_OPTIONS),
        "template_id",
    )
    return write_table(passages, output, "passages")
