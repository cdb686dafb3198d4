"""Queries that profile trip lengths and evaluate candidate grids."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs import profiling
from tripgrid.operators import coverage, lengths, sectors
from tripgrid.operators.trips import summarize_trips
from tripgrid.plans.definitions import COUNT_HISTOGRAM_SQL, WITH_TRIPS
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_fixes, read_grids, table_location


def length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by path length (number of cell changes), from 0 up to the maximum."""
    return lengths.length_distribution(summarize_trips(read_fixes(spark, data_dir)))


LENGTH_DISTRIBUTION_SQL = f"{WITH_TRIPS} SELECT * FROM distribution"


def feed_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of the feed's trip counts per length, showing how many lengths are rare or common."""
    return profiling.profile_lengths(
        spark, table_location(data_dir, "gps_fixes"), new_work_folder(spark, "profile")
    )


FEED_LENGTH_HISTOGRAM_SQL = WITH_TRIPS + COUNT_HISTOGRAM_SQL


def max_trip_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum path length in cells, or 0 if there are no trips."""
    return summarize_trips(read_fixes(spark, data_dir)).agg(lengths.max_path_length())


MAX_TRIP_LENGTH_SQL = (
    f"{WITH_TRIPS} SELECT coalesce(max(path_length), 0) AS max_length FROM trips"
)


def length_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts per path length, grouped into five bands for charting."""
    return profiling.report_length_bands(
        spark, table_location(data_dir, "gps_fixes"), new_work_folder(spark, "bands")
    )


LENGTH_BAND_REPORT_SQL = f"""{WITH_TRIPS}
SELECT *, path_length - 30 * band AS band_offset, (sum(n_trips) OVER (PARTITION BY band))::BIGINT AS band_trips
FROM (SELECT *, least(path_length // 30, 4)::INT AS band FROM distribution)"""


def min_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips, fixes and destination cells retained at each minimum path length threshold."""
    return lengths.min_length_tradeoff(summarize_trips(read_fixes(spark, data_dir)))


MIN_LENGTH_TRADEOFF_SQL = f"""{WITH_TRIPS}
SELECT d.path_length AS min_length, count(order_id) AS n_trips, coalesce(sum(n_fixes), 0)::BIGINT AS n_fixes,
       count(DISTINCT last_cell) AS n_destination_cells
FROM distribution d LEFT JOIN trips ON trips.path_length >= d.path_length GROUP BY d.path_length"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of raw and compressed trip length, per day and overall."""
    return lengths.length_quantiles(summarize_trips(read_fixes(spark, data_dir)))


def grid_resolution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate grids by path length and number of destination classes."""
    return coverage.resolution_profile(
        read_fixes(spark, data_dir), read_grids(spark, data_dir)
    )


WITH_GRID_STEPS = f"""{WITH_TRIPS},
on_grids AS (
    SELECT grid_id, order_id, fix_no, ts, is_last,
           trunc(lat * cells_per_degree) AS y, trunc(lon * cells_per_degree) AS x,
           y BETWEEN lat_min AND lat_max AND x BETWEEN lon_min AND lon_max AS inside,
           (y - lat_min) * (lon_max - lon_min) + x - lon_min AS grid_sector
    FROM steps, grid_specs),
grid_steps AS (
    SELECT *, y <> lag(y) OVER w OR x <> lag(x) OVER w AS moved, lag(inside) OVER w AS was_inside
    FROM on_grids WINDOW w AS (PARTITION BY grid_id, order_id ORDER BY fix_no))"""

GRID_RESOLUTION_PROFILE_SQL = f"""{WITH_GRID_STEPS},
lengths AS (SELECT grid_id, count(*) FILTER (moved) AS n FROM grid_steps GROUP BY grid_id, order_id)
SELECT g.grid_id, coalesce(sum(n), 0)::BIGINT AS total_length, coalesce(max(n), 0) AS max_length,
       count(*) FILTER (n >= 50) AS n_long_trips,
       (SELECT count(DISTINCT (y, x)) FROM grid_steps WHERE grid_id = g.grid_id AND inside) AS n_cells_used,
       (SELECT count(DISTINCT grid_sector) FROM grid_steps WHERE grid_id = g.grid_id AND inside AND is_last)
           AS n_destination_sectors
FROM grid_specs g LEFT JOIN lengths ON lengths.grid_id = g.grid_id GROUP BY g.grid_id"""


def trip_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that intersect each candidate grid, with fix counts inside and outside its bounds."""
    return coverage.trip_coverage(
        read_fixes(spark, data_dir), read_grids(spark, data_dir)
    )


TRIP_GRID_COVERAGE_SQL = f"""{WITH_GRID_STEPS}
SELECT order_id, grid_id, count(*) FILTER (inside) AS n_inside, count(*) FILTER (NOT inside) AS n_outside,
       min(ts) FILTER (inside) AS first_inside_ts, max(ts) FILTER (inside) AS last_inside_ts,
       count(*) FILTER (was_inside AND NOT inside) AS n_exits, bool_or(is_last AND inside) AS ends_inside
FROM grid_steps GROUP BY ALL HAVING n_inside > 0"""


def sector_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sector ID collisions between visited cells and count the affected trips and labels."""
    return sectors.find_sector_collisions(read_fixes(spark, data_dir))


SECTOR_ALIAS_AUDIT_SQL = f"""{WITH_TRIPS}
SELECT sector, count(DISTINCT cell) AS n_cells, count(DISTINCT cell) FILTER (in_grid) AS n_grid_cells,
       count(*) AS n_fixes, count(DISTINCT order_id) AS n_trips, count(*) FILTER (is_last) AS n_destinations
FROM steps GROUP BY sector HAVING n_cells > 1"""
