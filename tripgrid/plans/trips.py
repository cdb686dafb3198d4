"""Queries that transform fixes into trips, paths and sectors, and summarize individual trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, cell_to_degrees
from tripgrid.jobs import archiving, movement, trip_table
from tripgrid.operators import motion, sectors, trips
from tripgrid.plans.definitions import (
    TRIPS_AS_TEXT_SQL,
    WITH_DISTINCT_TRIPS,
    WITH_TRIPS,
    great_circle_distance_sql,
)
from tripgrid.sources.sorted_fixes import read_sorted_fixes
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_fixes, table_location


def ordered_trip_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each trip's fixes by event time, regardless of arrival order."""
    return trips.number_fixes(read_fixes(spark, data_dir))


ORDERED_TRIP_FIXES_SQL = f"""{WITH_TRIPS}
SELECT order_id, fix_no - 1 AS pos, ts, lat, lon, count(*) OVER (PARTITION BY order_id) AS n_fixes FROM fixes"""


def assemble_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each trip's raw track into two time-ordered coordinate lists for plotting or export."""
    return trips.assemble_trips(read_fixes(spark, data_dir))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and timestamp of each trip's first and last fix."""
    return trips.trip_endpoints(read_fixes(spark, data_dir))


TRIP_ENDPOINTS_SQL = f"""{WITH_TRIPS}
SELECT order_id, first_ts, first_lat, first_lon, last_ts, last_lat, last_lon FROM trips"""


def quantize_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each fix to its 0.001-degree cell and flag whether the cell is inside the study grid."""
    return trips.quantize(read_fixes(spark, data_dir))


QUANTIZE_FIXES_SQL = f"""{WITH_TRIPS}
SELECT order_id, ts, lat, lon, lat_cell, lon_cell, lat_cell / 1000 AS cell_lat, lon_cell / 1000 AS cell_lon, in_grid
FROM fixes"""


def compress_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each trip to the sequence of cells it enters, with coordinates in degrees."""
    degree_cols = [
        cell_to_degrees(F.col(f"{axis}_cell")).alias(f"path_{axis}") for axis in AXES
    ]
    return trips.path_cells(read_fixes(spark, data_dir)).select(
        "order_id", "pos", "entered_at", *degree_cols
    )


COMPRESS_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT order_id, pos, ts AS entered_at, lat_cell / 1000 AS path_lat, lon_cell / 1000 AS path_lon FROM path"""


def build_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one compressed, labelled row per trip, and read the table back with each path as text."""
    work_dir = new_work_folder(spark, "trip-table")
    trip_table.build_trips(spark, table_location(data_dir, "gps_fixes"), work_dir)
    return trip_table.read_trips_as_text(spark, work_dir)


BUILD_TRIP_TABLE_SQL = WITH_TRIPS + TRIPS_AS_TEXT_SQL


def sector_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of sector IDs for each trip's fixes inside the study grid."""
    return sectors.sector_sequence(read_fixes(spark, data_dir))


SECTOR_SEQUENCE_SQL = f"""{WITH_TRIPS}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY fix_no) - 1 AS pos, ts, sector
FROM fixes WHERE in_grid"""


def compress_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of sectors each trip enters, without consecutive duplicates."""
    return sectors.compress_sectors(read_fixes(spark, data_dir))


COMPRESS_SECTORS_SQL = f"""{WITH_TRIPS}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY fix_no) - 1 AS pos, sector
FROM (SELECT * FROM fixes WHERE in_grid QUALIFY sector <> lag(sector) OVER (PARTITION BY order_id ORDER BY fix_no))"""


def destination_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with the sector of its last fix."""
    return sectors.destination_sectors(
        trips.trip_endpoints(read_fixes(spark, data_dir))
    )


DESTINATION_SECTOR_SQL = f"{WITH_TRIPS} SELECT order_id, lat_cell, lon_cell, sector, in_grid FROM steps WHERE is_last"


def trip_motion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration, driven and direct distances, and longest gap between fixes."""
    return motion.motion_summary(read_fixes(spark, data_dir))


TRIP_MOTION_SUMMARY_SQL = f"""{WITH_TRIPS},
driving AS (
    SELECT order_id, coalesce(sum({great_circle_distance_sql("prev_", "")}), 0) AS driven_m,
           coalesce(max(epoch_us(ts) - epoch_us(prev_ts)) / 1e6, 0) AS max_gap_s
    FROM steps GROUP BY order_id)
SELECT order_id, n_fixes, (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_s,
       {great_circle_distance_sql("first_", "last_")} AS direct_m, driven_m, max_gap_s, driven_m / nullif(direct_m, 0) AS detour_ratio
FROM trips JOIN driving USING (order_id)"""


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops of at least two minutes in one cell, which compressed paths do not show."""
    return motion.stops(read_fixes(spark, data_dir))


TRIP_STOPS_SQL = f"""{WITH_TRIPS}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY stay) - 1 AS stop_no, lat_cell, lon_cell,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes
FROM (SELECT *, count(*) FILTER (cell <> prev_cell) OVER (PARTITION BY order_id ORDER BY fix_no) AS stay FROM steps)
GROUP BY order_id, stay, lat_cell, lon_cell HAVING max(ts) >= min(ts) + INTERVAL 120 SECOND"""


def path_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much GPS spikes and jitter across cell boundaries inflate each trip's path length."""
    return motion.noise_audit(read_fixes(spark, data_dir))


PATH_NOISE_AUDIT_SQL = f"""{WITH_DISTINCT_TRIPS},
marked AS (
    SELECT *, coalesce(
        (abs(lat_cell - lag(lat_cell) OVER w) > 5 OR abs(lon_cell - lag(lon_cell) OVER w) > 5)
        AND (abs(lat_cell - lead(lat_cell) OVER w) > 5 OR abs(lon_cell - lead(lon_cell) OVER w) > 5)
        AND abs(lag(lat_cell) OVER w - lead(lat_cell) OVER w) <= 5
        AND abs(lag(lon_cell) OVER w - lead(lon_cell) OVER w) <= 5, false) AS is_spike
    FROM fixes WINDOW w AS (PARTITION BY order_id ORDER BY fix_no)),
findings AS (
    SELECT order_id, 'spike' AS kind FROM marked WHERE is_spike
    UNION ALL SELECT order_id, 'clean' FROM marked WHERE NOT is_spike
        QUALIFY cell <> lag(cell) OVER (PARTITION BY order_id ORDER BY fix_no)
    UNION ALL SELECT order_id, 'return' FROM path QUALIFY cell = lag(cell, 2) OVER (PARTITION BY order_id ORDER BY pos))
SELECT order_id, path_length, count(*) FILTER (kind = 'spike') AS n_spikes,
       count(*) FILTER (kind = 'clean') AS clean_length, count(*) FILTER (kind = 'return') AS n_returns
FROM trips LEFT JOIN findings USING (order_id) GROUP BY ALL"""


def presorted_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixes sorted by trip once, then compute each trip's size and endpoints without shuffling them."""
    work_dir = new_work_folder(spark, "sorted")
    archiving.sort_fixes(spark, table_location(data_dir, "gps_fixes"), work_dir)
    return trips.summarize_trips(read_sorted_fixes(spark, work_dir))


PRESORTED_TRIP_SUMMARY_SQL = f"""{WITH_TRIPS}
SELECT order_id, n_fixes, path_length, first_ts, first_lat, first_lon, last_ts, last_lat, last_lon FROM trips"""


def resample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixes sorted by trip, then resample position and speed at epoch-aligned 30-second intervals."""
    work_dir = new_work_folder(spark, "sorted")
    archiving.sort_fixes(spark, table_location(data_dir, "gps_fixes"), work_dir)
    return movement.resample_trips(spark, work_dir, new_work_folder(spark, "resampled"))


RESAMPLE_TRIPS_SQL = f"""{WITH_TRIPS},
spans AS (
    SELECT *, epoch_us(ts) AS until, if(until - epoch_us(prev_ts) <= 300e6, until - epoch_us(prev_ts), NULL) AS span,
           lon - prev_lon - if(abs(lon - prev_lon) > 180, 360 * sign(lon - prev_lon)::INT, 0) AS eastward
    FROM steps),
ticks AS (
    SELECT *, (until - tick) / span AS ahead, coalesce(lon - ahead * eastward, lon) AS unwrapped
    FROM (SELECT *, 30000000 * (until // 30000000 - unnest(range(12))) AS tick FROM spans)
    WHERE tick <= until AND tick > until - coalesce(span, 1))
SELECT order_id, make_timestamp(tick) AS ts, coalesce(lat - ahead * (lat - prev_lat), lat) AS lat,
       unwrapped - if(abs(unwrapped) > 180, 360 * sign(unwrapped)::INT, 0) AS lon,
       {great_circle_distance_sql("prev_", "ticks.")} / (span / 1e6) AS speed_mps
FROM ticks"""


def archive_and_clip_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the fixes by area, then extract every contiguous trip segment inside each grid from the archive."""
    work_dir = new_work_folder(spark, "archive")
    archiving.archive_fixes(spark, table_location(data_dir, "gps_fixes"), work_dir)
    return archiving.clip_trips(
        spark, work_dir, work_dir, table_location(data_dir, "grid_specs")
    )


_PASSAGES = """
SELECT {key}, order_id, row_number() OVER (PARTITION BY {key}, order_id ORDER BY n_outside) - 1 AS passage_no,
       min(fix_no) - 1 AS first_pos, count(*) AS n_fixes,
       min(ts) AS start_ts, arg_min(lat, fix_no) AS start_lat, arg_min(lon, fix_no) AS start_lon,
       max(ts) AS end_ts, arg_max(lat, fix_no) AS end_lat, arg_max(lon, fix_no) AS end_lon
FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY {key}, order_id ORDER BY fix_no) AS n_outside FROM inside)
GROUP BY {key}, order_id, n_outside"""

ARCHIVE_AND_CLIP_TRIPS_SQL = f"""{WITH_TRIPS},
inside AS (
    SELECT grid_id, fixes.*
    FROM fixes JOIN grid_specs ON trunc(lat * cells_per_degree) BETWEEN lat_min AND lat_max
                              AND trunc(lon * cells_per_degree) BETWEEN lon_min AND lon_max)
{_PASSAGES.format(key="grid_id")}"""


def template_corridor_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the fixes by week and area, then extract every contiguous trip segment in each template's corridor."""
    work_dir = new_work_folder(spark, "archive")
    archiving.archive_fixes(
        spark, table_location(data_dir, "gps_fixes"), work_dir, period_days=7
    )
    return archiving.clip_corridors(
        spark, work_dir, work_dir, table_location(data_dir, "template_fixes")
    )


TEMPLATE_CORRIDOR_PASSAGES_SQL = f"""{WITH_TRIPS},
corridors AS (
    SELECT DISTINCT template_id, trunc(lat * 1000)::INT + north AS lat_cell, trunc(lon * 1000)::INT + east AS lon_cell
    FROM template_fixes, range(-1, 2) AS northward(north), range(-1, 2) AS eastward(east)
    WHERE template_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180),
inside AS (SELECT * FROM fixes JOIN corridors USING (lat_cell, lon_cell))
{_PASSAGES.format(key="template_id")}"""
