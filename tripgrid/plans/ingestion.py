"""Queries that ingest, validate and merge raw input."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs import ingest, profiling, retraining, trip_table
from tripgrid.plans.definitions import (
    COUNT_HISTOGRAM_SQL,
    CSV_FIXES_CTE,
    FIXES_CTE,
    TRIPS_AS_TEXT_SQL,
    WITH_CSV_TRIPS,
    great_circle_distance_sql,
)
from tripgrid.sources.csv_files import restore_deliveries
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_table, table_location


def _stage_delivery_files(spark: SparkSession, data_dir: str) -> str:
    staging_dir = new_work_folder(spark, "deliveries")
    restore_deliveries(read_table(spark, data_dir, "fix_csv_lines"), staging_dir)
    return staging_dir


def _build_merged_store(spark: SparkSession, data_dir: str) -> str:
    store_dir = new_work_folder(spark, "trip-store")
    ingest.merge_fixes(spark, table_location(data_dir, "gps_fixes"), store_dir)
    ingest.merge_deliveries(spark, _stage_delivery_files(spark, data_dir), store_dir)
    return store_dir


_FEED = "SELECT DISTINCT order_id, ts, lat, lon FROM gps_fixes"
_FEED_TRIPS = FIXES_CTE.format(source=f"({_FEED})")
_MERGED_TRIPS = FIXES_CTE.format(
    source=f"({_FEED} UNION SELECT order_id, ts, lat, lon FROM csv_fixes)"
)


def csv_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build compressed trips from CSV files and return a 30-bin histogram of the trip counts per path length."""
    return profiling.profile_deliveries(
        spark, _stage_delivery_files(spark, data_dir), new_work_folder(spark, "profile")
    )


CSV_LENGTH_HISTOGRAM_SQL = WITH_CSV_TRIPS + COUNT_HISTOGRAM_SQL


def csv_fix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files as typed fixes and quarantine invalid lines."""
    return ingest.load_deliveries(
        spark, _stage_delivery_files(spark, data_dir), new_work_folder(spark, "ingest")
    )


CSV_FIX_INGEST_SQL = f"WITH {CSV_FIXES_CTE} SELECT * FROM csv_fixes"


def merge_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a trip store, upsert the CSV deliveries, and return each trip's merge outcome."""
    store_dir = new_work_folder(spark, "trip-store")
    ingest.merge_fixes(spark, table_location(data_dir, "gps_fixes"), store_dir)
    return ingest.merge_deliveries(
        spark, _stage_delivery_files(spark, data_dir), store_dir
    )


MERGE_CSV_DELIVERY_SQL = f"""
WITH {CSV_FIXES_CTE},
merged AS (
    SELECT order_id, ts, lat, lon, bool_and(delivered) AS is_added
    FROM (SELECT order_id, ts, lat, lon, false AS delivered FROM gps_fixes
          UNION ALL SELECT order_id, ts, lat, lon, true FROM csv_fixes)
    GROUP BY ALL),
{FIXES_CTE.format(source="merged")}
SELECT order_id, n_fixes, n_added, path_length, last_lat AS label_lat, last_lon AS label_lon,
       CASE n_added WHEN n_fixes THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS outcome
FROM trips
JOIN (SELECT order_id, count(*) FILTER (is_added) AS n_added FROM fixes GROUP BY order_id) USING (order_id)"""


def merged_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV deliveries into the feed's store and build the labelled trip table using only the stored paths."""
    output_dir = new_work_folder(spark, "trip-table")
    trip_table.build_trips(spark, _build_merged_store(spark, data_dir), output_dir)
    return trip_table.read_trips_as_text(spark, output_dir)


MERGED_TRIP_TABLE_SQL = f"WITH {CSV_FIXES_CTE}, {_MERGED_TRIPS} {TRIPS_AS_TEXT_SQL}"


def delivery_trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to the path, label and training example of each trip that gains fixes from the CSV deliveries."""
    return retraining.review_merges(
        spark,
        _build_merged_store(spark, data_dir),
        new_work_folder(spark, "review"),
        since=1,
    )


_WHOLE_PATHS = """
SELECT order_id, n_fixes, path_length, last_lat AS lat, last_lon AS lon, cells
FROM trips LEFT JOIN (SELECT order_id, list(cell ORDER BY pos) AS cells FROM path GROUP BY order_id) USING (order_id)"""

DELIVERY_TRIP_REVISIONS_SQL = f"""
WITH {CSV_FIXES_CTE}, earlier AS (WITH {_FEED_TRIPS} {_WHOLE_PATHS}), later AS (WITH {_MERGED_TRIPS} {_WHOLE_PATHS})
SELECT order_id, b.n_fixes - coalesce(a.n_fixes, 0) AS n_added, a.path_length AS length_before, b.path_length,
       {great_circle_distance_sql("a.", "b.")} AS label_shift_m,
       list_min([p FOR p IN range(b.path_length) IF a.cells[p + 1] IS DISTINCT FROM b.cells[p + 1]])
           AS first_changed_pos,
       CASE WHEN b.path_length < 50 THEN 'too_short' WHEN coalesce(a.path_length, 0) < 50 THEN 'new'
            WHEN a.cells[:3] <> b.cells[:3] THEN if((a.lat, a.lon) = (b.lat, b.lon), 'features', 'features_and_label')
            ELSE if((a.lat, a.lon) = (b.lat, b.lon), 'unchanged', 'label') END AS example
FROM later b LEFT JOIN earlier a USING (order_id) WHERE n_added > 0"""


def retrain_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the feed, merge the CSV deliveries, retrain, and report the serving model per model type and axis."""
    store_dir = new_work_folder(spark, "trip-store")
    models_dir = new_work_folder(spark, "models")
    retraining.start_serving(
        spark, table_location(data_dir, "gps_fixes"), store_dir, models_dir
    )
    return retraining.retrain(
        spark, _stage_delivery_files(spark, data_dir), store_dir, models_dir
    )


def validate_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fixes into valid and rejected rows, and count both by received date."""
    return ingest.validate_feed(
        spark,
        table_location(data_dir, "gps_fixes"),
        new_work_folder(spark, "validation"),
    )


VALIDATE_FIXES_SQL = """
SELECT received_at::DATE AS received_date,
       CASE WHEN order_id IS NULL THEN 'no_id' WHEN ts IS NULL THEN 'no_time'
            WHEN coalesce(isnan(lat), true) OR coalesce(isnan(lon), true) THEN 'no_position'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' ELSE 'valid' END AS verdict,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM gps_fixes GROUP BY ALL"""
