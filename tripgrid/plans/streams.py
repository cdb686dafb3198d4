"""Queries that replay a stored table through a streaming job and return the job's final table.

The table is replayed in several batches. The job stops after each one and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.plans.definitions import WITH_CSV_TRIPS, WITH_DISTINCT_TRIPS, WITH_TRIPS
from tripgrid.plans.trips import COMPRESS_TRIPS_SQL
from tripgrid.sources.csv_files import read_deliveries, restore_deliveries
from tripgrid.sources.feeds import split_into_arrival_batches, read_feed
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import SCHEMAS, read_fixes, read_table
from tripgrid.streaming.ingest import FixIngest
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.scoring import DestinationScores
from tripgrid.streaming.sessions import TripSessions
from tripgrid.streaming.trips import (
    GridCrossings,
    LengthDistribution,
    TripPaths,
    TripTable,
)
from tripgrid.streaming.zone_load import ZoneLoad


def _replay_feed(
    job: StreamJob,
    data_dir: str,
    table: str = "gps_fixes",
    arrival: str = "received_at",
) -> DataFrame:
    landing_dir = new_work_folder(job.spark, "landing")
    for batch in split_into_arrival_batches(
        read_table(job.spark, data_dir, table), F.col(arrival)
    ):
        batch.write.mode("append").parquet(landing_dir)
        job.catch_up(read_feed(job.spark, landing_dir, SCHEMAS[table]))
    return job.result()


def stream_fix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into a deduplicated table of valid fixes."""
    return _replay_feed(
        FixIngest(spark, new_work_folder(spark, "fix-ingest")), data_dir
    )


STREAM_FIX_INGEST_SQL = (
    f"{WITH_DISTINCT_TRIPS} SELECT order_id, ts, lat, lon FROM fixes"
)


def stream_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each trip's path length and latest position from the stream, correcting for late-arriving fixes."""
    return _replay_feed(
        TripTable(spark, new_work_folder(spark, "trip-table")), data_dir
    )


STREAM_TRIP_TABLE_SQL = f"""{WITH_DISTINCT_TRIPS}
SELECT order_id, n_fixes, path_length, first_ts, last_ts, last_lat, last_lon FROM trips"""


def stream_compress_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each trip's compressed path from the stream, updating and renumbering it for late-arriving fixes."""
    return _replay_feed(TripPaths(spark, new_work_folder(spark, "paths")), data_dir)


STREAM_COMPRESS_TRIPS_SQL = COMPRESS_TRIPS_SQL


def stream_csv_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trip count per path length as CSV files arrive."""
    job = LengthDistribution(spark, new_work_folder(spark, "lengths"))
    landing_dir = new_work_folder(spark, "landing")
    for batch in split_into_arrival_batches(
        read_table(spark, data_dir, "fix_csv_lines"), F.col("file_id")
    ):
        restore_deliveries(batch, landing_dir)
        job.catch_up(read_deliveries(spark.readStream, landing_dir))
    return job.result()


STREAM_CSV_LENGTH_DISTRIBUTION_SQL = f"{WITH_CSV_TRIPS} SELECT * FROM distribution"


def stream_grid_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a trip in the stream leaves or enters the study grid."""
    return _replay_feed(
        GridCrossings(spark, new_work_folder(spark, "crossings")), data_dir
    )


STREAM_GRID_CROSSINGS_SQL = f"""{WITH_TRIPS}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY fix_no) - 1 AS crossing_no,
       if(in_grid, 'enter', 'leave') AS direction, ts, lat, lon
FROM steps WHERE in_grid <> prev_in_grid"""


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's stream of fixes by inactivity gap to identify pauses and signal loss."""
    return _replay_feed(
        TripSessions(spark, new_work_folder(spark, "sessions")), data_dir
    )


STREAM_TRIP_SESSIONS_SQL = f"""{WITH_TRIPS},
numbered AS (
    SELECT *, count(*) FILTER (ts > prev_ts + INTERVAL 300 SECOND) OVER (PARTITION BY order_id ORDER BY fix_no) AS nth
    FROM steps)
SELECT order_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes, count(DISTINCT cell) AS n_cells
FROM numbered GROUP BY order_id, nth"""


def stream_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per zone over ten-minute sliding windows."""
    return _replay_feed(ZoneLoad(spark, new_work_folder(spark, "zone-load")), data_dir)


STREAM_ZONE_LOAD_SQL = f"""{WITH_TRIPS}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(age) AS window_start, lat_zone, lon_zone,
       count(DISTINCT (order_id, ts, lat, lon)) AS n_fixes, count(DISTINCT order_id) AS n_trips
FROM (SELECT *, unnest([0, 5]) AS age FROM fixes WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600e6)
GROUP BY ALL"""


def stream_destination_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destinations of open trips as soon as they have entered three cells."""
    job = DestinationScores(spark, new_work_folder(spark, "live-scores"))
    job.train_once(read_fixes(spark, data_dir))
    return _replay_feed(job, data_dir, "open_fixes", arrival="ts")
