"""Queries that compare whole trips with template routes and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs import trip_table
from tripgrid.operators import medoids, overlap, peers, refinement, templates
from tripgrid.operators.paths import Paths
from tripgrid.operators.spreading import run_concurrently
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_fixes, read_template_fixes, table_location


def _load_trip_and_template_paths(
    spark: SparkSession, data_dir: str, table: str = "gps_fixes"
) -> list[Paths]:
    sources = (read_fixes(spark, data_dir, table), "order_id"), (
        read_template_fixes(spark, data_dir),
        "template_id",
    )
    return run_concurrently(spark, lambda source: Paths.from_fixes(*source), sources)


def dtw_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dynamic time warping (DTW) distance per axis between every trip and every template route."""
    return templates.compute_template_distances(
        *_load_trip_and_template_paths(spark, data_dir)
    )


def nearest_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest and second-nearest template routes for each trip."""
    return templates.find_nearest_templates(
        *_load_trip_and_template_paths(spark, data_dir)
    )


def dtw_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each trip to its nearest template, per axis, and return the local cost of each matched cell pair."""
    offset = (F.col("trip_cell") - F.col("template_cell")).cast("bigint")
    return templates.align_to_nearest_templates(
        *_load_trip_and_template_paths(spark, data_dir)
    ).select(
        "order_id",
        "axis",
        "template_id",
        "template_pos",
        "trip_pos",
        (offset * offset).alias("local_cost"),
    )


def warp_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warp each trip onto its nearest template, so that all trips on a route have the same length."""
    return templates.warp_onto_templates(
        templates.align_to_nearest_templates(
            *_load_trip_and_template_paths(spark, data_dir)
        )
    )


def template_deviation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the aligned trips deviate along each template route."""
    return templates.deviation_profile(
        templates.align_to_nearest_templates(
            *_load_trip_and_template_paths(spark, data_dir)
        )
    )


def open_trip_template_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open trip to a template prefix to estimate its progress and destination."""
    return templates.match_open_trips(
        *_load_trip_and_template_paths(spark, data_dir, "open_fixes")
    )


def refine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the template routes by iteratively averaging their aligned trips until convergence."""
    return refinement.refine_templates(*_load_trip_and_template_paths(spark, data_dir))


def dtw_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trip's most similar trip on the same day and zone pair. A large distance indicates a detour."""
    return peers.find_most_similar_peers(Paths.from_fixes(read_fixes(spark, data_dir)))


def dtw_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover template routes by clustering the long trips around twelve representative trips."""
    work_dir = new_work_folder(spark, "route-clusters")
    return trip_table.discover_templates(
        spark, table_location(data_dir, "gps_fixes"), work_dir
    )


def approx_representative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate medoid trip for each origin-destination zone pair."""
    return medoids.find_representative_routes(
        Paths.from_fixes(read_fixes(spark, data_dir))
    )


def approx_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each long trip, find another trip from any day that covers mostly the same cells."""
    return overlap.find_overlapping_trips(read_fixes(spark, data_dir))
