"""Queries that train models to predict trip destinations and arrival times."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs import modelling
from tripgrid.models import arrival, destinations, experiments
from tripgrid.models.trees import BOOSTING, FOREST
from tripgrid.operators.features import DEFAULT_FRONT
from tripgrid.operators.trips import build_prefix_tracks
from tripgrid.plans.definitions import WITH_TRIPS
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_fixes, read_layouts, table_location


def _prepare_locations(
    spark: SparkSession, data_dir: str, purpose: str
) -> tuple[str, str]:
    return table_location(data_dir, "gps_fixes"), new_work_folder(spark, purpose)


def forest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout trip's destination from its first three cells with one random forest per axis."""
    return destinations.predict_holdout_destinations(
        read_fixes(spark, data_dir), FOREST
    )


def boosted_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout trip's destination from its first three cells with gradient-boosted trees per axis."""
    return destinations.predict_holdout_destinations(
        read_fixes(spark, data_dir), BOOSTING
    )


def compare_destination_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and gradient-boosted trees per axis and compare them on the same holdout set."""
    return modelling.compare_models(
        spark, *_prepare_locations(spark, data_dir, "comparison")
    )


def prefix_sweep_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models for prefixes of 1 to 49 cells, returning eight series of metrics by prefix length."""
    return modelling.sweep_prefixes(
        spark, *_prepare_locations(spark, data_dir, "sweep")
    )


def prefix_error_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct prefix count and the lower bound on training error per axis for prefix lengths 1 to 49."""
    return modelling.measure_error_floors(
        spark, *_prepare_locations(spark, data_dir, "floors")
    )


PREFIX_ERROR_FLOORS_SQL = f"""{WITH_TRIPS},
beginnings AS (
    SELECT axis, (pos + 1)::INT AS front, if(axis = 'lat', last_lat, last_lon) AS label,
           list(if(axis = 'lat', lat_cell, lon_cell)) OVER (PARTITION BY axis, order_id ORDER BY pos) AS cells
    FROM long_trips JOIN path USING (order_id), unnest(['lat', 'lon']) AS axes(axis)
    WHERE split = 'train' AND pos < 49),
alike AS (SELECT axis, front, cells, count(*) AS n, n * var_pop(label) AS scatter FROM beginnings GROUP BY 1, 2, 3)
SELECT axis, front, sum(n)::BIGINT AS n_train, count(*) AS n_prefixes, sum(if(n > 1, n, 0))::BIGINT AS n_shared,
       sqrt(sum(scatter) / n_train) AS floor_rmse, sqrt(sum(scatter) / nullif(n_train - n_prefixes, 0)) AS noise_rmse
FROM alike GROUP BY axis, front"""


def feature_spec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models across feature layouts, flagging layouts with target leakage."""
    return experiments.compare_layouts(
        read_fixes(spark, data_dir), read_layouts(spark, data_dir)
    )


def validation_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune model type, prefix length and depth on the validation set, then test only the best on the holdout set."""
    return modelling.select_models(
        spark, *_prepare_locations(spark, data_dir, "selection")
    )


def cross_validated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction per long trip, for a more stable error estimate than a single holdout set."""
    return modelling.cross_validate(
        spark, *_prepare_locations(spark, data_dir, "cross-validation")
    )


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining by predicting each day's destinations from earlier days only."""
    return experiments.daily_backtest(read_fixes(spark, data_dir))


def prefix_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 49 prefix positions by feature importance in the random forest and gradient-boosted models."""
    return experiments.prefix_importances(read_fixes(spark, data_dir))


def joint_axis_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict destinations from both axes of a ten-cell prefix and report each prediction error in metres."""
    return destinations.predict_joint_axis_destinations(read_fixes(spark, data_dir))


def sector_destination_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a trip's destination sector from its first sectors with a classifier."""
    return modelling.classify_sectors(
        spark, *_prepare_locations(spark, data_dir, "sector-classes")
    )


def destination_sector_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most likely destination sectors for each holdout trip, out of all sectors of the study grid."""
    return modelling.shortlist_sectors(
        spark, *_prepare_locations(spark, data_dir, "sector-shortlists")
    )


def open_trip_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sector ranker, then load it and return the top five destinations for each open trip."""
    fixes_path, model_dir = _prepare_locations(spark, data_dir, "ranker")
    modelling.train_shortlists(spark, fixes_path, model_dir)
    open_fixes_path = table_location(data_dir, "open_fixes")
    return modelling.shortlist_trips(
        spark, open_fixes_path, new_work_folder(spark, "shortlists"), model_dir
    )


def sector_destination_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a trip's destination sector ID from its first sectors with a regressor."""
    return modelling.regress_sectors(
        spark, *_prepare_locations(spark, data_dir, "sector-numbers")
    )


def score_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the four destination models, then load them and score the trips still in progress."""
    fixes_path, model_dir = _prepare_locations(spark, data_dir, "models")
    modelling.train_models(spark, fixes_path, model_dir)
    open_fixes_path = table_location(data_dir, "open_fixes")
    return modelling.score_trips(
        spark, open_fixes_path, new_work_folder(spark, "scores"), model_dir
    )


def exported_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four destination models as one pipeline and score the raw tracks of open trips using only Spark."""
    fixes_path, model_dir = _prepare_locations(spark, data_dir, "models")
    modelling.train_models(spark, fixes_path, model_dir)
    pipeline = PipelineModel.load(
        f"{modelling.export_models(spark, model_dir, model_dir)}/pipeline"
    )
    tracks = build_prefix_tracks(
        read_fixes(spark, data_dir, "open_fixes"), DEFAULT_FRONT
    )
    return pipeline.transform(tracks).drop("lat", "lon")


def remaining_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a trip's remaining time in seconds from its first ten cells."""
    return arrival.predict_remaining_times(read_fixes(spark, data_dir))


def destination_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trip destinations into twenty areas, giving far fewer classes than the sectors."""
    return modelling.cluster_destinations(
        spark, *_prepare_locations(spark, data_dir, "areas")
    )
