"""Tests that models train on the correct trips, report accurate metrics, and beat a naive baseline on unseen trips."""

from collections import Counter, defaultdict
from pathlib import Path
from statistics import correlation, fmean, median, pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tests import naive
from tests.support import assert_rows_equal, create_valid_fixes_df, collect_tuples
from tests.town import interpolate_cells, make_trip_fixes, write_tables
from tripgrid.functions.grid import STUDY_GRID
from tripgrid.models import areas, destinations, trees
from tripgrid.models.store import (
    load_predictors,
    get_pipeline_locations,
    save_predictors,
)
from tripgrid.plans import predictions, streams

AXES = {"lat": 0, "lon": 1}


def rms(values):
    return fmean(value * value for value in values) ** 0.5


def mean_label(trips, axis):
    return fmean(trip.label[AXES[axis]] for trip in trips)


def mean_rmse(train, test, axis):
    mean = mean_label(train, axis)
    return rms(trip.label[AXES[axis]] - mean for trip in test)


def ids(trips):
    return frozenset(trip.id for trip in trips)


@pytest.fixture(scope="module")
def parts(town_trips):
    return [
        naive.filter_long_trips(town_trips, split)
        for split in ("train", "validation", "holdout")
    ]


@pytest.fixture
def fitted_on(monkeypatch):
    """Record the trip IDs used in each fit. Ensembles are limited to two trees, since these tests do not check accuracy."""
    original_fit, training_id_sets = trees._fit, []

    def recording_fit(spec, train_df, *args):
        training_id_sets.append(
            frozenset(row.order_id for row in train_df.select("order_id").collect())
        )
        return original_fit(
            trees.ModelSpec(**vars(spec) | {"n_trees": 2}), train_df, *args
        )

    monkeypatch.setattr(trees, "_fit", recording_fit)
    return training_id_sets


def load_sample_trips(data_dir, table_name):
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=["order_id", "ts", "lat", "lon"]
    )
    return naive.trips(zip(*(column.to_numpy().tolist() for column in table.columns)))


@pytest.fixture(scope="module")
def long_sample_trips(sample_data):
    return naive.filter_long_trips(
        load_sample_trips(sample_data / "sf0.1", "gps_fixes")
    )


@pytest.fixture(scope="module")
def large_sample(sample_data, long_sample_trips):
    """Return the directory of the largest sample dataset, with its train and holdout trips."""
    return str(sample_data / "sf0.1"), *(
        naive.filter_long_trips(long_sample_trips, split)
        for split in ("train", "holdout")
    )


def test_out_of_fold_rmse_is_below_label_stddev(spark, large_sample):
    rows = predictions.cross_validated_forest(spark, large_sample[0]).collect()
    for axis in AXES:
        labels = [row[f"label_{axis}"] for row in rows]
        assert rms(
            row[f"pred_{axis}"] - label for row, label in zip(rows, labels)
        ) < 0.85 * pstdev(labels)


def test_backtest_beats_mean_baseline_on_high_volume_days(spark, large_sample):
    rows = (
        predictions.daily_backtest(spark, large_sample[0])
        .where("n_train >= 200 AND n_test >= 200")
        .collect()
    )
    assert max(row.rmse / row.mean_rmse for row in rows) < 0.95


def test_selected_models_beat_mean_baseline(spark, large_sample):
    rows = (
        predictions.validation_model_selection(spark, large_sample[0])
        .where("chosen")
        .collect()
    )
    assert max(row.validation_rmse / row.mean_rmse for row in rows) < 0.85


@pytest.mark.parametrize(
    "query", [predictions.score_open_trips, streams.stream_destination_scores]
)
def test_open_trip_predictions_correlate_with_mean_destination_by_origin(
    spark, large_sample, long_sample_trips, query
):
    first_cells = {
        trip.id: trip.path[0]
        for trip in load_sample_trips(large_sample[0], "open_fixes")
        if trip.path
    }
    scored_df = query(spark, large_sample[0]).dropna()
    rows = scored_df.collect()
    for column, axis in (
        (name, AXES[name[-3:]]) for name in scored_df.columns if name[-3:] in AXES
    ):
        labels_by_origin = defaultdict(list)
        for trip in long_sample_trips:
            labels_by_origin[trip.path[0][axis]].append(trip.label[axis])
        scores_and_labels = [
            (row[column], labels_by_origin[first_cells[row.order_id][axis]])
            for row in rows
        ]
        assert (
            correlation(
                *zip(
                    *(
                        (score, fmean(labels))
                        for score, labels in scores_and_labels
                        if labels
                    )
                )
            )
            > 0.6
        )


def test_destination_clusters_explain_most_variance(spark, large_sample):
    mse_expr = "avg(pow(last_lat - centre_lat, 2) + pow(last_lon - centre_lon, 2))"
    variance_template = "var_pop(last_{})"
    clusters_df = predictions.destination_clusters(spark, large_sample[0])
    unexplained_variance, *variances = clusters_df.selectExpr(
        mse_expr, *map(variance_template.format, AXES)
    ).first()
    assert unexplained_variance <= 0.06 * sum(variances)


@pytest.mark.parametrize(
    "query", [predictions.forest_destinations, predictions.boosted_destinations]
)
def test_destination_models_beat_mean_baseline(spark, large_sample, query):
    data_dir, train, holdout = large_sample
    rows_by_id = {row.order_id: row for row in query(spark, data_dir).collect()}
    assert {key: (row.label_lat, row.label_lon) for key, row in rows_by_id.items()} == {
        t.id: t.label for t in holdout
    }
    for axis in AXES:
        errors = [
            row[f"pred_{axis}"] - row[f"label_{axis}"] for row in rows_by_id.values()
        ]
        assert rms(errors) < 0.85 * mean_rmse(train, holdout, axis)
        prefix_predictions = {
            (
                naive.split_by_axis(trip.path[:3])[axis],
                rows_by_id[trip.id][f"pred_{axis}"],
            )
            for trip in holdout
        }
        assert len(prefix_predictions) == len(dict(prefix_predictions))


def test_joint_axis_model_beats_mean_baseline_in_metres(spark, large_sample):
    data_dir, train, holdout = large_sample

    def distance_metres(a, b):
        return 111_195 * ((a[0] - b[0]) ** 2 + (0.8266 * (a[1] - b[1])) ** 2) ** 0.5

    rows = collect_tuples(predictions.joint_axis_destinations(spark, data_dir))
    centroid = [mean_label(train, a) for a in AXES]
    assert [row[5] for row in rows] == pytest.approx(
        [distance_metres(row[1:3], row[3:5]) for row in rows], rel=0.01
    )
    assert fmean(row[5] for row in rows) < 0.65 * fmean(
        distance_metres(trip.label, centroid) for trip in holdout
    )


def test_remaining_time_model_beats_median_baseline(spark, large_sample):
    data_dir, train, holdout = large_sample

    def remaining_seconds(trip):
        return (trip.fixes[-1][0] - trip.entries[9][0]).total_seconds()

    rows = sorted(collect_tuples(predictions.remaining_time_model(spark, data_dir)))
    baseline = median(map(remaining_seconds, train))
    assert [row[:3] for row in rows] == [
        (trip.id, trip.entries[9][0], remaining_seconds(trip)) for trip in holdout
    ]
    assert min(row[3] for row in rows) >= 0
    assert median(abs(row[3] - row[2]) for row in rows) < median(
        abs(baseline - row[2]) for row in rows
    )


def test_classifier_supports_more_than_100_classes(spark):
    tracks = {
        f"trip-{n}": interpolate_cells([(n // 3, 0), (n // 3, 55 + n % 3)])
        for n in range(200)
    }
    tracks["leaves"] = interpolate_cells([(0, 30), (0, 95)])
    rows = [
        row
        for order_id, cells in tracks.items()
        for row in make_trip_fixes(order_id, cells)
    ]
    sectors = {
        split: {
            t.id: naive.sector(t.path[-1])
            for t in naive.trips(rows)
            if t.split == split and t.id != "leaves"
        }
        for split in ("train", "holdout")
    }
    scored_rows = collect_tuples(
        destinations.classify_sectors(
            create_valid_fixes_df(spark, rows), label_grid=STUDY_GRID, depth=2
        )
    )
    assert len(set(sectors["train"].values())) > 100
    assert {order_id: label for order_id, label, _ in scored_rows} == sectors["holdout"]
    assert {prediction for _, _, prediction in scored_rows} <= set(
        sectors["train"].values()
    )


def test_backtest_trains_only_on_earlier_days(spark, town, town_trips, fitted_on):
    trips_by_day = {}
    for trip in naive.filter_long_trips(town_trips):
        trips_by_day.setdefault(trip.fixes[-1][0].date(), []).append(trip)
    train_by_day = {
        day: [
            trip
            for other in trips_by_day
            if other < day
            for trip in trips_by_day[other]
        ]
        for day in trips_by_day
    }
    train_by_day = {
        day: trips for day, trips in train_by_day.items() if len(trips) >= 20
    }
    assert_rows_equal(
        predictions.daily_backtest(spark, town).drop("rmse"),
        [
            (
                d,
                a,
                len(train),
                len(trips_by_day[d]),
                mean_rmse(train, trips_by_day[d], a),
            )
            for d, train in train_by_day.items()
            for a in AXES
        ],
    )
    assert (
        Counter(fitted_on) == {ids(train): 2 for train in train_by_day.values()} != {}
    )


def test_saved_model_loads_as_pipeline_model_and_predicts_degrees(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "array(id % 3 / 1000, 0d, 9d) AS lon_features",
        "id % 3 / 100 - 108 AS label_lon",
    )
    predictors = trees.fit_all(
        [trees.ModelSpec(model, "lon", front=2, n_trees=1) for model in trees.MODELS],
        df,
    )
    predictors.append(
        trees.Predictor(trees.ModelSpec(trees.FOREST, "lat"), 0, None, None)
    )
    save_predictors(spark, predictors, str(tmp_path))
    scored_df = df
    locations = get_pipeline_locations(spark, str(tmp_path))
    for predictor in predictors:
        scored_df = PipelineModel.load(locations[predictor.recipe]).transform(scored_df)
    assert scored_df.columns == [*df.columns, "rf_lon", "gbt_lon", "rf_lat"]
    assert_rows_equal(
        scored_df,
        [
            (features, label, label, label, None)
            for features, label in collect_tuples(df)
        ],
    )
    assert_rows_equal(
        trees.predict_all(load_predictors(spark, str(tmp_path)), df),
        collect_tuples(scored_df),
    )


@pytest.mark.parametrize("n_train", [0, 1])
def test_forests_handle_zero_or_one_training_trip(spark, parts, tmp_path, n_train):
    train = parts[0][:n_train]
    holdout_trip = parts[2][0]
    data_dir = write_tables(
        tmp_path,
        gps_fixes=[
            (trip.id, *fix) for trip in [*train, holdout_trip] for fix in trip.fixes
        ],
    )
    prediction = train[0].label if train else (None, None)
    assert_rows_equal(
        predictions.forest_destinations(spark, data_dir),
        [(holdout_trip.id, *holdout_trip.label, *prediction)],
    )


@pytest.mark.parametrize("n_train", [1, 2, 31, 32])
def test_forests_on_small_datasets_bootstrap_and_predict_within_label_range(
    spark, n_train
):
    train_df = spark.range(n_train).selectExpr(
        "array(double(id)) AS lat_features", "34 + id / 100 AS label_lat"
    )
    (forest,) = trees.fit_all([trees.ModelSpec(trees.FOREST, "lat", front=1)], train_df)
    assert forest.model.getBootstrap() and forest.model.getNumTrees == 20
    assert all(
        34 - 1e-9 <= row.guess <= 34 + n_train / 100
        for row in forest.predict(train_df, "guess").collect()
    )


def assert_kmeans_converged(rows, k):
    centroids = {row.cluster_id: (row.centre_lat, row.centre_lon) for row in rows}
    assert sorted(centroids) == list(range(k))
    for row in rows:
        squared_distances = {
            cluster_id: (row.last_lat - lat) ** 2 + (row.last_lon - lon) ** 2
            for cluster_id, (lat, lon) in centroids.items()
        }
        assert squared_distances[row.cluster_id] == pytest.approx(
            min(squared_distances.values()), abs=1e-15
        )
    for cluster_id, centroid in centroids.items():
        mean = [
            fmean(row[f"last_{axis}"] for row in rows if row.cluster_id == cluster_id)
            for axis in AXES
        ]
        assert centroid == pytest.approx(mean, abs=0.0002)


def test_kmeans_handles_few_points_and_empty_clusters(spark):
    endpoints_df = spark.createDataFrame(
        [(0.0, 0.0)] * 5 + [(0.0, 1.0), (5.0, 5.0), (5.0, 7.0)],
        ["last_lat", "last_lon"],
    )
    assert areas.fit_centroids(endpoints_df, k=4) == [
        (0.0, 0.0),
        (0.0, 1.0),
        (5.0, 5.0),
        (5.0, 7.0),
    ]
    reseeded_centroids = areas._reseed_empty_clusters(
        endpoints_df.groupBy("last_lat", "last_lon").count(),
        [(2.0, 2.0), (90.0, 90.0)],
        k=3,
    )
    assert_kmeans_converged(
        areas.with_nearest_centroid(endpoints_df, reseeded_centroids).collect(), 3
    )
