"""Queries for model features, trip prefix statistics and baseline predictions that need no trained model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.jobs import modelling
from tripgrid.models.experiments import LONGEST_FRONT
from tripgrid.operators import prefixes, similarity
from tripgrid.operators.features import DEFAULT_FRONT, build_layout_features
from tripgrid.operators.trips import (
    MIN_PATH_LENGTH,
    filter_long_trips,
    path_cells,
    build_trip_prefixes,
)
from tripgrid.plans.definitions import WITH_TRIPS, great_circle_distance_sql
from tripgrid.sources.storage import new_work_folder
from tripgrid.sources.tables import read_fixes, read_layouts, table_location


def _load_trip_prefixes(
    spark: SparkSession, data_dir: str, front: int, min_length: int = MIN_PATH_LENGTH
) -> DataFrame:
    return filter_long_trips(
        build_trip_prefixes(read_fixes(spark, data_dir), front), min_length
    )


def fixed_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each path's front, middle and back windows for every feature layout."""
    return build_layout_features(
        path_cells(read_fixes(spark, data_dir)), read_layouts(spark, data_dir)
    ).drop("path_length")


FIXED_LENGTH_FEATURES_SQL = f"""{WITH_TRIPS},
layouts AS (
    SELECT order_id, spec_id, front, back, (path_length - 1) // 2 AS c, greatest(middle // 2 - 1, 0) AS q,
           range(front) || if(middle > 0, range(c - q, c + 1) || range(c + 2 - q, c + 2), [])
           || range(path_length - back, path_length) AS places
    FROM trips JOIN feature_specs ON least(front, middle, back) >= 0 AND front::BIGINT + middle + back <= path_length),
picks AS (SELECT *, unnest(places) AS pos, unnest(range(len(places))) AS i FROM layouts)
SELECT order_id, spec_id, i::INT AS pos,
       CASE WHEN i < front THEN 'front' WHEN i < len(places) - back THEN 'middle' ELSE 'back' END AS window_name,
       lat_cell / 1000 AS feature_lat, lon_cell / 1000 AS feature_lon
FROM picks JOIN path USING (order_id, pos)"""


def split_model_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one labelled example per long trip, split 70/20/10, and read the feature vectors back as columns."""
    work_dir = new_work_folder(spark, "examples")
    examples = modelling.prepare_examples(
        spark, table_location(data_dir, "gps_fixes"), work_dir
    )
    arrays = {axis: vector_to_array(F.col(f"{axis}_features")) for axis in AXES}
    feature_cols = [
        arrays[axis][i].alias(f"{axis}_{i}")
        for axis in AXES
        for i in range(DEFAULT_FRONT)
    ]
    return examples.select(
        "order_id", "split", "path_length", *feature_cols, "label_lat", "label_lon"
    )


WITH_FIRST_CELLS = f"""{WITH_TRIPS},
examples AS (
    SELECT * FROM long_trips JOIN (
        SELECT order_id, list(lat_cell::BIGINT ORDER BY pos) || list(lon_cell::BIGINT ORDER BY pos) AS v
        FROM path WHERE pos < 3 GROUP BY order_id) USING (order_id))"""

SPLIT_MODEL_EXAMPLES_SQL = f"""{WITH_FIRST_CELLS}
SELECT order_id, split, path_length, v[1] / 1000 AS lat_0, v[2] / 1000 AS lat_1, v[3] / 1000 AS lat_2,
       v[4] / 1000 AS lon_0, v[5] / 1000 AS lon_1, v[6] / 1000 AS lon_2, last_lat AS label_lat, last_lon AS label_lon
FROM examples"""


def last_cell_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline RMSE and R2 per prefix length, using the last observed cell as the predicted destination."""
    return prefixes.evaluate_last_cell_baseline(
        _load_trip_prefixes(spark, data_dir, LONGEST_FRONT)
    )


LAST_CELL_BASELINE_SQL = f"""{WITH_TRIPS},
scored AS (
    SELECT split, (pos + 1)::INT AS front, unnest(['lat', 'lon']) AS axis, unnest([last_lat, last_lon]) AS label,
           unnest([lat_cell / 1000 - last_lat, lon_cell / 1000 - last_lon]) AS miss
    FROM path JOIN long_trips USING (order_id) WHERE pos < 49)
SELECT split, front, axis, count(*) AS n_trips, sqrt(avg(miss * miss)) AS rmse,
       if(min(label) < max(label), 1 - avg(miss * miss) / var_pop(label), NULL) AS r2
FROM scored GROUP BY ALL"""


def remaining_distance_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the remaining distance to the destination, in metres, for each prefix length."""
    return prefixes.remaining_distances(
        _load_trip_prefixes(spark, data_dir, LONGEST_FRONT)
    )


REMAINING_DISTANCE_BY_PREFIX_SQL = f"""{WITH_TRIPS}
SELECT (pos + 1)::INT AS front, count(*) AS n_trips, list(m ORDER BY m)[(count(*) + 1) // 2] AS median_m,
       list(m ORDER BY m)[(9 * count(*) + 9) // 10] AS p90_m, count(*) FILTER (m <= 1000) AS n_within_1km
FROM (SELECT pos, {great_circle_distance_sql("", "last_")} AS m FROM path JOIN long_trips USING (order_id) WHERE pos < 49) GROUP BY pos"""


def prefix_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional entropy of the destination zone given the prefix, for each prefix length."""
    return prefixes.prefix_ambiguity(
        _load_trip_prefixes(spark, data_dir, LONGEST_FRONT)
    )


WITH_BEGINNINGS = f"""{WITH_TRIPS},
beginnings AS (
    SELECT *, cells[:front] AS beginning FROM long_trips JOIN (
        SELECT order_id, list(cell ORDER BY pos) AS cells, unnest(range(50))::INT AS front
        FROM path WHERE pos < 49 GROUP BY order_id) USING (order_id))"""

PREFIX_AMBIGUITY_SQL = f"""{WITH_BEGINNINGS},
sized AS (
    SELECT front, beginning, count(*) OVER (PARTITION BY beginning) AS n,
           count(*) OVER (PARTITION BY beginning, last_zone) AS n_alike
    FROM beginnings WHERE front > 0)
SELECT front, count(DISTINCT beginning) AS n_prefixes, count(*) FILTER (n = 1) AS n_lone,
       count(DISTINCT beginning) FILTER (n_alike < n) AS n_ambiguous, avg(log2(n / n_alike)) AS entropy_bits
FROM sized GROUP BY front"""


def approx_heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent three-cell prefixes in the model input, with their trip counts."""
    frequent = prefixes.find_frequent_prefixes(
        _load_trip_prefixes(spark, data_dir, DEFAULT_FRONT, min_length=DEFAULT_FRONT)
    )
    return frequent.withColumnRenamed("n_trips", "approx_trips")


def next_cell_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how accurately the previous one, two or three cells predict a trip's next cell."""
    return prefixes.next_cell_accuracy(read_fixes(spark, data_dir))


NEXT_CELL_ACCURACY_SQL = f"""{WITH_TRIPS},
cases AS (
    SELECT *, earlier[-k:] AS context FROM (
        SELECT split, cell, lat_cell, lon_cell, pos, unnest([1, 2, 3]) AS k,
               list(cell) OVER (PARTITION BY order_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier
        FROM path JOIN trips USING (order_id))
    WHERE pos >= k),
guesses AS (
    SELECT k, context, first(cell ORDER BY n DESC, lat_cell, lon_cell) AS guess
    FROM (SELECT k, context, cell, lat_cell, lon_cell, count(*) AS n FROM cases WHERE split = 'train' GROUP BY ALL)
    GROUP BY k, context),
tests AS (SELECT * FROM cases LEFT JOIN guesses USING (k, context) WHERE split = 'holdout')
SELECT size AS context_cells, (SELECT count(*) FROM guesses WHERE k = size) AS n_contexts, count(cell) AS n_cases,
       count(guess) AS n_covered, count(*) FILTER (guess = cell) AS n_correct
FROM (SELECT unnest([1, 2, 3]) AS size) LEFT JOIN tests ON k = size GROUP BY size"""


def prefix_lookup_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a destination by averaging over the training trips with the longest matching prefix, up to ten cells."""
    return prefixes.predict_by_longest_prefix(_load_trip_prefixes(spark, data_dir, 10))


PREFIX_LOOKUP_DESTINATIONS_SQL = f"""{WITH_BEGINNINGS},
known AS (
    SELECT beginning, count(*) AS n, avg(last_lat) AS pred_lat, avg(last_lon) AS pred_lon
    FROM beginnings WHERE split = 'train' AND front <= 10 GROUP BY beginning)
SELECT order_id, front AS matched_cells, coalesce(n, 0) AS n_matches, pred_lat, pred_lon,
       last_lat AS label_lat, last_lon AS label_lon
FROM beginnings LEFT JOIN known USING (beginning) WHERE split = 'holdout' AND (n > 0 OR front = 0)
QUALIFY front = max(front) OVER (PARTITION BY order_id)"""


def nearest_prefix_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a destination from the five nearest neighbours in the training set, comparing three-cell prefixes."""
    return similarity.predict_by_nearest_prefixes(
        _load_trip_prefixes(spark, data_dir, DEFAULT_FRONT)
    )


NEAREST_PREFIX_DESTINATIONS_SQL = f"""{WITH_FIRST_CELLS},
neighbours AS (
    SELECT h.order_id, h.last_lat AS label_lat, h.last_lon AS label_lon, t.last_lat, t.last_lon,
           list_sum([(h.v[i] - t.v[i]) * (h.v[i] - t.v[i]) FOR i IN range(1, 7)])::BIGINT AS distance
    FROM examples h LEFT JOIN examples t ON t.split = 'train' WHERE h.split = 'holdout'
    QUALIFY row_number() OVER (PARTITION BY h.order_id ORDER BY distance, t.order_id) <= 5)
SELECT order_id, count(last_lat)::INT AS n_neighbours, max(distance) AS max_distance, avg(last_lat) AS pred_lat,
       avg(last_lon) AS pred_lon, label_lat, label_lon
FROM neighbours GROUP BY ALL"""


def dtw_prefix_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a destination from the training trip with the nearest ten-cell prefix by dynamic time warping (DTW)."""
    return similarity.predict_by_dtw_prefix(_load_trip_prefixes(spark, data_dir, 10))
