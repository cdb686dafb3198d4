"""Predict destinations by nearest-neighbour search over trip prefixes. Each distinct prefix is queried once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.bounds import summarize_path
from tripgrid.functions.grid import AXES, cell_index
from tripgrid.functions.splits import HOLDOUT, TRAIN, is_in_split, assign_split
from tripgrid.operators.features import labels
from tripgrid.operators.neighbours import DistanceFunction, find_nearest_paths
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import skew_join
from tripgrid.operators.warping import with_inline_distances
from tripgrid.sources.storage import materialize


def predict_by_nearest_prefixes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Predict each holdout trip's destination as the mean over the `k` training trips with the nearest prefixes.

    `trips` must hold equal-length prefixes from `build_trip_prefixes`. Uses squared Euclidean distance in cells.
    """

    def with_squared_distances(pairs: DataFrame) -> DataFrame:
        path_vector, other_vector = (
            F.concat(f"{side}.lat", f"{side}.lon").cast("array<bigint>")
            for side in ("path", "other")
        )
        squared_diffs = F.zip_with(
            path_vector, other_vector, lambda a, b: (a - b) * (a - b)
        )
        return pairs.withColumn(
            "distance",
            F.aggregate(squared_diffs, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        )

    holdout, neighbours = _find_train_neighbours(trips, with_squared_distances, k=k)
    predictions = neighbours.groupBy("cells").agg(
        F.count("*").cast("int").alias("n_neighbours"),
        F.max("distance").alias("max_distance"),
        *(F.avg(f"pred_{axis}").alias(f"pred_{axis}") for axis in AXES),
    )
    return (
        skew_join(holdout, predictions, "cells", "left")
        .select("order_id", *predictions.columns[1:], "label_lat", "label_lon")
        .fillna(0, ["n_neighbours"])
    )


def predict_by_dtw_prefix(trips: DataFrame, max_start_gap: int = 3) -> DataFrame:
    """Predict each holdout trip's destination as that of the training trip with the nearest prefix by DTW distance.

    `trips` must hold non-empty prefixes from `build_trip_prefixes`. Only trips that start within `max_start_gap`
    cells of each other are compared.
    """
    holdout, neighbours = _find_train_neighbours(
        trips, with_inline_distances, k=1, max_start_gap=max_start_gap
    )
    return skew_join(holdout, neighbours, "cells", "left").select(
        "order_id",
        "neighbour_order_id",
        "distance",
        "pred_lat",
        "pred_lon",
        "label_lat",
        "label_lon",
    )


def _find_train_neighbours(
    trips: DataFrame, distance_fn: DistanceFunction, k: int, **limits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the holdout trips and, per distinct holdout prefix (`cells`), the nearest training trips with labels."""
    cells = F.struct(
        *(
            F.transform(f"prefix.{axis}", lambda degrees: cell_index(degrees)).alias(
                axis
            )
            for axis in AXES
        )
    )
    path = F.struct(
        F.col("order_id").alias("id"),
        F.size("cells.lat").alias("length"),
        "cells.lat",
        "cells.lon",
    )
    examples = materialize(
        trips.select(
            "order_id", assign_split().alias("split"), cells.alias("cells"), *labels()
        )
    )
    representatives = top_k_per_group(
        examples, ["split", "cells"], ["order_id"], k
    ).withColumn("path", path)
    representatives = materialize(
        representatives.withColumn("outline", summarize_path("path"))
    )
    queries = representatives.where(is_in_split(HOLDOUT) & (F.col("place") == 1))
    items = representatives.where(is_in_split(TRAIN))
    destinations = items.select("order_id", "label_lat", "label_lon").toDF(
        "item_id", "pred_lat", "pred_lon"
    )
    matches = skew_join(
        find_nearest_paths(queries, items, distance_fn, k, **limits),
        destinations,
        "item_id",
    )
    neighbours = matches.join(
        queries.select("order_id", "cells").toDF("query_id", "cells"), "query_id"
    )
    return examples.where(is_in_split(HOLDOUT)), neighbours.withColumnRenamed(
        "item_id", "neighbour_order_id"
    )
