"""Predict the remaining travel time of a trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.measures import seconds_between
from tripgrid.functions.splits import assign_split
from tripgrid.models.destinations import predict_holdout
from tripgrid.models.trees import FOREST, ModelSpec
from tripgrid.operators.trips import (
    MIN_PATH_LENGTH,
    filter_long_trips,
    build_trip_prefixes,
)


def predict_remaining_times(fixes: DataFrame, prefix_length: int = 10) -> DataFrame:
    """Return the actual and predicted seconds from the cutoff to the last fix of each holdout trip.

    The cutoff is when the trip enters the last of its first `prefix_length` path cells. The features are position,
    heading, elapsed time and time of day up to that point. The random forest is trained on the log-transformed label,
    so it predicts the typical duration rather than a mean skewed by a few long trips.
    """
    start, midpoint, cutoff = (
        F.element_at("prefix", position)
        for position in (1, (prefix_length + 1) // 2, prefix_length)
    )
    features = [
        *(fix[axis] for fix in (start, cutoff) for axis in ("lat", "lon")),
        *(
            cutoff[axis] - fix[axis]
            for fix in (start, midpoint)
            for axis in ("lat", "lon")
        ),
        *(seconds_between(fix["ts"], cutoff["ts"]) for fix in (start, midpoint)),
        F.hour(cutoff["ts"]) + F.minute(cutoff["ts"]) / 60,
    ]
    remaining_seconds = seconds_between(cutoff["ts"], F.col("last_ts"))
    examples = filter_long_trips(
        build_trip_prefixes(fixes, prefix_length), max(MIN_PATH_LENGTH, prefix_length)
    ).select(
        "order_id",
        assign_split().alias("split"),
        cutoff["ts"].alias("cut_ts"),
        remaining_seconds.alias("label_seconds"),
        F.array(*features).alias("log_seconds_features"),
        F.log1p(remaining_seconds).alias("label_log_seconds"),
    )
    scored = predict_holdout(
        examples,
        [ModelSpec(FOREST, "log_seconds", len(features), depth=9, min_leaf_size=5)],
    )
    return scored.select(
        "order_id",
        "cut_ts",
        "label_seconds",
        F.expm1("pred_log_seconds").alias("pred_seconds"),
    )
