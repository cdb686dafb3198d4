"""Predict a trip's destination from its path prefix. Input fixes must already be validated."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, STUDY_ZONES, Grid
from tripgrid.functions.measures import haversine_distance
from tripgrid.functions.splits import HOLDOUT, TRAIN, assign_fold, is_in_split
from tripgrid.models.trees import (
    FOREST,
    MODEL_SEED,
    N_TREES,
    ModelSpec,
    fit_all,
    build_specs_per_axis,
    predict_all,
    materialize_examples,
)
from tripgrid.operators.features import (
    DEFAULT_FRONT,
    build_destination_examples,
    build_sector_examples,
)
from tripgrid.operators.spreading import run_concurrently, union_all

_LABELS_AND_PREDICTIONS = ("label_lat", "label_lon", "pred_lat", "pred_lon")


def predict_holdout(examples: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Fit on the training split and return the holdout split with a `pred_<axis>` column per model spec."""
    materialized = materialize_examples(examples)
    predictors = fit_all(specs, materialized.where(is_in_split(TRAIN)))
    return predict_all(
        predictors, materialized.where(is_in_split(HOLDOUT)), "pred_{axis}"
    )


def predict_holdout_destinations(
    fixes: DataFrame, model: str, prefix_length: int = DEFAULT_FRONT
) -> DataFrame:
    """Return the actual and predicted destination of each holdout trip.

    Each axis is predicted independently, from its own coordinates in the first `prefix_length` cells.
    """
    scored = predict_holdout(
        build_destination_examples(fixes, prefix_length),
        build_specs_per_axis([model], front=prefix_length),
    )
    return scored.select("order_id", *_LABELS_AND_PREDICTIONS)


def predict_joint_axis_destinations(
    fixes: DataFrame, prefix_length: int = 10
) -> DataFrame:
    """Predict holdout destinations from both axes of the first `prefix_length` cells, with the error in metres."""
    # Trees split on one feature at a time and cannot compute differences, so add the displacements as features.
    features = []
    for axis in AXES:
        start, midpoint, end = (
            F.element_at(f"{axis}_features", position)
            for position in (1, (prefix_length + 1) // 2, prefix_length)
        )
        features += [
            start,
            midpoint,
            end,
            F.round(end - start, 6),
            F.round(end - midpoint, 6),
        ]
    examples = build_destination_examples(fixes, prefix_length).withColumns(
        {f"{axis}_features": F.array(*features) for axis in AXES}
    )
    scored = predict_holdout(
        examples,
        build_specs_per_axis([FOREST], front=len(features), depth=10, min_leaf_size=2),
    )
    return scored.select(
        "order_id",
        *_LABELS_AND_PREDICTIONS,
        haversine_distance("label_", "pred_").alias("error_m"),
    )


def predict_out_of_fold_destinations(
    fixes: DataFrame, n_folds: int = 5, prefix_length: int = DEFAULT_FRONT
) -> DataFrame:
    """Predict the destination of every long trip with random forests fitted on the other folds."""
    examples = materialize_examples(
        build_destination_examples(fixes, prefix_length).withColumn(
            "fold", assign_fold(n_folds)
        )
    )

    def score_fold(fold: int) -> DataFrame:
        forests = fit_all(
            build_specs_per_axis([FOREST], front=prefix_length),
            examples.where(F.col("fold") != fold),
        )
        return predict_all(
            forests, examples.where(F.col("fold") == fold), "pred_{axis}"
        )

    scored = union_all(run_concurrently(fixes.sparkSession, score_fold, range(n_folds)))
    return scored.select("order_id", "fold", *_LABELS_AND_PREDICTIONS)


def regress_sectors(fixes: DataFrame, prefix_length: int = DEFAULT_FRONT) -> DataFrame:
    """Predict each holdout trip's destination sector by regression on the first sectors it enters."""
    scored = predict_holdout(
        build_sector_examples(fixes, front=prefix_length),
        [ModelSpec(FOREST, "sector", prefix_length)],
    )
    return scored.select(
        "order_id", "label_sector", F.col("pred_sector").alias("predicted_sector")
    )


def classify_sectors(
    fixes: DataFrame,
    label_grid: Grid = STUDY_ZONES,
    prefix_length: int = DEFAULT_FRONT,
    depth: int = 7,
) -> DataFrame:
    """Classify each holdout trip's destination sector in `label_grid` from the first sectors it enters.

    The classes are the destination sectors seen in the training split, with no limit on their number.
    """
    examples = materialize_examples(
        build_sector_examples(fixes, label_grid, front=prefix_length)
    )
    examples = examples.withColumn(
        "features", array_to_vector(F.col("sector_features"))
    )
    train = examples.where(is_in_split(TRAIN))
    holdout = examples.where(is_in_split(HOLDOUT))
    if train.isEmpty():
        return holdout.select(
            "order_id",
            "label_sector",
            F.lit(None).cast("bigint").alias("predicted_sector"),
        )

    # Sector ids are row-major, so separating east from west needs more bins than the default.
    forest = RandomForestClassifier(
        numTrees=N_TREES, maxDepth=depth, maxBins=64, seed=MODEL_SEED
    )
    pipeline = Pipeline(
        stages=[StringIndexer(inputCol="class_name", outputCol="label"), forest]
    )
    label_indexer, forest_model = pipeline.fit(
        train.withColumn("class_name", F.col("label_sector").cast("string"))
    ).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sector", labels=label_indexer.labels
    )
    scored = label_decoder.transform(forest_model.transform(holdout))
    return scored.select(
        "order_id", "label_sector", F.col("predicted_sector").cast("bigint")
    )
