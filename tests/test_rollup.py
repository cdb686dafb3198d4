"""Tests that a single rollup produces the weighted examples for every prefix length."""

import random
from collections import defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples
from tripgrid.models import trees
from tripgrid.models.rollup import (
    compute_error_lower_bounds,
    roll_up_prefixes,
    get_weighted_examples,
)

SCHEMA = "order_id string, lat_features array<double>, label_lat double"


def generate_random_examples(feature_lengths):
    rng = random.Random(1)
    features = (
        rng.choices([-1.0, 0.0, 2.5], [8, 1, 1], k=rng.choice(feature_lengths))
        for _ in range(400)
    )
    return [
        (str(i), cells, sum(cells) + rng.random()) for i, cells in enumerate(features)
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_weights_and_labels_match_group_by_for_each_prefix_length(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rows = generate_random_examples([0, 1, 3, 4, 4, 6])
    rollup_df = roll_up_prefixes(spark.createDataFrame(rows, SCHEMA), "lat", [1, 2, 4])
    for length in (1, 2, 4):
        groups, weighted_df = defaultdict(list), get_weighted_examples(
            rollup_df, length
        )
        for _, cells, label in rows:
            if len(cells) >= length:
                groups[tuple(cells[:length])].append(label)
        totals_df = weighted_df.groupBy("features").agg(
            F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
        )
        assert_rows_equal(
            totals_df,
            [
                (list(cells), len(labels), sum(labels))
                for cells, labels in groups.items()
            ],
        )
        assert weighted_df.count() <= len(groups) + len(
            rows
        ) // batch_rows and "Exchange" not in get_physical_plan(weighted_df)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_error_lower_bounds_are_independent_of_batch_size(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rows = [*generate_random_examples([0, 1, 3, 4, 4, 6]), ("alone", [-1.0] * 7, 3.0)]
    expected = []
    for length in (1, 2, 6, 7):
        groups = defaultdict(list)
        for _, cells, label in rows:
            if len(cells) >= length:
                groups[tuple(cells[:length])].append(label)
        group_sizes = list(map(len, groups.values()))
        within_group_sse = sum(
            len(labels) * pvariance(labels) for labels in groups.values()
        )
        n_train = sum(group_sizes)
        n_shared = sum(group_sizes) - group_sizes.count(1)
        pooled_stddev = (
            (within_group_sse / (n_train - len(groups))) ** 0.5 if n_shared else None
        )
        expected.append(
            (
                length,
                n_train,
                len(groups),
                n_shared,
                (within_group_sse / n_train) ** 0.5,
                pooled_stddev,
            )
        )
    lengths = [1, 2, 6, 7, 9]
    assert_rows_equal(
        compute_error_lower_bounds(
            roll_up_prefixes(spark.createDataFrame(rows, SCHEMA), "lat", lengths),
            lengths,
        ),
        expected,
    )


def test_deep_tree_reaches_error_lower_bound_and_shallow_tree_does_not(spark):
    train_df = trees.materialize_examples(
        spark.createDataFrame(generate_random_examples([2]), SCHEMA)
    )
    rmse_lower_bound = (
        compute_error_lower_bounds(roll_up_prefixes(train_df, "lat", [2]), [2])
        .first()
        .floor_rmse
    )
    specs = [
        trees.ModelSpec(trees.BOOSTING, "lat", front=2, depth=depth, n_trees=1)
        for depth in (1, 5)
    ]
    rmse_by_depth = dict(
        collect_tuples(
            trees.evaluate(trees.fit_all(specs, train_df), train_df).select(
                "depth", "rmse"
            )
        )
    )
    assert rmse_by_depth[1] > rmse_lower_bound == pytest.approx(rmse_by_depth[5])


def test_boosting_predictions_match_with_and_without_rollup(spark):
    train_df = trees.materialize_examples(
        spark.createDataFrame(generate_random_examples([4]), SCHEMA)
    )
    specs = [trees.ModelSpec(trees.BOOSTING, "lat", front=2, depth=2, n_trees=3)]
    grouped_predictors = trees.fit_all(specs, train_df)
    rollup_predictors = trees.fit_all(
        specs, train_df, {"lat": roll_up_prefixes(train_df, "lat", [2, 4])}
    )
    assert_rows_equal(
        trees.predict_all(rollup_predictors, train_df),
        collect_tuples(trees.predict_all(grouped_predictors, train_df)),
    )
