"""Aggregate training examples into weighted examples for every prefix length of an axis, using a single sort.

Under squared loss, examples with identical features are equivalent to one example with their count as its weight and
their mean as its label. After sorting by features, examples that share their first n features are adjacent for every
n. One pass can therefore store a weight and label per length on the first row of each run, and each fit reads its own
columns without a shuffle. A run that crosses a batch boundary becomes two weighted examples, which does not change
the loss.

Each run's scatter (the sum of squared deviations of its labels from their mean) is the irreducible part of the loss.
It is stored too, and gives a lower bound for the errors in a parameter sweep.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.sources.storage import new_work_folder, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_FIELDS = ("weight", "label", "scatter")


def roll_up_prefixes(
    examples: DataFrame, axis: str, lengths: Sequence[int]
) -> DataFrame:
    """Write the rollup of `<axis>_features` and `label_<axis>`. An example counts only for lengths up to its own."""

    def roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_roll_up_batch(batch, lengths) for batch in batches if len(batch))

    fields = [f"feature_{i} double" for i in range(max(lengths))]
    fields += [
        f"weight_{length} bigint, label_{length} double, scatter_{length} double"
        for length in lengths
    ]
    fields += ["open_length bigint"]
    features = F.slice(f"{axis}_features", 1, max(lengths))
    label = F.col(f"label_{axis}").cast("double")
    # Include the trip id in the partition key to avoid skew: a common route can then be split across tasks.
    rows = examples.select(features.alias("features"), "order_id", label.alias("label"))
    sorted_rows = rows.repartitionByRange("features", "order_id").sortWithinPartitions(
        "features", "order_id"
    )
    rolled_up = sorted_rows.drop("order_id").mapInArrow(roll_up, ", ".join(fields))
    return write_table(
        rolled_up, new_work_folder(examples.sparkSession, "roll-up"), axis
    )


def get_weighted_examples(rolled_up: DataFrame, length: int) -> DataFrame:
    """Return the `features`, mean `label` and `weight` for one of the rolled-up prefix lengths."""
    features = F.array(*(f"feature_{i}" for i in range(length)))
    examples = rolled_up.select(features, f"label_{length}", f"weight_{length}").toDF(
        "features", "label", "weight"
    )
    return examples.where(F.col("weight") > 0)


def compute_error_lower_bounds(
    rolled_up: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute the lowest achievable training error for each rolled-up `length` that has examples.

    The `n_train` examples have `n_prefixes` distinct prefixes, and `n_shared` examples share theirs with another.
    `floor_rmse` is the minimum training RMSE, reached by predicting the mean label per prefix. It tends to 0 as
    prefixes become unique, so `noise_rmse` corrects it for degrees of freedom, and is null if no prefix is shared.

    Only runs at batch boundaries are regrouped by prefix. All other runs are summed map-side.
    """
    weight = F.col("weight")
    label = F.col("label")
    scatter = F.col("scatter")
    runs = (
        F.struct(
            F.lit(n).alias("length"),
            *(F.col(f"{name}_{n}").alias(name) for name in _RUN_FIELDS),
        )
        for n in lengths
    )
    runs = rolled_up.select("*", F.inline(F.array(*runs))).where(weight > 0)
    is_boundary_run = F.col("length") <= F.col("open_length")
    features = F.slice(
        F.array(*(f"feature_{i}" for i in range(max(lengths)))), 1, F.col("length")
    )
    # A prefix has at most two boundary runs per batch, no matter how many examples share it.
    prefix_window = Window.partitionBy("length", "features")
    mean = F.sum(weight * label).over(prefix_window) / F.sum(weight).over(prefix_window)
    merged_runs = (
        runs.where((F.col("open_length") > 0) & is_boundary_run)
        .select("length", features.alias("features"), *_RUN_FIELDS)
        .withColumn("scatter", scatter + weight * (label - mean) ** 2)
        .groupBy("length", "features")
        .agg(F.sum(weight).alias("weight"), F.sum(scatter).alias("scatter"))
    )
    complete_runs = (
        runs.where(~is_boundary_run)
        .select("length", "weight", "scatter")
        .unionByName(merged_runs.drop("features"))
    )
    return complete_runs.groupBy("length").agg(
        F.sum(weight).alias("n_train"),
        F.count("*").alias("n_prefixes"),
        (F.sum(weight) - F.count_if(weight == 1)).alias("n_shared"),
        F.sqrt(F.sum(scatter) / F.sum(weight)).alias("floor_rmse"),
        F.sqrt(F.try_divide(F.sum(scatter), F.sum(weight - 1))).alias("noise_rmse"),
    )


def _roll_up_batch(batch: pa.RecordBatch, lengths: Sequence[int]) -> pa.RecordBatch:
    sizes = batch["features"].value_lengths().to_numpy()
    labels = batch["label"].to_numpy()
    features = np.full((len(batch), max(lengths)), -np.inf)
    features[np.arange(max(lengths)) < sizes[:, None]] = (
        batch["features"].flatten().to_numpy()
    )
    is_run_start = np.ones(features.shape, bool)
    is_run_start[1:] = np.logical_or.accumulate(features[1:] != features[:-1], axis=1)
    columns = {f"feature_{i}": values for i, values in enumerate(features.T)}
    for length in lengths:
        starts, weights = np.flatnonzero(is_run_start[:, length - 1]), np.zeros_like(
            sizes, np.int64
        )
        counts, (means, scatters) = np.diff(starts, append=len(batch)), np.zeros(
            (2, len(batch))
        )
        weights[starts], means[starts] = (
            counts * (sizes[starts] >= length),
            np.add.reduceat(labels, starts) / counts,
        )
        scatters[starts] = np.add.reduceat(
            (labels - np.repeat(means[starts], counts)) ** 2, starts
        )
        columns |= {
            f"{name}_{length}": values
            for name, values in zip(_RUN_FIELDS, (weights, means, scatters))
        }
    # For lengths up to `open_length`, the row's run touches a batch boundary and may continue in another batch.
    columns["open_length"] = np.logical_and.accumulate(
        features == features[-1], axis=1
    ).sum(axis=1)
    columns["open_length"][0] = max(lengths)
    return pa.record_batch(columns).filter(is_run_start[:, -1])
