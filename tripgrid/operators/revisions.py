"""Detect how late-arriving fixes change trips and the labelled training examples derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.measures import haversine_distance
from tripgrid.operators.trips import MIN_PATH_LENGTH


def find_revised_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of a trip table and return the trips that gained fixes.

    Each row has `n_added`, `length_before`, `path_length` and `label_shift_m`, the distance in metres that the last
    fix moved. `length_before` and `label_shift_m` are null for new trips.
    """
    old_labels = (F.col(f"last_{axis}").alias(f"old_{axis}") for axis in AXES)
    old_sizes = F.col("n_fixes").alias("n_before"), F.col("path_length").alias(
        "length_before"
    )
    n_added = F.col("n_fixes") - F.coalesce("n_before", F.lit(0))
    shift = haversine_distance("old_", "last_")
    return (
        after.join(
            before.select("order_id", *old_sizes, *old_labels), "order_id", "left"
        )
        .where(n_added > 0)
        .select(
            "order_id",
            n_added.alias("n_added"),
            "length_before",
            "path_length",
            shift.alias("label_shift_m"),
        )
    )


def find_first_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of `path_cells` and return the `first_changed_pos` of each changed path.

    Cells are compared by position, so paths do not need to be collected or sorted.
    """
    cell_keys = ["order_id", "pos", "lat_cell", "lon_cell"]
    unmatched = (
        before.select(cell_keys)
        .union(after.select(cell_keys))
        .groupBy(cell_keys)
        .count()
        .where(F.col("count") == 1)
    )
    return unmatched.groupBy("order_id").agg(F.min("pos").alias("first_changed_pos"))


def with_example_change_type(
    revisions: DataFrame, prefix_length: int, min_length: int = MIN_PATH_LENGTH
) -> DataFrame:
    """Add an `example` column that classifies the change to each revised trip's training example.

    An example's features are the trip's first `prefix_length` cells. The change type is `too_short`, `new`,
    `unchanged`, or the part that changed: `features`, `label` or `features_and_label`.
    """
    required_length = max(min_length, prefix_length)
    changed_parts = F.when(
        F.col("first_changed_pos") < prefix_length, "features"
    ), F.when(F.col("label_shift_m") > 0, "label")
    change_type = (
        F.when(F.col("path_length") < required_length, "too_short")
        .when(F.coalesce(F.col("length_before") < required_length, F.lit(True)), "new")
        .otherwise(
            F.coalesce(
                F.nullif(F.concat_ws("_and_", *changed_parts), F.lit("")),
                F.lit("unchanged"),
            )
        )
    )
    return revisions.withColumn("example", change_type)
