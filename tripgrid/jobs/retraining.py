"""Jobs that retrain the serving destination models as deliveries are merged into the trip store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.layouts import FeatureLayout
from tripgrid.functions.splits import TRAIN, VALIDATION, is_in_split
from tripgrid.jobs.ingest import merge_deliveries, merge_fixes
from tripgrid.jobs.inputs import read_trip_examples
from tripgrid.jobs.profiling import profile_lengths
from tripgrid.models.store import load_predictors, save_predictors
from tripgrid.models.trees import (
    evaluate,
    fit_all,
    build_specs_per_axis,
    materialize_examples,
)
from tripgrid.operators.features import DEFAULT_FRONT
from tripgrid.operators.revisions import (
    find_first_changes,
    find_revised_trips,
    with_example_change_type,
)
from tripgrid.operators.spreading import materialize_lookup_table, union_all
from tripgrid.sources.storage import (
    table_exists,
    materialize,
    read_current_version,
    write_table,
)
from tripgrid.sources.trip_store import TripStore


def start_serving(
    spark: SparkSession,
    source: str,
    output: str,
    models: str,
    front: int = DEFAULT_FRONT,
) -> None:
    """Merge a table of fixes into the store at `output`, then fit and save the initial `models` on its train split."""
    merge_fixes(spark, source, output)
    examples = materialize_examples(
        read_trip_examples(spark, output, FeatureLayout(front))
    )
    save_predictors(
        spark,
        fit_all(build_specs_per_axis(front=front), examples.where(is_in_split(TRAIN))),
        models,
    )


def review_merges(
    spark: SparkSession,
    source: str,
    output: str,
    since: int = -1,
    front: int = DEFAULT_FRONT,
) -> DataFrame:
    """Write `revisions`: how merges into the store at `source` changed each trip's path, label and training example.

    The store is compared with its snapshot after the first `since` merges. A negative value counts from the end, so the
    default reviews the last merge. No fixes are read, and paths are compared only for trips that gained fixes.
    """
    after = TripStore.open(spark, source)
    if not after.versions:
        raise FileNotFoundError(f"no fixes were merged into {source}")
    before = TripStore(spark, source, after.versions[:since])
    revised = materialize(find_revised_trips(before.trips(), after.trips()))
    order_ids = materialize_lookup_table(revised.select("order_id"))
    changes = find_first_changes(
        before.path_cells(of_trips=order_ids), after.path_cells(of_trips=order_ids)
    )
    return write_table(
        with_example_change_type(revised.join(changes, "order_id", "left"), front),
        output,
        "revisions",
    )


def retrain(spark: SparkSession, source: str, output: str, models: str) -> DataFrame:
    """Merge CSV deliveries into the store at `output`, profile it, and replace the `models` that retraining improves.

    Saved and retrained models are evaluated on the same validation split of the merged store, and a tie keeps the saved
    model. The comparison is written last, keyed by store version, so a delivery with no new data is a no-op.
    Examples are built from the stored paths, so only the fixes of legs that the delivery adds to are sorted.
    """
    merge_deliveries(spark, source, output)
    comparisons_folder = f"{models}/comparisons"
    version_key = f"merges={len(TripStore.open(spark, output).versions)}"
    if table_exists(spark, comparisons_folder, version_key):
        return read_current_version(spark, comparisons_folder, version_key)
    profile_lengths(spark, output, output)
    saved_predictors = load_predictors(spark, models)
    specs = [predictor.recipe for predictor in saved_predictors]
    examples = materialize_examples(
        read_trip_examples(
            spark, output, FeatureLayout(max(spec.front for spec in specs))
        )
    )
    predictors_by_stage = {
        "before": saved_predictors,
        "after": fit_all(specs, examples.where(is_in_split(TRAIN))),
    }
    metrics = union_all(
        evaluate(predictors, examples.where(is_in_split(VALIDATION))).withColumn(
            "stage", F.lit(stage)
        )
        for stage, predictors in predictors_by_stage.items()
    )
    rank = F.row_number().over(
        Window.partitionBy("model", "axis").orderBy(
            F.asc_nulls_last("rmse"), F.desc("stage")
        )
    )
    key_columns = ["stage", "model", "axis"]
    n_validation = F.col("n_test").alias("n_validation")
    comparison = metrics.select(
        *key_columns,
        "n_train",
        n_validation,
        "rmse",
        "mean_rmse",
        (rank == 1).alias("serving"),
    )
    comparison = materialize(comparison)
    improved = set(
        comparison.where("serving AND stage = 'after'")
        .select("model", "axis")
        .collect()
    )
    if improved:
        predictor_pairs = zip(saved_predictors, predictors_by_stage["after"])
        serving = [
            new if (new.recipe.model, new.recipe.axis) in improved else old
            for old, new in predictor_pairs
        ]
        save_predictors(spark, serving, models)
    return write_table(comparison, comparisons_folder, version_key)
