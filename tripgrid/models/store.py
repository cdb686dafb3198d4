"""Persistence of predictors for scoring in other jobs.

Each predictor is saved as a self-contained `PipelineModel` that predicts degrees and can be loaded from any Spark ML
language binding without this library. The `manifest` table lists the current predictors and their training metadata.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel, PredictionModel
from pyspark.sql import Row, SparkSession

from tripgrid.functions.literals import create_literal_df
from tripgrid.models.serving import build_scoring_sql, build_track_pipeline
from tripgrid.models.trees import Predictor, ModelSpec
from tripgrid.operators.spreading import run_concurrently
from tripgrid.sources.storage import (
    table_exists,
    get_next_version,
    read_current_version,
    version_location,
    write_table,
)

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "recipe struct<model string, axis string, front int, depth int, n_trees int, min_leaf_size int>,"
    " location string, n_train bigint, mean_label double"
)


def save_predictors(
    spark: SparkSession, predictors: Sequence[Predictor], base_path: str
) -> None:
    """Save `predictors` as the current set in `base_path`. The manifest is written last to hide partial saves."""
    version = get_next_version(spark, base_path, "fitted")

    def save_predictor(index: int) -> dict[str, object]:
        predictor = predictors[index]
        location = f"fitted/version={version}/{index}-{predictor.recipe.name}"
        predictor.as_pipeline().save(f"{base_path}/{location}")
        train_stats = {"n_train": predictor.n_train, "mean_label": predictor.mean_label}
        return {"recipe": asdict(predictor.recipe), "location": location, **train_stats}

    records = run_concurrently(spark, save_predictor, range(len(predictors)))
    write_table(
        create_literal_df(spark, records, _MANIFEST_SCHEMA), base_path, _MANIFEST
    )


def has_predictors(spark: SparkSession, base_path: str) -> bool:
    return table_exists(spark, base_path, _MANIFEST)


def get_pipeline_locations(spark: SparkSession, base_path: str) -> dict[ModelSpec, str]:
    """Return the path to pass to `PipelineModel.load` for each current predictor."""
    entries = read_current_version(spark, base_path, _MANIFEST).collect()
    return {
        ModelSpec(**entry.recipe.asDict()): f"{base_path}/{entry.location}"
        for entry in entries
    }


def load_predictors(spark: SparkSession, base_path: str) -> list[Predictor]:
    def load_predictor(entry: Row) -> Predictor:
        stages = PipelineModel.load(f"{base_path}/{entry.location}").stages
        model = next(
            (stage for stage in stages if isinstance(stage, PredictionModel)), None
        )
        return Predictor(
            ModelSpec(**entry.recipe.asDict()), entry.n_train, entry.mean_label, model
        )

    return run_concurrently(
        spark,
        load_predictor,
        read_current_version(spark, base_path, _MANIFEST).collect(),
    )


def export_predictors(
    spark: SparkSession, predictors: Sequence[Predictor], base_path: str, table: str
) -> str:
    """Export `predictors` as one `pipeline` over tracks and one SQL `statement` over `table`, and return the path.

    The statement is written last, so its `_SUCCESS` marker indicates a complete export.
    """
    statement = build_scoring_sql(spark, predictors, table)
    location = version_location(
        base_path, "export", get_next_version(spark, base_path, "export")
    )
    build_track_pipeline(predictors).save(f"{location}/pipeline")
    create_literal_df(spark, [{"value": statement}], "value string").write.text(
        f"{location}/statement"
    )
    return location
