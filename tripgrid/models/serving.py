"""Export destination models as a Spark ML pipeline or as plain SQL, for use without this library.

To avoid training-serving skew, both formats take raw coordinates and include the preprocessing used in training:
validation, snapping to grid cells, removal of consecutive duplicate cells and truncation to the prefix length.
"""

from collections.abc import Mapping, Sequence
from math import fsum

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from tripgrid.functions.grid import AXES, CELLS_PER_DEGREE
from tripgrid.models.trees import FOREST, Predictor, make_select_stage
from tripgrid.operators.spreading import run_concurrently
from tripgrid.sources.storage import new_work_folder


def build_track_pipeline(predictors: Sequence[Predictor]) -> PipelineModel:
    """Build a pipeline that reads a trip's time-ordered `lat` and `lon` arrays and adds one column per predictor.

    Fixes with out-of-range coordinates are skipped, and a prediction is null while the path is too short for its
    model. Rows are scored independently without a shuffle, so the input can be a streaming DataFrame.
    """
    _validate_axes(predictors)
    cell_fields = ", ".join(
        f"'{axis}', int({axis} * {CELLS_PER_DEGREE}D)" for axis in AXES
    )
    cells = f"zip_with(lat, lon, (lat, lon) -> if(abs(lat) <= 90 AND abs(lon) <= 180, named_struct({cell_fields}), NULL))"
    features = (
        f"transform(_path.{axis}, cell -> cell / {CELLS_PER_DEGREE}D) AS {axis}_features"
        for axis in AXES
    )
    return PipelineModel(
        [
            # Pack the input columns into a struct to avoid name collisions. The explode stops Spark from
            # recomputing the cell array for each of its elements.
            make_select_stage(
                "struct(*) AS _given",
                f"explode(array(array_compact({cells}))) AS _cells",
            ),
            make_select_stage(
                "_given",
                "filter(_cells, (cell, place) -> cell <> get(_cells, place - 1)) AS _path",
            ),
            make_select_stage("_given", *features),
            *(
                stage
                for predictor in predictors
                for stage in predictor.as_pipeline().stages
            ),
            make_select_stage(
                "_given.*", *(predictor.recipe.name for predictor in predictors)
            ),
        ]
    )


def build_scoring_sql(
    spark: SparkSession, predictors: Sequence[Predictor], table: str = "open_fixes"
) -> str:
    """Build a Spark or DuckDB query that returns `path_length` and predictions per trip in a `table` of raw fixes.

    Each trip is sorted in a single window partition. This suits a database of in-progress trips, but not a feed in
    which an order that is never closed grows without bound.
    """
    _validate_axes(predictors)
    max_prefix_length = max(
        (predictor.recipe.front for predictor in predictors), default=1
    )
    cells = (
        f"sign({axis}) * floor(abs({axis} * {CELLS_PER_DEGREE})) AS {axis}_cell"
        for axis in AXES
    )
    cell_changed = " OR ".join(
        f"{axis}_cell <> lag({axis}_cell) OVER trip" for axis in AXES
    )
    features = (
        f"max(CASE WHEN n_moves = {i + 1} THEN {axis}_cell / {CELLS_PER_DEGREE}e0 END) AS {axis}_{i}"
        for axis in AXES
        for i in range(max_prefix_length)
    )
    predictions = run_concurrently(
        spark, lambda predictor: _ensemble_to_sql(spark, predictor), predictors
    )
    return f"""
WITH cells AS (
    SELECT order_id, ts, lat, lon, {", ".join(cells)} FROM {table}
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180),
steps AS (
    SELECT *, CASE WHEN {cell_changed} THEN 1 ELSE 0 END AS moved
    FROM cells WINDOW trip AS (PARTITION BY order_id ORDER BY ts, lat, lon)),
numbered AS (SELECT *, sum(moved) OVER (PARTITION BY order_id ORDER BY ts, lat, lon) AS n_moves FROM steps),
prefixes AS (
    SELECT order_id, CAST(sum(moved) AS BIGINT) AS path_length, {", ".join(features)} FROM numbered GROUP BY order_id)
SELECT {", ".join(["order_id", "path_length", *predictions])} FROM prefixes"""


def _validate_axes(predictors: Sequence[Predictor]) -> None:
    if unsupported := [
        predictor.recipe.name
        for predictor in predictors
        if predictor.recipe.axis not in AXES
    ]:
        raise ValueError(
            f"only models of {AXES} can be served from raw coordinates, not {unsupported}"
        )


def _ensemble_to_sql(spark: SparkSession, predictor: Predictor) -> str:
    """Convert a tree ensemble to a weighted sum of nested CASE expressions.

    The model is saved first because Spark ML exposes tree nodes only in a saved model's files.
    """
    spec, model = predictor.recipe, predictor.model
    if model is None:
        return f"CAST(NULL AS DOUBLE) AS {spec.name}"
    model_path = new_work_folder(spark, "trees")
    model.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    normalizer = fsum(model.treeWeights) if spec.model == FOREST else 1.0
    terms = (
        _subtree_to_sql(nodes, tree_id, 0, spec.axis, weight / normalizer)
        for tree_id, weight in enumerate(model.treeWeights)
    )
    prediction_sql = "\n + ".join(
        [_format_double_literal(predictor.mean_label), *terms]
    )
    return f"\nCASE WHEN path_length >= {spec.front} THEN {prediction_sql} END AS {spec.name}"


def _subtree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    axis: str,
    weight: float,
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return _format_double_literal(weight * node.prediction)
    left, right = (
        _subtree_to_sql(nodes, tree_id, child_id, axis, weight)
        for child_id in (node.leftChild, node.rightChild)
    )
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"CASE WHEN {axis}_{node.split.featureIndex} <= {_format_double_literal(threshold)} THEN {left} ELSE {right} END"


def _format_double_literal(value: float) -> str:
    """Format in scientific notation, which SQL parses as a double rather than a decimal, with round-trip precision."""
    return f"{value:.16e}"
