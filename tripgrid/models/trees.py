"""Training, scoring and evaluation of Spark ML tree regressors."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.literals import explode_records, create_literal_df
from tripgrid.models.rollup import get_weighted_examples
from tripgrid.operators.features import DEFAULT_FRONT
from tripgrid.operators.metrics import regression_metrics, rmse_of
from tripgrid.operators.spreading import run_concurrently, narrow_batches
from tripgrid.sources.storage import materialize

FOREST, BOOSTING = "rf", "gbt"
MODELS = (FOREST, BOOSTING)
N_TREES = 20
MODEL_SEED = 6


@dataclass(frozen=True)
class ModelSpec:
    """Configuration of a regressor that predicts `label_<axis>` from the first `front` values of `<axis>_features`."""

    model: str
    axis: str
    front: int = DEFAULT_FRONT
    depth: int = 5
    n_trees: int = N_TREES
    min_leaf_size: int = 1

    def __post_init__(self) -> None:
        if self.model not in MODELS or self.front < 1:
            raise ValueError(
                f"a recipe needs a model out of {MODELS} and at least one feature: {self}"
            )

    @property
    def name(self) -> str:
        return f"{self.model}_{self.axis}"

    @property
    def features(self) -> Column:
        return F.slice(f"{self.axis}_features", 1, self.front)

    @property
    def label(self) -> Column:
        return F.col(f"label_{self.axis}").cast("double")


def build_specs_per_axis(
    models: Iterable[str] = MODELS, **hyperparams: int
) -> list[ModelSpec]:
    """Return one `ModelSpec` per model type and axis."""
    return [ModelSpec(model, axis, **hyperparams) for model in models for axis in AXES]


@dataclass(frozen=True)
class Predictor:
    """A fitted `ModelSpec`. Without training examples, `model` is None and predictions are null.

    Labels are centered on `mean_label` for training, so a tree with an empty bootstrap sample predicts the mean.
    """

    recipe: ModelSpec
    n_train: int
    mean_label: float | None
    model: RandomForestRegressionModel | GBTRegressionModel | None

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        if self.model is None:
            return rows.withColumn(output, F.lit(None).cast("double"))
        scored = self.model.transform(
            rows.withColumn("features", array_to_vector(self.recipe.features))
        )
        return scored.select(
            *rows.columns, (F.col("prediction") + self.mean_label).alias(output)
        )

    def as_pipeline(self) -> PipelineModel:
        """Return an equivalent pipeline of built-in stages that reads `<axis>_features` and adds `<model>_<axis>`.

        The prediction is null for rows with too few features.
        """
        if self.model is None:
            return PipelineModel(
                [make_select_stage("*", f"double(NULL) AS {self.recipe.name}")]
            )
        feature_exprs = {
            f"_cell_{index}": f"get({self.recipe.axis}_features, {index})"
            for index in range(self.recipe.front)
        }
        passthrough_cols = (
            f"* EXCEPT ({', '.join(feature_exprs)}, features, prediction)"
        )
        has_all_features = f"isnotnull({' + '.join(feature_exprs)})"
        return PipelineModel(
            [
                make_select_stage(
                    "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
                ),
                VectorAssembler(
                    inputCols=list(feature_exprs),
                    outputCol="features",
                    handleInvalid="keep",
                ),
                self.model,
                make_select_stage(
                    passthrough_cols,
                    f"if({has_all_features}, prediction + {self.mean_label!r}D, NULL) AS {self.recipe.name}",
                ),
            ]
        )


def make_select_stage(*columns: str) -> SQLTransformer:
    """Create a pipeline stage that selects the given SQL expressions."""
    return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")


def materialize_examples(examples: DataFrame) -> DataFrame:
    """Materialize examples for reuse across fits, in partitions sized to the data and sorted for reproducibility."""
    with narrow_batches(examples.sparkSession):
        return materialize(
            examples.repartition(F.xxhash64("order_id")).sortWithinPartitions(
                "order_id"
            )
        )


def fit_all(
    specs: Sequence[ModelSpec],
    train: DataFrame,
    rollups_by_axis: Mapping[str, DataFrame] | None = None,
) -> list[Predictor]:
    """Fit all specs on the same materialized examples. GBT uses their per-axis `roll_up_prefixes` output, if given."""
    labels = {spec.axis: spec.label for spec in specs}
    train_stats = train.agg(
        F.count("*").alias("n_train"),
        *(F.avg(label).alias(axis) for axis, label in labels.items()),
    )
    train_stats = train_stats.first()

    def fit_predictor(spec: ModelSpec) -> Predictor:
        mean_label = train_stats[spec.axis]
        rolled_up = (rollups_by_axis or {}).get(spec.axis)
        return Predictor(
            spec,
            train_stats.n_train,
            mean_label,
            _fit(spec, train, mean_label, rolled_up) if train_stats.n_train else None,
        )

    return run_concurrently(train.sparkSession, fit_predictor, specs)


def _fit(
    recipe: ModelSpec, train: DataFrame, mean_label: float, rolled_up: DataFrame | None
) -> RandomForestRegressionModel | GBTRegressionModel:
    examples = train.select(
        recipe.features.alias("features"), (recipe.label - mean_label).alias("label")
    )
    common_params = {
        "maxDepth": recipe.depth,
        "minInstancesPerNode": recipe.min_leaf_size,
        "seed": MODEL_SEED,
    }
    if recipe.model == FOREST:
        estimator = RandomForestRegressor(numTrees=recipe.n_trees, **common_params)
    else:
        # Under squared loss, trips with identical features are equivalent to one weighted example with their mean
        # label. Pre-aggregating pays off because GBT scans its input once per tree level, and short prefixes have
        # low cardinality regardless of the number of trips.
        if rolled_up is None:
            examples = examples.groupBy("features").agg(
                F.avg("label").alias("label"), F.count("*").alias("weight")
            )
        else:
            examples = get_weighted_examples(rolled_up, recipe.front).withColumn(
                "label", F.col("label") - mean_label
            )
        estimator = GBTRegressor(
            maxIter=recipe.n_trees, stepSize=0.1, weightCol="weight", **common_params
        )
    return estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )


def predict_all(
    predictors: Iterable[Predictor], rows: DataFrame, output: str = "{model}_{axis}"
) -> DataFrame:
    """Add one prediction column per predictor, named by formatting `output` with its model type and axis."""
    for predictor in predictors:
        rows = predictor.predict(
            rows,
            output.format(model=predictor.recipe.model, axis=predictor.recipe.axis),
        )
    return rows


def evaluate(predictors: Sequence[Predictor], test: DataFrame) -> DataFrame:
    """Evaluate each predictor against its own label in a single pass over `test`.

    Returns one row per predictor, even if `test` is empty, with `model`, `axis`, `front`, `depth`, `n_train`, `n_test`,
    `rmse`, `r2`, `label_variance` and `mean_rmse`, the RMSE of a baseline that predicts the mean training label.
    """
    for index, predictor in enumerate(predictors):
        test = predictor.predict(test, f"_prediction_{index}")
    records = [
        {
            "number": index,
            "n_train": predictor.n_train,
            "mean_label": predictor.mean_label,
            **vars(predictor.recipe),
        }
        for index, predictor in enumerate(predictors)
    ]
    schema = "number int, model string, axis string, front int, depth int, n_train bigint, mean_label double"
    labels = F.array(*(predictor.recipe.label for predictor in predictors)).cast(
        "array<double>"
    )
    predictions = F.array(
        *(f"_prediction_{index}" for index in range(len(predictors)))
    ).cast("array<double>")
    per_predictor_exprs = {
        "label": F.get("label", "number"),
        "prediction": F.get("prediction", "number"),
    }
    scored = test.select(
        labels.alias("label"),
        predictions.alias("prediction"),
        explode_records(records, schema),
    )
    placeholder_rows = create_literal_df(test.sparkSession, records, schema)
    rows = scored.withColumns(per_predictor_exprs).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    group_cols = ["number", "model", "axis", "front", "depth", "n_train"]
    return (
        regression_metrics(rows, group_cols, rmse_of("mean_label").alias("mean_rmse"))
        .withColumn(
            "label_variance", F.when(F.col("n_train") > 0, F.col("label_variance"))
        )
        .withColumnRenamed("n_trips", "n_test")
        .drop("number")
    )
