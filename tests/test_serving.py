"""Tests for exporting models for serving."""

import pytest

from tests.support import collect_tuples
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.jobs.inputs import read_trip_examples
from tripgrid.models.serving import build_track_pipeline
from tripgrid.models.store import save_predictors
from tripgrid.models.trees import (
    BOOSTING,
    FOREST,
    Predictor,
    ModelSpec,
    fit_all,
    materialize_examples,
)
from tripgrid.operators.trips import assemble_trips
from tripgrid.sources.tables import read_table

MODEL_NAMES = ["rf_lat", "gbt_lat", "rf_lon", "gbt_lon"]


@pytest.fixture(scope="module")
def models(spark, town, tmp_path_factory):
    """Return a directory containing three fitted models and one unfitted model with no training data."""
    models_dir = str(tmp_path_factory.mktemp("models"))
    examples_df = read_trip_examples(spark, get_feed_path(town), FeatureLayout())
    specs = [
        ModelSpec(FOREST, "lat"),
        ModelSpec(BOOSTING, "lat", n_trees=3),
        ModelSpec(FOREST, "lon", n_trees=2),
    ]
    unfitted_predictor = Predictor(ModelSpec(BOOSTING, "lon"), 0, None, None)
    save_predictors(
        spark,
        [*fit_all(specs, materialize_examples(examples_df)), unfitted_predictor],
        models_dir,
    )
    return models_dir


def get_feed_path(town):
    return f"{town}/gps_fixes.parquet"


def test_track_pipeline_rejects_sector_model():
    with pytest.raises(ValueError, match="rf_sector"):
        build_track_pipeline([Predictor(ModelSpec(FOREST, "sector"), 0, None, None)])
