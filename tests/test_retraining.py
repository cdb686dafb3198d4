"""Tests that deliveries merged into the store update profiles and models, and that only improved models are promoted."""

from collections import Counter

from tests import naive
from tests.support import assert_rows_equal, collect_tuples
from tests.town import (
    CSV_HEADER,
    interpolate_cells,
    csv_line,
    make_trip_fixes,
    make_fix,
    write_tables,
)
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.jobs.inputs import read_trip_examples
from tripgrid.jobs.retraining import retrain, start_serving
from tripgrid.models.store import load_predictors
from tripgrid.sources.storage import read_current_version


def test_retraining_promotes_only_improved_models(spark, tmp_path):
    def make_route_fixes(id_prefix, north, n_trips):
        return [
            row
            for n in range(n_trips)
            for row in make_trip_fixes(
                f"{id_prefix}-{n}", interpolate_cells([(north, 0), (north, 55)])
            )
        ]

    existing_fixes = make_route_fixes("old", 5, 6)
    new_fixes = [
        *make_route_fixes("new", 60, 20),
        *make_route_fixes("old", 5, 1),
        make_fix("old-1", 100, 9, 9),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, new_fixes)])
    )
    store_dir = f"{tmp_path}/store"
    models_dir = f"{tmp_path}/models"
    start_serving(
        spark,
        f"{write_tables(tmp_path, gps_fixes=existing_fixes)}/gps_fixes.parquet",
        store_dir,
        models_dir,
    )
    rows = retrain(spark, f"{tmp_path}/in", store_dir, models_dir).collect()

    merged_trips = naive.trips(existing_fixes + new_fixes)
    length_counts_df = read_current_version(spark, store_dir, "trips_per_length").where(
        "n_trips > 0"
    )
    assert_rows_equal(
        length_counts_df, Counter(len(trip.path) for trip in merged_trips).items()
    )
    examples_df = read_trip_examples(spark, store_dir, FeatureLayout(1)).drop(
        "lat_features", "lon_features"
    )
    assert_rows_equal(
        examples_df,
        [(trip.id, trip.split, len(trip.path), *trip.label) for trip in merged_trips],
    )

    trips_by_stage = {"before": naive.trips(existing_fixes), "after": merged_trips}
    assert len(rows) == 8
    for row in rows:
        assert row.n_train == len(
            naive.filter_long_trips(trips_by_stage[row.stage], "train")
        )
        assert (
            row.n_validation
            == len(naive.filter_long_trips(merged_trips, "validation"))
            > 0
        )
        candidates = [other for other in rows if other[1:3] == row[1:3]]
        assert row.serving == (
            row
            == min(
                candidates,
                key=lambda candidate: (candidate.rmse, candidate.stage == "after"),
            )
        )
    assert {row.stage for row in rows if row.serving and row.axis == "lat"} == {"after"}
    serving_models = {
        (predictor.recipe.model, predictor.recipe.axis, predictor.n_train)
        for predictor in load_predictors(spark, models_dir)
    }
    assert serving_models == {row[1:4] for row in rows if row.serving}

    files_before_rerun = set(tmp_path.rglob("*"))
    assert sorted(
        collect_tuples(retrain(spark, f"{tmp_path}/in", store_dir, models_dir))
    ) == sorted(rows)
    assert set(tmp_path.rglob("*")) == files_before_rerun
