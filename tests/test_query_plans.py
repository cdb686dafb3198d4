"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tripgrid.operators.trips import summarize_trips, with_previous_fix
from tripgrid.plans.catalogue import QUERIES, SQL_STATEMENTS
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.tables import read_fixes


@pytest.fixture
def data_dir(sample_data, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "ordered_trip_fixes",
        "assemble_trips",
        "trip_endpoints",
        "compress_trips",
        "compress_sectors",
        "fixed_length_features",
        "trip_motion_summary",
        "trip_stops",
        "path_noise_audit",
        "trip_grid_coverage",
    ],
)
def test_per_trip_queries_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, data_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan
    assert "received_at" not in plan


def test_validity_and_grid_bounds_filters_are_pushed_down(spark, data_dir):
    pushed_filters = get_physical_plan(
        QUERIES["sector_sequence"](spark, data_dir)
    ).split("PushedFilters")[1]
    assert "IsNotNull(order_id)" in pushed_filters
    assert "GreaterThanOrEqual(lat,34.198)" in pushed_filters


def test_slicing_large_trip_adds_no_extra_shuffle_or_sort_of_fixes(
    spark, data_dir, configure
):
    configure({SLICE_ROWS: 100})
    fixes_df = read_fixes(spark, data_dir)
    assert with_previous_fix(fixes_df).is_sliced
    plan = get_physical_plan(summarize_trips(fixes_df))
    partial_agg_subplan = plan.split("partial_", 1)[1]
    assert plan.count("FileScan") == plan.count("Sort [") == 1
    assert partial_agg_subplan.count("Exchange hashpartitioning") == 1
    assert (
        "slice"
        in partial_agg_subplan.split("Exchange hashpartitioning")[1].splitlines()[0]
    )


@pytest.mark.parametrize(
    "name", ["compress_trips", "ordered_trip_fixes", "path_noise_audit"]
)
def test_slice_offsets_and_boundaries_reuse_fixes_exchange(
    spark, data_dir, configure, name
):
    configure({SLICE_ROWS: 100})
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") == 1
