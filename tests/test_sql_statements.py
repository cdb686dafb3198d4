"""Test that each query with an equivalent SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SMALL_LIMITS, assert_matches_sql, configured
from tripgrid.plans.catalogue import QUERIES, SQL_STATEMENTS
from tripgrid.settings import CHUNK_CELLS


@pytest.fixture(scope="module")
def town_comparisons(spark, town, request):
    """Return a future per selected comparison. They run concurrently because a single one leaves most cores idle."""

    def compare(name):
        return assert_matches_sql(
            QUERIES[name](spark, town), SQL_STATEMENTS[name], town
        )

    selected = [
        item
        for item in request.session.items
        if "town_comparisons" in item.fixturenames
    ]
    with configured(spark, {**SMALL_LIMITS, CHUNK_CELLS: 100}), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(compare, name)
            for name in [item.callspec.params["name"] for item in selected][::-1]
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_groups_split(town_comparisons, name):
    n_rows = town_comparisons[name].result()
    assert n_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "csv_length_histogram",
        "build_trip_table",
        "compress_trips",
        "sector_sequence",
        "split_model_examples",
        "trip_stops",
        "path_noise_audit",
    ],
)
def test_matches_sql_on_sample_data_with_default_settings(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )
        > 0
    )
