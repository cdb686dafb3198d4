"""Tests that packed fixes produce the same paths as sorted rows, with a smaller shuffle."""

from tests.support import (
    assert_rows_equal,
    generate_synthetic_fixes,
    measure_shuffle_bytes,
    collect_tuples,
)
from tripgrid.operators.features import build_destination_examples
from tripgrid.operators.paths import Paths
from tripgrid.operators.trips import order_by_trip
from tripgrid.settings import CHUNK_CELLS
from tripgrid.sources.tables import read_fixes


def test_building_examples_shuffles_few_bytes_per_fix(spark):
    assert (
        measure_shuffle_bytes(
            spark,
            build_destination_examples(
                generate_synthetic_fixes(spark, 250, 400)
            ).collect,
        )
        < 10 * 100_000
    )


def test_packed_and_sorted_fixes_give_same_paths_and_examples_across_slices(
    spark, town, cut_small, configure
):
    configure({CHUNK_CELLS: 20})
    fixes_df = read_fixes(spark, town)
    ordered_fixes = order_by_trip(fixes_df)
    assert ordered_fixes.is_sliced and ordered_fixes.has_copies
    assert_rows_equal(
        Paths.from_fixes(fixes_df).pieces,
        collect_tuples(Paths.from_fixes(ordered_fixes).pieces),
    )
    assert_rows_equal(
        build_destination_examples(fixes_df, 49),
        collect_tuples(build_destination_examples(ordered_fixes, 49)),
    )
