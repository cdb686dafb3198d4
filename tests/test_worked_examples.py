"""Test the rules for cells, paths, sectors, features and metrics against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_valid_fixes_df, collect_tuples
from tests.town import timestamp_at, make_trip_fixes
from tripgrid.functions.grid import STUDY_GRID
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.operators import lengths, sectors, trips
from tripgrid.operators.features import build_layout_features, with_feature_vectors
from tripgrid.settings import CHUNK_CELLS

TRACKS = {
    "revisit": [
        (34.2005, 108.9105),
        (34.2007, 108.9108),
        (34.2015, 108.9105),
        (34.2015, 108.9115),
        (34.2005, 108.9105),
    ],
    "one fix": [(34.2505, 108.9505)],
    "parked": [(34.2101, 108.9201), (34.2109, 108.9209)],
    "east edge": [(34.2005, 109.0005), (34.2015, 108.9105), (34.1995, 108.9105)],
    "equator": [(-0.0005, -0.0005), (0.0005, 0.0005), (-0.0015, 0.0005)],
}

EXPECTED_WINDOW_INDICES = {
    FeatureLayout(3, 0, 0): [0, 1, 2],
    FeatureLayout(0, 0, 2): [8, 9],
    FeatureLayout(0, 1, 0): [4],
    FeatureLayout(0, 3, 0): [4],
    FeatureLayout(0, 4, 0): [3, 4, 5],
    FeatureLayout(0, 6, 0): [2, 3, 4, 4, 5],
    FeatureLayout(0, 8, 0): [1, 2, 3, 4, 3, 4, 5],
    FeatureLayout(2, 4, 2): [0, 1, 3, 4, 5, 8, 9],
    FeatureLayout(5, 0, 5): list(range(10)),
    FeatureLayout(6, 0, 5): [],
    FeatureLayout(0, 0, 0): [],
    FeatureLayout(0, 3, 0, centered=True): [3, 4, 5],
    FeatureLayout(0, 10, 0, centered=True): list(range(10)),
}


@pytest.fixture(scope="module")
def fixes(spark):
    rows = [
        (name, timestamp_at(step), *point)
        for name, track in TRACKS.items()
        for step, point in enumerate(track)
    ]
    return create_valid_fixes_df(spark, rows[::-2] + rows[-2::-2])


def listed(df, *columns):
    """Collect the given columns into lists ordered by `pos`, keyed by the DataFrame's first column."""
    values_by_key = {}
    for key, _, *values in sorted(
        collect_tuples(df.select(df.columns[0], "pos", *columns))
    ):
        values_by_key.setdefault(key, []).append(
            values[0] if len(values) == 1 else tuple(values)
        )
    return values_by_key


def test_path_cells_drops_first_cell_keeps_revisits_and_truncates_toward_zero(fixes):
    assert listed(trips.path_cells(fixes), "lat_cell", "lon_cell") == {
        "revisit": [(34201, 108910), (34201, 108911), (34200, 108910)],
        "east edge": [(34201, 108910), (34199, 108910)],
        "equator": [(-1, 0)],
    }


def test_path_cells_with_keep_first_and_custom_resolution(fixes):
    paths = listed(
        trips.path_cells(fixes, cells_per_degree=100, keep_first=True),
        "lat_cell",
        "lon_cell",
    )
    assert paths["revisit"] == [(3420, 10891)]
    assert paths["east edge"] == [(3420, 10900), (3420, 10891), (3419, 10891)]


def test_path_cells_accepts_any_orderable_ts_type(spark):
    integer_ts_df = spark.createDataFrame(
        [("t", 10, 0.0025, 0.0), ("t", 9, 0.0, 0.0)], ["order_id", "ts", "lat", "lon"]
    )
    assert_rows_equal(trips.path_cells(integer_ts_df), [("t", 0, 10, 2, 0, 1)])


def test_assembled_tracks_are_time_ordered_and_chunked(fixes, configure):
    configure({CHUNK_CELLS: 3})
    expected = [
        (name, start // 3, len(track), *map(list, zip(*track[start : start + 3])))
        for name, track in TRACKS.items()
        for start in range(0, len(track), 3)
    ]
    assert_rows_equal(trips.assemble_trips(fixes), expected)


def test_sectors_skip_out_of_grid_fixes_and_ids_collide_on_east_edge(fixes):
    assert listed(sectors.sector_sequence(fixes), "sector") == {
        "revisit": [0, 0, 90, 91, 0],
        "one fix": [4540],
        "parked": [910, 910],
        "east edge": [90, 90],
    }
    assert listed(sectors.compress_sectors(fixes), "sector") == {"revisit": [90, 91, 0]}


def test_unique_sectors_prevent_edge_id_collisions(fixes):
    compressed_df = sectors.compress_sectors(
        fixes, replace(STUDY_GRID, unique_sectors=True)
    )
    assert listed(compressed_df, "sector") == {
        "revisit": [91, 92, 0],
        "east edge": [91],
    }


def test_destination_sectors_have_no_bounds_check(fixes):
    assert_rows_equal(
        sectors.destination_sectors(trips.trip_endpoints(fixes)).select(
            "sector", "in_grid"
        ),
        [(0, True), (4540, True), (910, True), (-90, False), (-3187000, False)],
    )


def test_length_distribution_fills_gaps_with_zero(fixes):
    distribution_df = lengths.length_distribution(
        trips.summarize_trips(fixes.where("order_id != 'east edge'"))
    )
    assert_rows_equal(distribution_df, [(0, 2), (1, 1), (2, 0), (3, 1)])


def test_histogram_bins_counts_with_inclusive_last_bin(fixes):
    bins = collect_tuples(
        lengths.histogram(lengths.length_distribution(trips.summarize_trips(fixes)))
    )
    assert {bin_number: count for bin_number, _, _, count in bins} == dict.fromkeys(
        range(1, 31), 0
    ) | {1: 3, 30: 1}


def test_empty_input_yields_single_length_in_first_bin(fixes):
    distribution_df = lengths.length_distribution(trips.summarize_trips(fixes.limit(0)))
    assert_rows_equal(distribution_df, [(0, 0)])
    assert_rows_equal(
        lengths.histogram(distribution_df),
        [(bin_number, 0.0, 0.0, int(bin_number == 1)) for bin_number in range(1, 31)],
    )


def test_band_and_minimum_length_boundaries(spark):
    lengths_df = spark.createDataFrame(
        [(n, 1) for n in (29, 30, 49, 50, 119, 120, 150)], ["path_length", "n_trips"]
    )
    _, _, bands, offsets, totals = zip(
        *sorted(collect_tuples(lengths.length_bands(lengths_df)))
    )
    assert (bands, offsets, totals) == (
        (0, 1, 1, 1, 3, 4, 4),
        (29, 0, 19, 20, 29, 0, 30),
        (1, 3, 3, 3, 1, 2, 2),
    )
    assert_rows_equal(
        trips.filter_long_trips(lengths_df).select("path_length"),
        [(50,), (119,), (120,), (150,)],
    )


def test_feature_windows_from_array_column(spark):
    row = (
        spark.range(1)
        .select(
            *(
                layout.cut(F.sequence(F.lit(0), F.lit(9)))
                for layout in EXPECTED_WINDOW_INDICES
            )
        )
        .first()
    )
    assert list(row) == list(EXPECTED_WINDOW_INDICES.values())


def test_feature_windows_from_path_rows(spark):
    cells_df = trips.path_cells(
        create_valid_fixes_df(
            spark, make_trip_fixes("straight", [(north, 0) for north in range(-1, 10)])
        )
    )
    features_df = build_layout_features(
        cells_df, dict(enumerate(EXPECTED_WINDOW_INDICES))
    ).drop("order_id")
    assert listed(features_df, "feature_lat") == {
        spec_id: [(34200 + north) / 1000 for north in window]
        for spec_id, window in enumerate(EXPECTED_WINDOW_INDICES.values())
        if window
    }


def test_rejects_negative_window_sizes():
    with pytest.raises(ValueError, match="negative"):
        FeatureLayout(3, -1, 0)


def test_feature_vectors_exclude_paths_without_features(spark):
    examples_df = spark.createDataFrame(
        [([1.0, 2.0], [3.0, 4.0]), ([], [])], ["lat_features", "lon_features"]
    )
    assert [
        list(vector)
        for row in with_feature_vectors(examples_df).collect()
        for vector in row
    ] == [[1, 2], [3, 4]]
