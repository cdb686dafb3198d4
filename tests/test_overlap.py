"""Tests that the route overlap search materializes little data per trip."""

from tests.support import assert_rows_equal, create_valid_fixes_df
from tests.town import interpolate_cells, make_trip_fixes
from tripgrid.operators import overlap


def test_ids_and_bitmaps_are_materialized_per_trip_not_per_band(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = overlap.materialize

    def recording_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(overlap, "materialize", recording_materialize)
    end_offsets = {"a": 60, "b": 60, "c": 75}
    rows = [
        row
        for order_id, end in end_offsets.items()
        for row in make_trip_fixes(order_id, interpolate_cells([(0, 0), (0, end)]))
    ]
    overlaps_df = overlap.find_overlapping_trips(
        create_valid_fixes_df(
            spark, rows + make_trip_fixes("alone", interpolate_cells([(9, 0), (9, 60)]))
        )
    )
    assert_rows_equal(
        overlaps_df.select("order_id", "overlap"), [("a", 1.0), ("b", 1.0), ("c", 0.8)]
    )
    assert (
        max(
            df.count()
            for df in materialized_dfs
            if {"order_id", "bitmap"} & set(df.columns)
        )
        == 4
    )
