"""Tests for trip resampling, covering hand-computed values and pre-sorted input."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_valid_fixes_df, get_physical_plan
from tests.town import timestamp_at, make_trip_fixes, write_tables
from tripgrid.cli import main
from tripgrid.jobs.inputs import read_trip_summaries
from tripgrid.operators.resampling import resample
from tripgrid.sources.sorted_fixes import read_sorted_fixes


def test_resample_matches_hand_computed_values(spark):
    tracks = {
        "steady": [(5, 0.0, 0.0), (25, 0.002, 0.0), (25, 0.002, 0.0), (29, 0.002, 0.0)],
        "tied": [(0, 2.0, 0.0), (0, 1.0, 0.0), (10, 2.0, 0.0), (10, 3.0, 0.0)],
        "lost": [(1, 1.0, 1.0), (21.001, 2.0, 2.0), (50, 3.0, 3.0)],
        "date line": [(8, 0.0, 179.9995), (12, 0.0, -179.9985)],
        "between ticks": [(3, 1.0, 1.0)],
    }
    fixes_df = create_valid_fixes_df(
        spark,
        [
            (order_id, timestamp_at(seconds), *coords)
            for order_id, track in tracks.items()
            for seconds, *coords in track
        ],
    )
    assert_rows_equal(
        resample(fixes_df, 10, 20).withColumn("speed_mps", F.floor("speed_mps")),
        [
            ("steady", timestamp_at(10), 0.0005, 0.0, 11),
            ("steady", timestamp_at(20), 0.0015, 0.0, 11),
            ("tied", timestamp_at(0), 1.0, 0.0, None),
            ("tied", timestamp_at(10), 2.0, 0.0, 0),
            ("lost", timestamp_at(50), 3.0, 3.0, None),
            ("date line", timestamp_at(10), 0.0, -179.9995, 55),
        ],
    )
    with pytest.raises(ValueError, match="ticks must be positive"):
        resample(fixes_df, 0)


def test_resampling_sorted_fixes_avoids_shuffle_and_writes_fixes_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, gps_fixes=make_trip_fixes("a", [(0, east) for east in range(21)])
    )
    main(
        [
            "sort-fixes",
            f"{data_dir}/gps_fixes.parquet",
            f"{data_dir}/sorted",
            "--n-buckets",
            "2",
        ],
        spark,
    )
    assert "Exchange" not in get_physical_plan(
        resample(read_sorted_fixes(spark, f"{data_dir}/sorted"))
    )
    main(
        [
            "resample-trips",
            f"{data_dir}/sorted",
            f"{data_dir}/out",
            "--tick-seconds",
            "60",
        ],
        spark,
    )
    assert_rows_equal(
        read_trip_summaries(spark, f"{data_dir}/out").select(
            "order_id", "n_fixes", "path_length"
        ),
        [("a", 3, 2)],
    )
